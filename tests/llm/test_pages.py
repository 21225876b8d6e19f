import html
import os
import re

from appmotif.llm.pages import Weights, extract_pages, fit_weights, main_text, page_texts

# Pages made up for the test.
BODY = "<p>First paragraph with <b>bold</b>face words &amp; signs.<p>Second  one<br>goes on\n here.</p>"
ARTICLE = "Heading First paragraph with boldface words & signs. Second one goes on here."
AROUND = """<html><head><title>t</title><script>if (a < b) "</p>"</script></head><body><header>Site name and slogan</header>
<nav><ul><li><a href="/">Home</a><li>News</ul></nav><div id="cookie-notice"><p>We use cookies on this site to make it better.</p></div>
{}<aside><p>Read this other long story about something else entirely.</p></aside><section class="comments"><h2>Comments</h2>
<article><p>I do not agree with this article at all, said a reader.</p></article></section><form><p>Your name please</p></form>
<footer>&copy; somebody</footer></body></html>"""


def test_regions():
    marked = AROUND.format(f"<article><h1>Heading</h1>{BODY}<div class='ad'>Buy now</div></article>")
    plain = AROUND.format(f"<div class='content'><h1>Heading</h1>{BODY}</div>")
    for weights in (Weights(), fit_weights([marked] * 3)):
        assert main_text(marked, weights) == main_text(plain, weights) == ARTICLE


def test_names_of_layout_and_open_elements():
    for wrap in ("<div class='content has-sidebar'>{}</div>", "<div class='no-sidebar'>{}</div>",
                 "<article><p class='share'>Share this{}</article>", "<article><ul><li class=social>Follow<ul><li>us</ul></ul>{}</article>",
                 "<article>{}</article><article class='comment'><p>I do not agree with this article at all.</p></article>"):
        assert main_text(AROUND.format(wrap.format("<h1>Heading</h1>" + BODY)), Weights()) == ARTICLE, wrap
    captioned = "<article><figure class='banner-image'><figcaption>A caption of a few words</figcaption></figure>" + BODY + "</article>"
    assert main_text(AROUND.format(captioned), Weights()).startswith("A caption of a few words First")


def test_odd_pages(spark):
    pages = {1: None, 2: "", 3: "<", 4: "plain words only", 5: "<nav>menu</nav>", 6: "<p>open <b>tags <i>everywhere",
             7: "<p>a &lt;b&gt; &#233; &unknown; &amp;amp;</p>", 8: "<article><p>" + "word " * 50000, 9: "<nav>never closed <p>some text here",
             10: "<!-- never closed <p>x</p>", 11: "<p title=\"a>b\">kept</p> 1 < 2", 12: "<div " * 20000 + '"' * 999}
    rows = spark.createDataFrame([(k, "u", v, "x", 1) for k, v in pages.items()] + [(4, "u", pages[4], "x", 1)],
                                 "page_id long, url string, html string, text string, id int")
    found = extract_pages(rows).collect()
    assert len(found) == len(pages) + 1 and all(r.n_chars == len(r.text) for r in found)
    texts = {r.page_id: r.text for r in found}
    assert [texts[i] for i in (1, 2, 5, 10)] == [""] * 4 and texts[4] == pages[4]
    assert texts[6] == "open tags everywhere" and texts[7] == "a <b> é &unknown; &amp;" and texts[11] == "kept 1 < 2"
    assert texts[8] == ("word " * 50000).strip() and "some text here" in texts[9]
    assert extract_pages(rows.where("page_id < 0")).count() == 0


def test_pages_table(spark, small_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(small_dir, "pages.parquet")).collect()}
    for row in page_texts(spark, small_dir).collect():
        article = re.search("<article>(.*?)</article>", pages.pop(row.page_id), re.S)[1]
        plain = re.sub("<[^>]*>", lambda tag: "" if tag[0] in ("<b>", "</b>") else " ", article)
        assert row.text == " ".join(html.unescape(plain).split())
    assert not pages
