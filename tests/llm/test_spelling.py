import random
from collections import Counter

from appmotif.llm import spelling


def edits(word, letters):
    """All words one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return made - {word}


def expected(texts, least_length=7, least_n=2, ratio=10):
    counts = Counter(w.encode().lower().decode() for t in texts for w in spelling.WORD.findall(t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_n}
    letters, rows = set("".join(counts)), {}
    for word, n in counts.items():
        near = [w for w in edits(word, letters) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= ratio * n else None
        rows[word] = [form, word, n, len(near), counts.get(form)]
    for row in rows.values():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {w: tuple(r) for w, r in rows.items()}


def check(rows, texts):
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(got) == len(rows) and got == expected(texts)


def test_variants(spark):
    draw = random.Random(3)
    words = ["".join(draw.choice("abÉé") for _ in range(draw.randint(6, 9))) for _ in range(900)]
    texts = [" ".join(w for w in draw.choices(words, [1 / (i + 1) ** 2 for i in range(900)], k=400)) for _ in range(60)]
    # Chains of forms, ties, runs of one letter, upper case, and words as long as texts.
    texts += ["aaaaaaaa-aaaaaaaaa " * 40, "Received " * 1100 + "recieved receeved " * 3, "receeved " * 30 + "recceeved " * 3,
              ("y" * 30000 + " ") * 2 + ("y" * 29999 + " ") * 30, None, "", "12 34", "ABCDEFGÉ abcdefgé abcdefgÉ abcdefgÉ"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts] + [(texts[0], 1, "x")], "text string, n int, word string")
    check(spelling.spelling_variants(docs).collect(), texts + texts[:1])
    assert spelling.spelling_variants(docs.where("n > 1")).count() == 0


def test_large_groups_in_blocks(spark):
    draw = random.Random(5)
    words = {"prefixed" + "".join(draw.choice("abc") for _ in range(draw.randint(3, 5))) for _ in range(400)}
    counts = spark.createDataFrame([(w, i) for i, w in enumerate(sorted(words))], "word string, n long")
    got = {r.word: (r.n_near, r.near) for r in spelling.near_words(counts, block=16).collect()}
    for word, n in counts.collect():
        near = edits(word, "abc") & words
        assert got.get(word) == ((len(near), max(near)) if near else None)
