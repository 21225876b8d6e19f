import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from appmotif.llm.alignment import _byte_symbols, align_tokens, document_alignment

ODD = [None, "", " ", "a ", "\n", "   lead  ", "tab\tand\r\nline  \n\n  end \n x", "wide 　 no break", "don't I'll 12345 67.8%",
       "<|endoftext|> a  <|endoftext|>b<s></s><unk> <0x0A>", "日本語 テキスト 한국어 🙂🙂 👩‍👩‍👧", "é ﬁ İ \x00\x01 x", "▁ not given back",
       "=" * 3000, "the and the and the", "the and ", "misaligned tokenizers " * 300, "word  " * 9000]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(texts, paths):
    """Plain Python version over all texts: one tuple of results per text."""
    one, two = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True
    symbols = _byte_symbols()
    rows = []
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        a_bytes = [bytes(symbols[c] for c in one.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [two.id_to_piece(i)]]
        groups = []
        if text and b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            i = j = ends_a = ends_b = 0
            while i < len(a):
                group = [a[i]], [b[j]]
                ends_a, ends_b, i, j = ends_a + len(a_bytes[i]), ends_b + len(b_bytes[j]), i + 1, j + 1
                while ends_a != ends_b:
                    if ends_a < ends_b:
                        group[0].append(a[i])
                        ends_a, i = ends_a + len(a_bytes[i]), i + 1
                    else:
                        group[1].append(b[j])
                        ends_b, j = ends_b + len(b_bytes[j]), j + 1
                groups.append(group)
        rows.append((groups, Counter((x, y) for g in groups for x in g[0] for y in g[1])))
    docs = Counter(pair for _, links in rows for pair in links)
    most = {}
    for (a, _), n in docs.items():
        most[a] = max(n, most.get(a, 0))
    written = [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g) for g, _ in rows]
    return [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(links.values()),
             sum(n for p, n in links.items() if docs[p] == most[p[0]]), sum(n * docs[p] for p, n in links.items()),
             hashlib.sha256(w.encode()).hexdigest() if g else "") for (g, links), w in zip(rows, written)]


def results(row):
    return row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups_sha256


@pytest.mark.parametrize("shipped", [1 << 20, 40, 0])
def test_odd_texts(spark, paths, shipped):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(ODD)] + [(14, ODD[14], 7, "x"), (None, "the", 7, "x")],
                                 "doc_id long, text string, row int, pairs string").repartition(3)
    want = expected(ODD + [ODD[14], "the"], paths)
    rows = align_tokens(docs, *paths, shipped=shipped).collect()
    assert len(rows) == len(want)
    for row in rows:
        assert results(row) == want[-1 if row.doc_id is None else row.doc_id], ODD[row.doc_id or 0]


def test_documents(spark, paths, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()
    want = dict(zip([d.doc_id for d in docs], expected([d.text for d in docs], paths)))
    rows = document_alignment(spark, small_dir).collect()
    assert {r.doc_id: results(r) for r in rows} == want and len(rows) == len(docs)


def test_no_rows(spark, paths):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
