import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from appmotif.llm.pieces import decode_pieces, document_pieces, encode_texts
from appmotif.llm.tokens import count_tokens, document_tokens

ODD = [None, "", " ", "\n", "a", "   lead", "trail   ", "tab\tand\r\nline  \n\n  end \n", "no break 　 wide  space",
       "don't I'll 12345 67.8%", "aaaaaaa erererer ananananan the the the", "<|endoftext|> a  <|endoftext|>b<s></s><unk>",
       "日本語 テキスト 한국어 🙂🙂 👩‍👩‍👧", "é ﬁ İ \x00\x01 ▁ x", "x" * 40000, "word  " * 20000]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(ODD)] + [(4, "a", "x", 4)],
                                 "doc_id long, text string, pieces string, id int")


def texts_of(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}


def test_token_counts(spark, folder, odd_docs, small_dir):
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = count_tokens(odd_docs, os.path.join(folder, "byte_bpe_50k.json")).collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        text = ODD[row.doc_id] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), expected, expected > 1024)
    texts = texts_of(spark, small_dir)
    for row in document_tokens(spark, small_dir).collect():
        assert row.n_tokens == len(library.encode(texts.pop(row.doc_id) or "", add_special_tokens=False).ids)
    assert not texts


def test_pieces(spark, folder, odd_docs, small_dir):
    path = os.path.join(folder, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = encode_texts(odd_docs, path)
    rows = encoded.collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        text = ODD[row.doc_id] or ""
        assert row.pieces == library.encode(text) and row.n_pieces == len(row.pieces)
        assert row.round_trip == ("▁" not in text)
    for row in decode_pieces(encoded, path).collect():
        assert row.text == (ODD[row.doc_id] or "").replace("▁", " ")
    texts = texts_of(spark, small_dir)
    for row in document_pieces(spark, small_dir).collect():
        assert row.pieces == library.encode(texts.pop(row.doc_id) or "") and row.round_trip
    assert not texts


def test_no_rows(spark, folder, odd_docs):
    none = odd_docs.where("doc_id < 0")
    assert count_tokens(none, os.path.join(folder, "byte_bpe_50k.json")).count() == 0
    assert encode_texts(none, os.path.join(folder, "piece_bpe_32k.model")).count() == 0
