"""Token files: exact round trip, and the matrix's lookups against plain arrays."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from merchantlens.llm import token_store as ts

# made-up texts with every kind of white space, symbols and scripts that could move a cut
TEXTS = ["Hello world, it's fine.", "a  b", " lead", "trail ", "a\n\nb\n", "x \ny", "tab\tb c", "é à\xa0ü", "a\x1cb !\x1c c", "<|endoftext|> hi", "end <|endoftext|>\n<|endoftext|>x  y",
         "'tis don't we'll", "１ 2\n3", "𝔸 b\n\n c", "", None, "ǆ ʰa ªb", "word," * 3, "zz " * 30_000, "日本 語。 次"]


@pytest.mark.parametrize("remembered", [ts.REMEMBERED_WORDS, 8])
def test_words_encode_like_whole_texts(monkeypatch, remembered):
    monkeypatch.setattr(ts, "REMEMBERED_WORDS", remembered)
    encoder = ts.WordEncoder(ts.default_tokenizer())
    plain = Tokenizer.from_file(ts.default_tokenizer())
    for _ in range(3):  # new words, then remembered ones, then words of the earlier half
        for text, ids in zip(TEXTS, encoder.encode(TEXTS)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("size,top", [(0, 1), (1, 1), (513, 2), (5000, 50_257), (2000, 100_000)])
def test_matrix_lookups(size, top):
    ids = np.random.default_rng(size).integers(0, top, size)
    matrix = ts.WaveletMatrix.from_bytes(ts.WaveletMatrix.build(ids).to_bytes())
    assert matrix.decode().tolist() == ids.tolist()
    for value in {0, top - 1, top * 4, *ids[:5].tolist()}:
        assert matrix.count(value) == (ids == value).sum()
        assert matrix.count(value, size // 2) == (ids[:size // 2] == value).sum()
        assert matrix.occurrences(value).tolist() == np.flatnonzero(ids == value).tolist()
    assert [matrix.access(i) for i in range(0, size, 97)] == ids[::97].tolist()


def test_documents_round_trip(spark, monkeypatch):
    monkeypatch.setattr(ts, "BLOCK_TOKENS", 50)
    rows = [(100 - i, text, 1) for i, text in enumerate(TEXTS)] + [(100, TEXTS[0], 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    got = sorted(ts.token_ids(docs).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(ts.default_tokenizer())
    at = 0
    for row, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [ts.END_ID], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, at, len(ids), zlib.crc32(ids))
        at += len(ids)
    assert ts.token_ids(docs.limit(0)).count() == 0


def test_tokens_are_counted_and_found_in_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(ts, "BLOCK_TOKENS", 50)
    docs = spark.createDataFrame(list(enumerate(TEXTS * 3)), "doc_id long, text string")
    tokens = ts.write_tokens(docs, ts.default_tokenizer())
    plain = Tokenizer.from_file(ts.default_tokenizer())
    stored = [plain.encode(text or "", add_special_tokens=False).ids + [ts.END_ID] for text in TEXTS * 3]
    wanted = [ts.END_ID, stored[0][0], stored[18][5], 49_999, ts.END_ID, 10**6]
    assert {r.token_id: r.n for r in ts.count_tokens(tokens, wanted).collect()} == {i: sum(ids.count(i) for ids in stored) for i in wanted}
    for token_id in wanted:
        places = [(doc_id, at) for doc_id, ids in enumerate(stored) for at, found in enumerate(ids) if found == token_id]
        assert sorted(map(tuple, ts.find_token(tokens, token_id).collect())) == places
    assert ts.count_tokens(tokens.limit(0), wanted).count() == ts.find_token(tokens.limit(0), ts.END_ID).count() == 0
