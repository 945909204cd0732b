"""Token ids against the tokenizer libraries, and what is built on them."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from scriptscope.llm import sentence_pieces, token_files, token_totals
from scriptscope.llm.byte_pair import VOCABULARY, WordIds, tokenizer_path

PARTS = ["a", "th", "e", " ", "  ", "\n", "1", ".", ",", "é", "漢", "😀", "ing", "'s", "\t", "   ", "|", "<s>", " "]


@pytest.fixture(scope="module")
def texts(odd_rows):
    r = random.Random(3)
    made = ["".join(r.choices(PARTS, k=r.randint(1, 30))) for _ in range(5000)]
    return made + [" " * n + "the" for n in range(40)] + [row[1] or "" for row in odd_rows]


def test_sentence_pieces_equal_the_library(texts):
    encoder = sentence_pieces.PieceEncoder(tokenizer_path(sentence_pieces.MODEL))
    assert [encoder.encode(t) for t in texts] == encoder.model.encode(texts, num_threads=1)


def test_word_ids_equal_the_library(texts):
    words = WordIds(tokenizer_path(VOCABULARY))
    texts = [*texts, "a<|endoftext|>b"]
    own = [np.frombuffer(p, np.uint16).tolist() for p in words.packed(texts)]
    assert own == [e.ids for e in words.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_encoded_documents_decode_to_their_text(odd_docs, odd_rows):
    path = tokenizer_path(sentence_pieces.MODEL)
    decoded = sentence_pieces.decode_documents(sentence_pieces.encode_documents(odd_docs, path), path)
    got = sorted((str(r.doc_id), r.text) for r in decoded.collect())
    assert got == sorted((str(row[0]), row[1] or "") for row in odd_rows)


@pytest.mark.parametrize("top", [3, 300, 70_000, 17_000_000])
def test_packed_ids_round_trip(top):
    ids = np.random.default_rng(0).integers(0, top, 5001) ** 2 % top
    assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_token_files_keep_documents_in_order(odd_docs, odd_rows, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    path = tokenizer_path(VOCABULARY)
    token_files.write_token_files(odd_docs, str(tmp_path / "tokens"), path)
    got = sorted(token_files.read_token_files(odd_docs.sparkSession, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((row[0] for row in odd_rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got[:-1]]]).tolist()
    words = WordIds(path)
    expected = [np.frombuffer(p, np.uint16).tolist() + [0] for p in words.packed([r[1] or "" for r in odd_rows])]
    digest = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    assert sorted(digest(r.ids) for r in got) == sorted(map(digest, expected))


def test_totals_follow_inserts_revisions_and_deletes(spark, tmp_path):
    schema = "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
    table = lambda *rows: spark.createDataFrame(rows, schema)
    root = str(tmp_path / "totals")
    first = table((1, "a", "x", "v", 10), (2, "a", "x", "v", 5), (3, None, None, "v", 7))
    token_totals.commit_changes(root, "one", first)
    token_totals.commit_changes(root, "one", first)  # sent again: counts once
    # Document 1 is revised and moves to another source, 3 is deleted.
    token_totals.commit_changes(root, "two", table((1, "b", "x", "v", 12)), table((1, "a", "x", "v", 10), (3, None, None, "v", 7)))
    got = {tuple(r) for r in token_totals.token_totals(spark, root).collect()}
    assert got == {("a", "x", "v", 1, 5), ("b", "x", "v", 1, 12)}


def test_counts_of_odd_rows(odd_docs, no_docs, odd_rows):
    path = tokenizer_path(VOCABULARY)
    counts = token_totals.count_tokens(odd_docs, path, "v").collect()
    assert len(counts) == len(odd_rows) and {r.n_tokens for r in counts if r.doc_id == 0} == {0}
    assert token_totals.count_tokens(no_docs, path, "v").count() == 0
