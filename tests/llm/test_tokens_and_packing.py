"""Token ids against the tokenizers library, packing, token files and edit-aware counts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lexiband.llm.encoding import encoder
from lexiband.llm.merging import decode_ids, encode_texts, merging_encoder
from lexiband.llm.packing import pack_documents, plan_sequences
from lexiband.llm.token_files import read_token_files, write_token_files

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with odd spacing, special tokens, marks and scripts.
TEXTS = [None, "", " ", " a", "a  b ", "It's  <|endoftext|> x", "\n\na\n b\tc", "Übung ΟΔΟΣ İx 日本語 ½", "can't 'S it'LL,", "long words " * 900, "same", "same", "é  x\u0085y"]


def docs_of(spark, texts):
    rows = [(i, text, "first", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length long")


@pytest.mark.parametrize("path", [BYTES, WORDS])
@pytest.mark.parametrize("kind", [encoder, merging_encoder])
def test_ids_equal_the_library(path, kind):
    library = Tokenizer.from_file(path)
    for texts in (TEXTS, [text for text in TEXTS if not text or "<|" not in text]):
        ids, ends = kind(path).encode(pa.array(texts, pa.string()))
        for i, text in enumerate(texts):
            assert ids[ends[i] : ends[i + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_border_test_finds_exactly_the_words_that_merging_changes():
    table, random = merging_encoder(WORDS).table, np.random.default_rng(3)
    words = ["".join(random.choice(list("aeinrstht"), random.integers(1, 12))) for _ in range(2000)]
    found, merged = table.encode(words)
    assert found == [table.merge(word) for word in words]
    assert merged == sum(table.propose(word) != table.merge(word) for word in words)


def test_encoded_texts_decode_as_the_library_does(spark):
    library = Tokenizer.from_file(WORDS)
    for row in decode_ids(encode_texts(docs_of(spark, TEXTS), WORDS), WORDS).collect():
        assert row.decoded == library.decode(library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, skip_special_tokens=False)


def test_pieces_fill_sequences_without_gaps_and_give_all_ids_back(spark):
    library = Tokenizer.from_file(BYTES)
    rows = sorted(pack_documents(docs_of(spark, TEXTS), BYTES, capacity=64).collect(), key=lambda r: (r.doc_id, r.piece))
    for i, text in enumerate(TEXTS):
        own = [r for r in rows if r.doc_id == i]
        assert [x for r in own for x in r.ids] == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 64 for r in own[1:])
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64 and len(ends) <= sum(ends.values()) / 64 + 2


def test_two_smaller_documents_replace_a_bins_smallest():
    # Greedy filling gives 6 + 3 with a gap of 1; 6 + 2 + 2 leaves none.
    first = [place for place in plan_sequences({6: 1, 3: 1, 2: 2}, 10) if place.sequence == 0]
    assert [(place.length, place.each) for place in first] == [(6, 1), (2, 2)]


def test_no_documents_give_no_pieces_and_no_files(spark, tmp_path):
    assert pack_documents(docs_of(spark, []), BYTES).collect() == []
    write_token_files(docs_of(spark, []), str(tmp_path / "files"), WORDS)
    assert read_token_files(spark, str(tmp_path / "files")).collect() == []


@pytest.mark.parametrize("most", [1, 3, 10_000])
def test_token_files_read_back_whole_or_by_document(spark, tmp_path, most):
    path, library = str(tmp_path / "files"), Tokenizer.from_file(WORDS)
    write_token_files(docs_of(spark, TEXTS), path, WORDS, file_documents=most)
    rows, start = sorted(read_token_files(spark, path).collect()), 0
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    for row, text in zip(rows, TEXTS):
        assert (row.start, row.ids) == (start, [*library.encode(text or "", add_special_tokens=False).ids, 1])
        start += len(row.ids)
    assert sorted(read_token_files(spark, path, [9, 4, 77]).collect()) == [rows[4], rows[9]]


def test_token_files_read_back_as_stored_bytes_without_shuffling_them(spark, tmp_path):
    path = str(tmp_path / "files")
    write_token_files(docs_of(spark, TEXTS), path, WORDS, file_documents=3)
    found = read_token_files(spark, path, as_bytes=True)
    lists = {row.doc_id: row.ids for row in read_token_files(spark, path).collect()}
    assert {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in found.collect()} == lists
    # Whatever the size of the files, the short list of their starts is what travels.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = read_token_files(spark, path)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
