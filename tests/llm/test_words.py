"""Words of batches that are cut into several slices, and what workers hold."""

from __future__ import annotations

import os

import pyarrow as pa

from lexiband.llm import words
from lexiband.llm.encoding import encoder
from lexiband.llm.near_copies import shingle_sets
from lexiband.llm.words import slices


def test_later_slices_of_a_batch_have_their_own_words():
    texts = [" ".join(f"W{i}x{k}" for k in range(i % 90)) for i in range(3000)]
    batch = pa.record_batch({"text": pa.array(texts)})
    kept = [shingle_sets(part.column(0), 2)[1] for part in slices([batch], "text", 100_000)]
    sizes = [int(b - a) for ends in kept for a, b in zip(ends[:-1], ends[1:])]
    assert len(kept) > 5 and sizes == [len(set(zip(t.split(), t.split()[1:]))) or min(1, len(t.split())) for t in texts]


def test_a_worker_lets_go_of_the_tokenizer_of_another_stage(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = spark.range(0, 40, 1, 4).selectExpr("'a b' text")

    def encode(part):
        same = encoder(path) is encoder(path)
        return pa.record_batch({"same": pa.array([same]), "kept": pa.array([len(words.kept)])})

    def look(part):
        return pa.record_batch({"kept": pa.array([len(words.kept)])})

    used = texts.mapInArrow(words.by_slice(encode), "same boolean, kept long").collect()
    assert {(row.same, row.kept) for row in used} == {(True, 1)}
    assert {row.kept for row in texts.mapInArrow(words.by_slice(look), "kept long").collect()} == {0}
