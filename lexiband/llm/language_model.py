"""A word-pair language model with deleted interpolation, and the log probability of every text.

The probability of a word after another mixes how often the pair occurs with how often the word
occurs. How far the pair can be trusted depends on how often its first word was seen, so there is a
weight for each range of that count. Expectation-maximisation finds the weights on a part of the
training documents that is left out of the counts; afterwards all training documents are counted.

Texts are read and split once, into blocks of documents with their own dictionary. A block sends
each distinct word and pair once to the bucket of its hash and gets the count in all training
documents back, in the same order. So no table of counts has to fit anywhere, and frequent words
are no heavier than others.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiband.llm.storage import stored
from lexiband.llm.words import hash_words, mix, slices, split_words

#: What a document is used for.
HELD_OUT, COUNTED, DELETED = 0, 1, 2
#: One training document in so many is left out of the counts that the weights are learned on.
DELETED_PART = 10
#: Distinct words and pairs of all blocks that meet in a bucket, on average.
BUCKET_KEYS = 3_000_000
SLICE = 12 << 20
END = np.uint64(0x5DEECE66D1234568)
#: Steps per doubling, and range in doublings, of the likelihood ratios that weights are learned on.
STEPS, DOUBLINGS = 8, 40


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes())


def unpack(packed: pa.Scalar, kind: type) -> np.ndarray:
    """The numbers of ``pack``."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed.as_buffer()), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(kind).ravel()


def blocks(texts: DataFrame) -> DataFrame:
    """Documents (doc_id, text, part) in blocks of one part, each with a dictionary of word hashes."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            parts = batch.column(2).to_numpy()
            for part in np.unique(parts):
                some = batch.filter(pa.array(parts == part))
                words = split_words(some.column(1), lower=True)
                sizes = np.diff(words.offsets)
                row = {
                    "block": uuid.uuid4().int >> 65, "part": int(part), "tokens": int(sizes.sum()) + len(sizes), "doc_ids": some.column(0).to_pylist(),
                    "sizes": pack(sizes), "hashes": hash_words(words).tobytes(), "codes": pack(words.codes.astype(np.int32)),
                }
                yield pa.RecordBatch.from_pylist([row], pa.schema([("block", pa.int64()), ("part", pa.int32()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.binary()), ("hashes", pa.binary()), ("codes", pa.binary())]))

    return texts.mapInArrow(work, "block long, part int, tokens long, doc_ids array<long>, sizes binary, hashes binary, codes binary")


def keys_of(block: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words and then of the pairs that end in them, and where each document starts.

    Every document ends in an end token, which is also what stands before its first word. Keys have
    56 bits; the last one tells pairs from words.
    """
    sizes, hashes = unpack(block["sizes"], np.int64), np.frombuffer(block["hashes"].as_buffer(), np.uint64)
    token = np.insert(hashes[unpack(block["codes"], np.int32)], np.cumsum(sizes), END)
    token = mix(token) >> np.uint64(8)
    pair = mix(np.roll(token, 1) * np.uint64(3) + token) >> np.uint64(8)
    return np.concatenate([token & ~np.uint64(1), pair | np.uint64(1)]), np.cumsum(sizes + 1) - sizes - 1, sizes


def counted(made: DataFrame, buckets: int) -> DataFrame:
    """For each block and bucket the counts of its sorted distinct keys in all training documents.

    ``main`` leaves out the deleted part and ``rest`` has only that. One row a bucket without a block
    has the number of distinct words with and without the deleted part.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                keys, counts = np.unique(keys_of(row)[0], return_counts=True)
                bucket = ((keys >> np.uint64(24)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                borders = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]])
                spans = list(zip(borders[:-1], borders[1:]))
                columns = [
                    pa.array(bucket[borders[:-1]]), pa.array([row["block"].as_py()] * len(spans)), pa.array([row["part"].as_py()] * len(spans), pa.int32()),
                    pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans]), pa.array([pack(counts[a:b].astype(np.uint32)) for a, b in spans]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "block", "part", "keys", "counts"])

    def count(group: pa.Table) -> pa.Table:
        parts = group.column("part").to_numpy()
        each = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in group.column("keys")]
        ends = np.cumsum([len(x) for x in each])
        keys, at = np.unique(np.concatenate(each), return_inverse=True)
        own = np.concatenate([unpack(x, np.uint32) for x in group.column("counts")])
        part = np.repeat(parts, np.diff(ends, prepend=0))
        sums = [np.bincount(at, own * (part == kind), len(keys)).astype(np.uint64) for kind in (COUNTED, DELETED)]
        word = keys & np.uint64(1) == 0
        found = [[pack(x) for x in np.split(total[at], ends[:-1])] for total in sums]
        return pa.table({
            "bucket": pa.array([*group.column("bucket").to_pylist(), group.column("bucket")[0].as_py()], pa.int64()),
            "block": pa.array([*group.column("block").to_pylist(), None], pa.int64()), "part": pa.array([*parts.tolist(), None], pa.int32()),
            "main": pa.array([*found[0], None], pa.binary()), "rest": pa.array([*found[1], None], pa.binary()),
            "words": pa.array([None] * len(parts) + [int((word & (sums[0] + sums[1] > 0)).sum())], pa.int64()),
            "main_words": pa.array([None] * len(parts) + [int((word & (sums[0] > 0)).sum())], pa.int64()),
        })

    sent = made.mapInArrow(send, "bucket long, block long, part int, keys binary, counts binary")
    return sent.groupBy("bucket").applyInArrow(count, "bucket long, block long, part int, main binary, rest binary, words long, main_words long")


class Seen(NamedTuple):
    """Counts for every token of a block: itself, the token before it, and both together."""

    token: np.ndarray
    before: np.ndarray
    pair: np.ndarray
    starts: np.ndarray

    def base(self, total: int, distinct: int) -> np.ndarray:
        """Probability of each token by itself, with a little left for unknown words."""
        return (self.token + 0.1) / (total + 0.1 * (distinct + 1))

    def after(self) -> np.ndarray:
        """Relative frequency of each token after the one before it."""
        return self.pair / np.maximum(self.before, 1)


def seen_in(block: pa.Table, counts: pa.Table, deleted: bool) -> Seen:
    """The counts that came back for a block, with or without the deleted part."""
    counts = counts.sort_by("bucket")
    values = np.concatenate([unpack(x, np.uint64) for x in counts.column("main")])
    if deleted:
        values = values + np.concatenate([unpack(x, np.uint64) for x in counts.column("rest")])
    keys, starts, _ = keys_of({name: block.column(name)[0] for name in block.column_names})
    values = values[np.unique(keys, return_inverse=True)[1]].astype(np.float64)
    token, pair = np.split(values, 2)
    return Seen(token, np.roll(token, 1), pair, starts)


def count_range(before: np.ndarray) -> np.ndarray:
    """Number of the range that a count falls into; ranges double."""
    return np.log2(before + 1).astype(np.int64)


def learn_weights(ratios: dict[tuple[int, int], int], rounds: int = 200) -> np.ndarray:
    """The weight of pairs for each range of counts, by expectation-maximisation.

    ``ratios`` counts held-out tokens by range and by how many times likelier the pair makes them
    than the word alone. Tokens of a ratio behave alike, so each range needs only its ratios. A range
    without held-out tokens has the weight of the nearest one that has some, the lower of two.
    """
    weights = np.zeros(64)
    learned = np.array(sorted({part for part, _ in ratios if part}), np.int64)
    for part in learned:
        steps, counts = np.array([(step, n) for (own, step), n in ratios.items() if own == part], float).T
        ratio = np.where(steps > -STEPS * DOUBLINGS, 2 ** (steps / STEPS), 0)
        weight = 0.5
        for _ in range(rounds):
            weight = float((counts * weight * ratio / (weight * ratio + 1 - weight)).sum() / counts.sum())
            weight = min(max(weight, 1e-6), 1 - 1e-6)
        weights[part] = weight
    if len(learned):
        others = np.arange(1, len(weights))
        weights[others] = weights[learned[np.abs(learned - others[:, None]).argmin(axis=1)]]
    return weights


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text by a model of the documents that are not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (words alone) and score. Letters A-Z count as a-z, and each text ends in an end token, so a null
    or empty one has one token. Repeated rows count as often as they occur. Without any training
    document all words are unknown.
    """
    doc_id = F.col(id_column).cast("long")
    deleted = F.pmod(F.xxhash64(doc_id), F.lit(DELETED_PART)) == 0
    part = F.when(held_out, HELD_OUT).when(deleted, DELETED).otherwise(COUNTED)
    made = stored(blocks(docs.select(doc_id.alias("doc_id"), F.col(text_column).alias("text"), part.alias("part"))), "blocks")
    tokens = {row.part: row.n for row in made.groupBy("part").agg(F.sum("tokens").alias("n")).collect()}
    main, total = tokens.get(COUNTED, 0), tokens.get(COUNTED, 0) + tokens.get(DELETED, 0)
    counts = stored(counted(made, 1 + sum(tokens.values()) // BUCKET_KEYS), "counts")
    distinct = counts.filter("block is null").agg(F.sum("words").alias("words"), F.sum("main_words").alias("main_words")).first()
    known, main_known = distinct.words or 0, distinct.main_words or 0

    def compare(block: pa.Table, own: pa.Table) -> pa.Table:
        seen = seen_in(block, own, deleted=False)
        with np.errstate(divide="ignore"):
            step = np.round(STEPS * np.log2(seen.after() / seen.base(main, main_known)))
        step = np.clip(step, -STEPS * DOUBLINGS, STEPS * DOUBLINGS).astype(np.int64)
        pairs, n = np.unique(count_range(seen.before) * 10_000 + step + 5_000, return_counts=True)
        return pa.table({"range": pairs // 10_000, "step": pairs % 10_000 - 5_000, "n": n})

    columns = ["bucket", "block", "main", "rest"]
    left_out = made.filter(F.col("part") == DELETED).groupBy("block").cogroup(counts.filter(F.col("part") == DELETED).select(columns).groupBy("block"))
    ratios = left_out.applyInArrow(compare, "range long, step long, n long").groupBy("range", "step").agg(F.sum("n").alias("n"))
    # At most one row for each range of counts and step of the ratio.
    weights = learn_weights({(row.range, row.step): row.n for row in ratios.collect()})

    def score(block: pa.Table, own: pa.Table) -> pa.Table:
        seen = seen_in(block, own, deleted=True)
        base, weight = seen.base(total, known), weights[count_range(seen.before)]
        sums = lambda values: np.add.reduceat(values, seen.starts)
        ids = block.column("doc_ids").combine_chunks().flatten()
        return pa.table({
            "doc_id": ids, "held_out": pa.array([block.column("part")[0].as_py() == HELD_OUT] * len(ids)), "n_tokens": sums(np.ones(len(base), np.int64)),
            "n_known": sums((seen.token > 0).astype(np.int64)), "train_tokens": pa.array([total] * len(ids), pa.int64()),
            "base_score": sums(np.log10(base)), "score": sums(np.log10(weight * seen.after() + (1 - weight) * base)),
        })

    kinds = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return made.groupBy("block").cogroup(counts.filter("block is not null").select(columns).groupBy("block")).applyInArrow(score, kinds)
