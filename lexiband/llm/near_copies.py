"""Groups of near-identical documents, by word shingles, MinHash bands and odd sketches.

Documents are linked when the Jaccard similarity of their shingle sets reaches a threshold, and
linked documents form a group. The steps:

1. Each document gets MinHash samples of its set. They are cut into bands, and folded into an odd
   sketch, a bitmap in which each sample flips one bit. Equal sets are one document from here on.
2. Documents that share a band are compared with each other. The bits in which two odd sketches
   differ tell a high similarity precisely, so few unlike documents pass.
3. What passes falls into loose clusters. Inside each, links are confirmed on the full sets.

Both searches go from document to document and never look again at those they have reached. A band
or cluster too large for one task is cut into blocks, and every pair of blocks is searched.

Two documents right at the similarity of 0.8 miss each other in all 40 bands of five samples once in
eight million cases, and more similar ones far more rarely. No number of partners is capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from lexiband.llm.components import connected
from lexiband.llm.storage import stored, texts_of
from lexiband.llm.words import by_slice, hash_words, mix, ragged, release_memory, split_words

BANDS, BAND_SAMPLES = 40, 5
SKETCH_BITS = 1024
#: How far an estimate may lie below the threshold: more than five standard deviations.
MARGIN = 0.15
#: Documents in a block of a band or cluster, and shingles in a block of a cluster.
BLOCK, BLOCK_SHINGLES = 5_000, 8_000_000
#: Shingles that are compared with a document at once.
COMPARED = 500_000
#: Bits of the filter that picks the documents in clusters, in pieces of so many.
FILTER_BITS, PIECE = 1 << 26, 1 << 15
SLICE = 3 << 20


def shingle_sets(texts: pa.Array, shingle: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in a row, and where each text's set starts and ends.

    A text with fewer words than a shingle has all its words as its only shingle; one without words
    has none.
    """
    words = split_words(texts, lower)
    hashes, sizes = hash_words(words)[words.codes], np.diff(words.offsets)
    length = np.minimum(sizes, shingle)
    counts = np.where(sizes > 0, sizes - length + 1, 0)
    at, row = ragged(words.offsets[:-1], counts), np.repeat(np.arange(len(sizes)), counts)
    value, short = np.zeros(len(at), np.uint64), length[row]
    for i in range(shingle):
        more = i < short
        value = np.where(more, mix(value * np.uint64(3) + hashes[np.minimum(at + i, len(hashes) - 1)] + np.uint64(1)), value)
    _, first = np.unique(mix(value + mix(row.astype(np.uint64))), return_index=True)
    first.sort()
    return value[first], np.concatenate([[0], np.cumsum(np.bincount(row[first], minlength=len(sizes)))])


def samples(sets: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """MinHash samples, one row per non-empty set: the least value under each of ``count`` hashes."""
    factors = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    starts = ends[:-1][np.diff(ends) > 0]
    found = np.empty((len(starts), count), np.uint64)
    for i, factor in enumerate(factors if len(starts) else ()):
        found[:, i] = np.minimum.reduceat(sets * factor, starts)
    return mix(found)


def odd_sketches(found: np.ndarray) -> np.ndarray:
    """Bitmaps in which each sample, told apart by its place, flips one bit."""
    places = mix(found + np.arange(found.shape[1], dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    flat = np.arange(len(found))[:, None] * SKETCH_BITS + places.astype(np.int64)
    flips = np.bincount(flat.ravel(), minlength=len(found) * SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8).reshape(len(found), SKETCH_BITS), axis=1)


def most_differing(similarity: float) -> int:
    """Bits in which two odd sketches differ at most if they suggest at least this Jaccard similarity."""
    unlike = (1 - similarity) * 2 * BANDS * BAND_SAMPLES
    return int(SKETCH_BITS * (1 - np.exp(-2 * unlike / SKETCH_BITS)) / 2)


def signatures(texts: DataFrame, shingle: int) -> DataFrame:
    """Set size, set checksums, band keys and odd sketch of every document."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        sets, ends = shingle_sets(part.column(1), shingle)
        sizes = np.diff(ends)
        full = sizes > 0
        found = samples(sets, ends, BANDS * BAND_SAMPLES)
        keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(found), axis=0)
        for i in range(BAND_SAMPLES):
            keys = mix(keys + found[:, i::BAND_SAMPLES])
        sums = [np.zeros(len(sizes), np.uint64) for _ in range(2)]
        for i, total in enumerate(sums if len(found) else ()):
            total[full] = np.add.reduceat(mix(sets + np.uint64(i)), ends[:-1][full])
        at = pa.array(np.where(full, np.cumsum(full) - 1, 0), mask=~full)
        bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())).take(at)
        sketch = pa.array([x.tobytes() for x in odd_sketches(found)], pa.binary()).take(at)
        columns = [part.column(0), pa.array(sizes), *(pa.array(total.view(np.int64)) for total in sums), bands, sketch]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "sum_a", "sum_b", "bands", "sketch"])

    kinds = "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>, sketch binary"
    return texts.mapInArrow(by_slice(work, limit=SLICE), kinds)


def block_pairs(blocks: Column) -> Column:
    """The pairs of blocks (i, j) that a document takes part in, if its group is cut into ``blocks``."""
    block = F.pmod(F.xxhash64("doc_id"), blocks)
    others = F.sequence(F.lit(0).cast("long"), blocks - 1)
    return F.transform(others, lambda other: F.struct(F.least(other, block).alias("i"), F.greatest(other, block).alias("j")))


def walk(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all of ``count`` items that near ones join, as few as possible.

    ``near(own, left)`` tells which of the items ``left`` are near the item ``own``.
    """
    left, links = np.arange(count), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            own = queue.pop()
            found = near(own, left)
            links += [(int(own), int(x)) for x in left[found]]
            queue += list(left[found])
            left = left[~found]
    return links


def candidate_links(signed: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join all documents that share a band and whose odd sketches are alike.

    Like documents share many bands, so bands that have the same documents are searched once.
    """
    banded = signed.select("doc_id", F.explode("bands").alias("band"))
    members = [F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"members_{i}") for i in range(2)]
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), *members).filter("n > 1")
    searched = shared.groupBy("n", "members_0", "members_1").agg(F.min("band").alias("band")).select("band", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    placed = banded.join(searched, "band").select("doc_id", "band", F.explode(block_pairs(F.col("blocks"))).alias("pair"))
    group = ["band", "i", "j"]
    rows = placed.join(signed.select("doc_id", "sketch"), "doc_id").select("band", "pair.i", "pair.j", "doc_id", "sketch")
    most = most_differing(threshold - MARGIN)

    def search(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        ids, ends = rows.column("doc_id").to_numpy(), [*starts[1:], rows.num_rows]
        sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(rows.num_rows, -1)
        links = []
        for start, end in zip(starts, ends):
            own = sketches[start:end]
            links += [(start + a, start + b) for a, b in walk(len(own), lambda a, left: np.bitwise_count(own[left] ^ own[a]).sum(axis=1) <= most)]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come group by group; the last group of a batch may go on in the next one.
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            keys = np.column_stack([rows.column(name).to_numpy() for name in group])
            starts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1])
            if len(starts) > 1:
                yield search(rows.slice(0, starts[-1]), starts[:-1])
            held = rows.slice(starts[-1])
        if held is not None:
            yield search(held, np.array([0]))

    return rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(work, "a long, b long")


def numbered(values: np.ndarray) -> tuple[np.ndarray, int]:
    """A number from 0 on for each value, equal for equal ones, and how many there are.

    Values are sorted in eight parts by their last bits, as sorting takes several times their memory.
    """
    codes, count, part = np.empty(len(values), np.int32), 0, values.astype(np.uint8) & 7
    for i in range(8):
        at = np.flatnonzero(part == i)
        distinct, codes[at] = np.unique(values[at], return_inverse=True)
        codes[at] += count
        count += len(distinct)
    return codes, count


def search_links(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that join all sets which links of at least ``threshold`` join, as few as possible."""
    sizes, percent = np.array([len(x) for x in sets]), round(100 * threshold)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    codes, count = numbered(np.concatenate(sets))
    has = np.zeros(count, np.int8)

    def near(own: int, left: np.ndarray) -> np.ndarray:
        found, mine = np.zeros(len(left), bool), codes[ends[own] : ends[own + 1]]
        # Sets of too different sizes cannot be alike.
        fitting = np.flatnonzero(100 * np.minimum(sizes[left], sizes[own]) >= percent * np.maximum(sizes[left], sizes[own]))
        has[mine] = 1
        for at in np.split(fitting, np.flatnonzero(np.diff(np.cumsum(sizes[left[fitting]]) // COMPARED)) + 1) if len(fitting) else ():
            others = left[at]
            held, begins = codes[ragged(ends[others], sizes[others])], np.cumsum(sizes[others]) - sizes[others]
            shared = np.add.reduceat(has[held], begins, dtype=np.int64)
            found[at] = 100 * shared >= percent * (sizes[own] + sizes[others] - shared)
        has[mine] = 0
        return found

    return walk(len(sets), near)


def among(ids: DataFrame) -> Callable[[Column], Column]:
    """A test for ids that holds for all in the column ``doc_id`` of ``ids`` and for few others.

    Each id sets one bit of a filter of fixed size, so the test is cheap however many ids there are. With
    very many, it holds for more others.
    """
    place = lambda doc_id: F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS))
    pieces = ids.select(place("doc_id").alias("place")).groupBy(F.expr(f"place div {PIECE}").alias("piece")).agg(F.bitmap_construct_agg(F.col("place") % PIECE).alias("bits"))
    held = np.zeros((FILTER_BITS // PIECE, PIECE // 8), np.uint8)
    for row in pieces.collect():  # at most FILTER_BITS bits in all
        held[row.piece] = np.frombuffer(row.bits, np.uint8)
    held = held.ravel()

    @F.arrow_udf(BooleanType())
    def test(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array(held[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0)

    return lambda doc_id: test(place(doc_id))


def confirmed_links(texts: DataFrame, clusters: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """Links (a, b) confirmed on full sets, enough to join every group inside the clusters.

    ``clusters`` has doc_id, component and n_shingles. A cluster of up to BLOCK documents and
    BLOCK_SHINGLES shingles is searched in one task, a larger one by pairs of blocks. Texts of other
    documents are left out where they are read, before anything is shuffled.
    """
    blocks = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    sizes = clusters.groupBy("component").agg(F.ceil(blocks).alias("blocks"))
    placed = clusters.join(sizes, "component").select("doc_id", "component", block_pairs(F.col("blocks")).alias("pairs"))

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        sets, ends = shingle_sets(part.column(1), shingle)
        lists = pa.array([sets[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
        return pa.RecordBatch.from_arrays([part.column(0), part.column(2), part.column(3), lists], ["doc_id", "component", "pairs", "shingles"])

    def search(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        links = search_links([np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")], threshold)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        release_memory()
        return pa.table({"a": ids[a], "b": ids[b]})

    kinds = "doc_id long, component long, pairs array<struct<i: long, j: long>>, shingles binary"
    sets = texts.filter(among(clusters)(F.col("doc_id"))).join(placed, "doc_id").select("doc_id", "text", "component", "pairs").mapInArrow(by_slice(work, limit=SLICE), kinds)
    spread = sets.select("doc_id", "component", "shingles", F.explode("pairs").alias("pair"))
    return spread.groupBy("component", "pair").applyInArrow(search, "a long, b long")


def group_near_copies(docs: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns doc_id, n_shingles (size of its set), component_id (the smallest id in its group) and
    kept (whether it is that smallest one). Letters A-Z count as a-z. A document with fewer words
    than a shingle is one shingle. One without words, or with a null text, is a group of its own.
    A row without an id is kept only if no row with an id has the same set. Rows that repeat an id
    must be copies of each other and share their result.
    """
    texts = texts_of(docs)
    signed = stored(signatures(texts, shingle), "signatures")
    full = signed.filter("n_shingles > 0")
    classes = full.groupBy("n_shingles", "sum_a", "sum_b").agg(F.min("doc_id").alias("first"))
    firsts = classes.filter("first is not null").select(F.col("first").alias("doc_id"))
    distinct = full.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    clusters = stored(connected(candidate_links(distinct, threshold)).join(distinct.select("doc_id", "n_shingles"), "doc_id"), "clusters")
    links = confirmed_links(texts, clusters, shingle, threshold)
    groups = connected(links).select(F.col("doc_id").alias("first"), "component")
    found = signed.select("doc_id", "n_shingles", "sum_a", "sum_b").join(classes, ["n_shingles", "sum_a", "sum_b"], "left").join(groups, "first", "left")
    own = F.coalesce("component", "first", "doc_id")
    return found.select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))
