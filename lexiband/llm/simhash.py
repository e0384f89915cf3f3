"""Groups of near-identical documents by SimHash fingerprints and tables of pivot distances.

A fingerprint has 64 bits; each is the majority vote of the hashes of a document's word shingles.
Documents whose fingerprints differ in few bits are linked, and linked documents form a group.

Equal fingerprints are one entry from here on. A table holds the Hamming distances of every entry to
a set of reference fingerprints, the pivots. Two entries can't differ in fewer bits than their
distances to any pivot do, so most pairs are discarded by the largest difference between their rows
of the table, and only the rest are compared bit by bit.

Only entries that share some of their bits meet at all. Fingerprints are cut into blocks of bits; of
two that differ in at most ``bits`` places, all but ``bits`` blocks are equal. So entries are grouped
by every choice of that many blocks. More entries get more, narrower blocks, which keeps groups small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiband.llm.components import connected
from lexiband.llm.storage import stored, texts_of
from lexiband.llm.words import by_slice, mix, ragged, split_words

BITS = 64
SEED = 42
#: Reference fingerprints.
PIVOTS = mix(np.arange(1, 17, dtype=np.uint64))
#: Evenly spread entries that share the bits of a group, at most, and entries searched in one task.
SHARED, BLOCK = 1_000, 20_000
SLICE = 2 << 20


def shingle_hashes(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of each text, repeats included, and how many each text has.

    A text with fewer words than a shingle has all its words as its only one.
    """
    words = split_words(texts, lower=True)
    sizes = np.diff(words.offsets)
    length = np.minimum(sizes, shingle)
    counts = np.where(sizes > 0, sizes - length + 1, 0)
    at, length = ragged(words.offsets[:-1], counts), np.repeat(length, counts)
    hashes = np.empty(len(at), np.uint64)
    digest, dictionary = partial(xxhash.xxh64_intdigest, seed=SEED), words.dictionary.cast(pa.large_string())
    for own in np.unique(length):
        rows = np.flatnonzero(length == own)
        parts = [dictionary.take(pa.array(words.codes[at[rows] + i])) for i in range(own)]
        joined = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.large_binary()).to_pylist()
        hashes[rows] = np.fromiter(map(digest, joined), np.uint64, len(rows))
    return hashes, counts


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes a fingerprint of the bits set in over half of them.

    Bits are counted in bytes, eight at a time, over at most 255 hashes.
    """
    pieces = -(-counts // 255)
    starts = ragged(np.zeros(len(counts), np.int64), pieces) * 255 + np.repeat(np.cumsum(counts) - counts, pieces)
    found, full = np.zeros(len(counts), np.uint64), counts > 0
    if not len(starts):
        return found
    first = (np.cumsum(pieces) - pieces)[full]
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(0x0101010101010101), starts)
        votes = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8), first, dtype=np.int64)
        for byte in range(8):
            found[full] |= (2 * votes[:, byte] > counts[full]).astype(np.uint64) << np.uint64(8 * byte + bit)
    return found


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The SimHash fingerprint of every whole text as a 64-bit integer: doc_id, fingerprint.

    Letters A-Z count as a-z. Texts that are null or have no words get 0.
    """

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found = majority(*shingle_hashes(part.column(1), shingle))
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return texts_of(docs).mapInArrow(by_slice(work, limit=SLICE), "doc_id long, fingerprint long")


def block_masks(entries: int, bits: int) -> list[int]:
    """The bits that entries of a group share, for every choice of blocks.

    Takes the fewest blocks with which evenly spread entries give groups of at most SHARED.
    """
    count = bits + 1
    while entries >> (BITS * (count - bits) // count) > SHARED and count < 3 * bits:
        count += 1
    borders = [BITS * i // count for i in range(count + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(borders, borders[1:])]
    return [sum(chosen) for chosen in combinations(blocks, count - bits)]


def near_pairs(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of enough pairs to join all entries with equal keys that pairs within ``bits`` join.

    Entries of a key are put in order of their distance to the first pivot. Each is compared with the
    next one, the one after that and so on, until that distance alone keeps them apart. Pairs
    already joined are left out.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((prints, table[:, 0], keys))
    keys, prints, table = keys[order], prints[order], table[order]
    group, left, right = np.arange(len(keys)), [], []
    own, step = np.arange(len(keys)), 0
    while len(own):
        step += 1
        own = own[: np.searchsorted(own, len(keys) - step)]
        own = own[(keys[own + step] == keys[own]) & (table[own + step, 0] - table[own, 0] <= bits)]
        some = own[group[own] != group[own + step]]
        for pivot in range(1, table.shape[1]):
            some = some[np.abs(table[some + step, pivot] - table[some, pivot]) <= bits]
        some = some[np.bitwise_count(prints[some] ^ prints[some + step]) <= bits]
        if len(some):
            left.append(some)
            right.append(some + step)
            merge(group, some, some + step)
    a, b = (np.concatenate(side) if side else np.zeros(0, np.int64) for side in (left, right))
    return order[a], order[b]


def merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all members of the groups that pairs (a, b) join the least of their group numbers."""
    while True:
        one, other = group[a], group[b]
        if (one == other).all():
            return
        np.minimum.at(group, np.maximum(one, other), np.minimum(one, other))
        while (further := group[group] != group).any():
            group[further] = group[group[further]]


def parts_of(blocks: Column) -> Column:
    """The pairs of parts (i, j) that an entry takes part in, if its group is cut into ``blocks`` parts."""
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(F.least(other, own).alias("i"), F.greatest(other, own).alias("j")))


def links(entries: DataFrame, bits: int = 3) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints which differ in at most ``bits`` bits.

    ``entries`` has a column ``fingerprint`` without repeats and is read several times. A group above
    BLOCK entries is cut into parts, and every pair of parts is searched.
    """
    masks = block_masks(entries.count(), bits)
    signed = [F.lit(mask - (mask >> 63 << 64)).cast("long") for mask in masks]
    shared = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(mask).alias("bits")) for i, mask in enumerate(signed)])
    placed = entries.select("fingerprint", F.explode(shared).alias("shared")).select("fingerprint", "shared.*")
    large = placed.groupBy("choice", "bits").count().filter(F.col("count") > BLOCK).select("choice", "bits", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    # At most one group in BLOCK entries is large.
    cut = placed.join(large, ["choice", "bits"], "left").withColumn("part", F.explode(parts_of(F.coalesce("blocks", F.lit(1)))))
    group = ["choice", "bits", "part"]

    def search(rows: pa.Table) -> pa.RecordBatch:
        keys = np.concatenate([[0], np.cumsum(rows.column("new").to_numpy()[1:])])
        prints = rows.column("fingerprint").to_numpy()
        a, b = near_pairs(keys, prints.view(np.uint64), bits)
        return pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], ["a", "b"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come group by group. Whole groups are searched together once there are enough rows.
        held, last = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy(), *(batch.column(2).field(i).to_numpy() for i in range(2))])
            new = np.concatenate([[last is None or (keys[0] != last).any()], (keys[1:] != keys[:-1]).any(axis=1)])
            last, rows = keys[-1], pa.table({"fingerprint": batch.column(3), "new": pa.array(new.astype(np.int64))})
            borders = np.flatnonzero(new)
            if len(borders) and sum(map(len, held)) + borders[-1] >= BLOCK:
                yield search(pa.concat_tables([*held, rows.slice(0, borders[-1])]))
                held, rows = [], rows.slice(borders[-1])
            held.append(rows)
        if held:
            yield search(pa.concat_tables(held))

    return cut.select(*group, "fingerprint").repartition(*group).sortWithinPartitions(*group).mapInArrow(work, "a long, b long")


def group_by_fingerprint(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """The group of near-identical documents that each document belongs to.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest id that links
    of at most ``bits`` differing bits reach. Texts without words, null ones too, share the
    fingerprint 0 and are linked like any other. A row without an id is in the group of its
    fingerprint; component_id is null if no row of that group has an id.
    """
    signed = stored(fingerprints(docs, shingle), "fingerprints")
    entries = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "entries")
    groups = connected(links(entries.select("fingerprint"), bits)).select(F.col("doc_id").alias("fingerprint"), "component")
    named = entries.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = named.join(smallest, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return signed.join(found, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
