"""Pack documents into as few fixed-size training sequences as possible (best-two-fit).

Lengths are whole numbers up to the capacity, so how often each length occurs says all that a
packing needs. That table has at most one row per length however many documents there are. The
packing is worked out on it: each sequence is filled greedily with the longest pieces that fit,
then its smallest piece gives way to the two unpacked pieces that fill the wider gap best. Equal
sequences are made in one go. Every piece then finds its own place from its number among the
pieces of its length, in parallel.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiband.llm.encoding import encoder
from lexiband.llm.storage import stored, texts_of
from lexiband.llm.words import by_slice, ragged

#: About so many pieces of one length are numbered in one task.
NUMBERED_TOGETHER = 20_000
SLICE = 4 << 20


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every document in pieces of at most ``capacity`` tokens.

    Columns: doc_id, piece (from 0), start (the document's ids before the piece), length, ids.
    A document is its ids and ``end_id``. Only a longer document is cut, and then its first piece
    may be shorter than the others. A null text counts as empty and gives one piece, the end id.
    Repeated rows give repeated pieces.
    """

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder(tokenizer).encode(part.column(1))
        offsets = offsets + np.arange(len(offsets))
        ids = np.insert(ids, offsets[1:] - np.arange(1, len(offsets)), end_id) if len(ids) else np.full(part.num_rows, end_id)
        sizes = np.diff(offsets)
        pieces = -(-sizes // capacity)
        row = np.repeat(np.arange(part.num_rows), pieces)
        piece = ragged(np.zeros(len(pieces), np.int64), pieces)
        first = (sizes - (pieces - 1) * capacity)[row]
        start = np.where(piece > 0, first + (piece - 1) * capacity, 0)
        length = np.where(piece > 0, capacity, first)
        ends = np.concatenate([[0], np.cumsum(length)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
        columns = [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), lists]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return texts_of(docs).mapInArrow(by_slice(cut, limit=SLICE), "doc_id long, piece int, start long, length long, ids array<int>")


class Places(NamedTuple):
    """Where the pieces of one length go: from number ``first`` on, ``each`` to a sequence."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Places]:
    """Best-two-fit over the number of pieces of each length.

    A choice stays the best one for as long as its lengths last, so a filled sequence is repeated
    until one of them runs short. The plan's size thus depends on the capacity, not on the counts.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used, places, sequence = np.zeros_like(left), [], 0
    sizes = np.arange(capacity + 1)
    while left.any():
        taken: dict[int, int] = {}
        gap = capacity
        while gap and len(fitting := np.flatnonzero(left[1 : gap + 1])):
            longest = next((int(x) + 1 for x in fitting[::-1] if x + 1 not in taken), 0)
            if not longest:
                break
            taken[longest] = min(int(left[longest]), gap // longest)
            gap -= longest * taken[longest]
        if gap:
            swap_smallest(taken, left, gap, sizes)
        times = min(int(left[length]) // n for length, n in taken.items())
        offset = 0
        for length in sorted(taken, reverse=True):
            places.append(Places(length, int(used[length]), taken[length], sequence, offset))
            offset += length * taken[length]
            used[length] += taken[length] * times
            left[length] -= taken[length] * times
        sequence += times
    return places


def swap_smallest(taken: dict[int, int], left: np.ndarray, gap: int, sizes: np.ndarray) -> None:
    """Replace the smallest piece in ``taken`` by two others if they leave a smaller gap."""
    smallest = min(taken)
    room = gap + smallest
    free = left.copy()
    for length, n in taken.items():
        free[length] -= n
    fits = np.maximum.accumulate(np.where(free > 0, sizes, 0))[: room + 1]
    one = np.flatnonzero(free[: room // 2 + 1])
    if not len(one):
        return
    two = fits[room - one]
    two = np.where((two == one) & (free[one] < 2), 0, two)
    best = int(np.argmax(np.where(two >= one, one + two, 0)))
    a, b = int(one[best]), int(two[best])
    if b < a or a + b <= smallest:
        return
    taken[smallest] -= 1
    if not taken[smallest]:
        del taken[smallest]
    for length in (a, b):
        taken[length] = taken.get(length, 0) + 1


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Needs the columns doc_id, piece and length and keeps all others. Pieces in a sequence follow
    each other from offset 0 without gaps. Ties between pieces of one length are broken by doc_id
    and piece; which of two equal rows comes first is open. An empty table stays empty. ``pieces``
    is read several times, so it should be a stored table.
    """
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = sorted(plan_sequences(counts, capacity))
    shift = 1 << 48
    keys = np.array([place.length * shift + place.first for place in plan], np.int64)
    table = np.array(plan, np.int64).reshape(-1, 5)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        sizes, numbers = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        _, first, each, sequence, offset = table[np.searchsorted(keys, sizes * shift + numbers, "right") - 1].T
        turn = numbers - first
        found = [pa.array(sequence + turn // each), pa.array(offset + turn % each * sizes)]
        return pa.StructArray.from_arrays(found, ["sequence_id", "offset"])

    groups = 1 + sum(counts.values()) // NUMBERED_TOGETHER
    # The caller's columns travel as one, so that none of them clashes with a name used here.
    spread = pieces.select(F.struct("*").alias("row"), "doc_id", "piece", "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("group"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy("length", "group").count().select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    numbered = spread.withColumn("number", F.row_number().over(within) - 1).join(starts, ["length", "group"])
    placed = numbered.select("row", place("length", F.col("before") + F.col("number")).alias("place"))
    kept = [F.col("row").getField(name).alias(name) for name in pieces.columns if name not in ("sequence_id", "offset")]
    return placed.select(*kept, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of all documents with their ids and their place in the packed sequences."""
    return place_pieces(stored(cut_documents(docs, tokenizer, capacity, end_id), "pieces"), capacity)
