"""Words of many texts at once, as integer codes into a dictionary, for use inside Spark tasks.

A word is a run of characters other than the space and U+0009 to U+000D. Arrow splits and
dictionary-encodes a whole slice of texts in native code, so per-word Python work is only done
once for each distinct word of the slice.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext

#: Bytes of text handled at once inside a task; one longer text makes a slice of its own.
SLICE_BYTES = 8 << 20


class Words(NamedTuple):
    """Word ``codes[offsets[i]:offsets[i + 1]]`` of text i, as positions in ``dictionary``."""

    codes: np.ndarray
    offsets: np.ndarray
    dictionary: pa.Array


def plain(column: pa.Array | pa.ChunkedArray, kind: pa.DataType) -> pa.Array:
    """One array of type ``kind``; null texts become empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks else pa.array([], column.type)
    column = column.cast(kind)
    return column.fill_null("") if column.null_count and pa.types.is_large_string(kind) else column


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split ``texts``; with ``lower``, the letters A-Z become a-z first and others stay."""
    texts = plain(texts, pa.large_string())
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0] if len(offsets) else 0
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:
        full = codes != empty
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
        codes = codes[full]
    return Words(codes, offsets, encoded.dictionary)


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash for each entry of the dictionary, the same in every task."""
    digest = xxhash.xxh3_64_intdigest
    values = words.dictionary.cast(pa.large_binary()).to_pylist()
    return np.fromiter(map(digest, values), np.uint64, len(values))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of a common integer hash)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the concatenated ranges ``starts[i] : starts[i] + lengths[i]``."""
    lengths = lengths.astype(np.int64)
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts.astype(np.int64) - before, lengths)


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(batch.schema.get_field_index(text))).fill_null(0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        first, done = 0, 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
            # Copied: in slices that start after a batch's first row, words came out wrong.
            yield batch.take(pa.array(np.arange(first, last)))
            first, done = last, int(ends[last - 1])


#: What this Python worker keeps from task to task, by stage and name.
kept: dict[tuple[int | None, str], Any] = {}


def current_stage() -> int | None:
    """The stage whose task runs here; None outside of tasks."""
    context = TaskContext.get()
    return context.stageId() if context else None


def keep_for_stage(name: str, make: Callable[[str], Any]) -> Any:
    """``make(name)``, made once for all tasks of a stage that this worker runs."""
    key = current_stage(), name
    if key not in kept:
        kept[key] = make(name)
    return kept[key]


def release_memory() -> None:
    """Give free memory back to the system, as other tasks of the machine need it.

    What was kept for another stage goes first: Spark's workers outlive stages.
    """
    stage = current_stage()
    for key in [key for key in kept if key[0] != stage]:
        del kept[key]
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def by_slice(work: Callable[[pa.RecordBatch], pa.RecordBatch | None], text: str = "text", limit: int = SLICE_BYTES) -> Callable:
    """The function for ``mapInArrow`` that applies ``work`` to each slice of texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for part in slices(batches, text, limit):
            made = work(part)
            if made is not None:
                yield made
            del made
            release_memory()

    return run
