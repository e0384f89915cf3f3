"""Remove passages that already occur in a document with a smaller id.

A passage is found through its windows of consecutive words. Neighbouring windows mostly share
their minimiser, the least of the short word groups inside them. They travel together as one packed
string to the bucket of that minimiser, so every window with the same words comes to the same
bucket, at about three words a window instead of thirteen. There, sorting brings equal windows
together exactly.

Three things keep buckets even. Their number follows the number of words. Word groups with a rare
word are preferred as minimisers, which needs a list of the frequent words; its size is bounded
because only words above a fixed share of all words are in it. And a task sends a window only for
the smallest document it has seen it in; copies in its other documents are marked at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lexiband.llm.words import by_slice, hash_words, mix, ragged, release_memory, split_words

#: Words in a minimiser.
GROUP = 3
#: Words above this share of all words are frequent; at most 2 / FREQUENT of them are listed.
FREQUENT = 2e-5
#: Windows that a bucket holds on average.
BUCKET_WINDOWS = 700_000
#: A bucket's windows are compared in so many parts, one after another. Equal windows share a part.
PARTS = 4
SLICE = 3 << 20
NO_ID = -(1 << 63)
SPAN = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("size", "<i4")])


def frequent_words(texts: DataFrame, share: float = FREQUENT) -> tuple[int, np.ndarray]:
    """The number of all words, and the hashes of words that make up at least ``share`` of them.

    A task reports a word where it reaches half the share. What others then leave out is less than
    half of it, so the sum over tasks finds every frequent word and at most 2 / share words in all.
    """

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(part.column(0))
        counts = np.bincount(words.codes, minlength=len(words.dictionary))
        often = counts >= max(1, len(words.codes) * share / 2)
        hashes = hash_words(words._replace(dictionary=words.dictionary.filter(pa.array(often)))).astype(np.int64)
        columns = [pa.array([None, *hashes], pa.int64()), pa.array([len(words.codes), *counts[often]], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    sums = texts.select("text").mapInArrow(by_slice(count, limit=SLICE), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = sums.filter("word is null").agg(F.sum("n").alias("total"))
    found = sums.join(F.broadcast(total), F.col("word").isNull() | (F.col("n") >= F.col("total") * (share / 2))).select("word", "n").collect()
    return sum(row.n for row in found if row.word is None), np.array([row.word for row in found if row.word is not None], np.int64).astype(np.uint64)


def window_numbers(codes: np.ndarray, size: int) -> np.ndarray:
    """A number for the ``size`` codes from each position on; equal numbers mean equal codes.

    Numbers of single codes are joined to numbers of pairs, then of fours and so on, by sorting.
    """
    numbers, length = codes.astype(np.int64), 1
    while length < size:
        step = min(length, size - length)
        left, right = numbers[: len(numbers) - step], numbers[step:]
        numbers = np.unique(left * (int(numbers.max(initial=0)) + 1) + right, return_inverse=True)[1]
        length += step
    return numbers


def least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of the ``size`` values from each position on."""
    length = 1
    while length < size:
        step = min(length, size - length)
        values = np.minimum(values[: len(values) - step], values[step:])
        length += step
    return values


def runs(positions: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive ``positions`` with equal values begin in the array, and their lengths."""
    if not len(positions):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.diff(positions) != 1
    for values in same:
        new |= values[1:] != values[:-1]
    begins = np.flatnonzero(np.concatenate([[True], new]))
    return begins, np.diff(np.append(begins, len(positions)))


def spans(doc_id: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Word spans as records, so that a bucket's spans are one binary value."""
    made = np.empty(len(doc_id), SPAN)
    made["doc_id"], made["start"], made["size"] = doc_id, start, size
    return made


def send_windows(part: pa.RecordBatch, window: int, buckets: int, frequent: np.ndarray) -> pa.RecordBatch:
    """Packed windows of a slice by bucket, and the spans known to be repeats within the slice."""
    ids = part.column(0).fill_null(NO_ID)
    order = pc.sort_indices(ids)
    ids, words = ids.take(order).to_numpy(), split_words(part.column(1).take(order))
    sizes = np.diff(words.offsets)
    position = ragged(words.offsets[:-1], np.maximum(sizes - window + 1, 0))
    row = np.repeat(np.arange(len(ids)), np.maximum(sizes - window + 1, 0))
    rows = []
    if len(position):
        numbers = window_numbers(words.codes, window)[position]
        _, first, inverse = np.unique(numbers, return_index=True, return_inverse=True)
        repeated = ids[row] > ids[row[first[inverse]]]
        begins, counts = runs(position[repeated], row[repeated])
        at, of = position[repeated][begins], row[repeated][begins]
        known = spans(ids[of], at - words.offsets[of], counts + window - 1)
        if len(known):
            rows.append((int(ids[0]) % buckets, known.tobytes(), None))

        hashes = hash_words(words)
        rare = np.isin(hashes, frequent, invert=True)
        codes, count = words.codes, len(words.codes) - GROUP + 1
        value, common = np.zeros(count, np.uint64), np.ones(count, bool)
        for i in range(GROUP):
            value = mix(value + hashes[codes[i : i + count]])
            common &= ~rare[codes[i : i + count]]
        minimiser = least(common.astype(np.uint64) << np.uint64(63) | value >> np.uint64(1), window - GROUP + 1)
        sent = position[~repeated]
        of, minimiser = row[~repeated], minimiser[sent]
        begins, counts = runs(sent, minimiser, of)
        part_of, bucket = (x.astype(np.int64) for x in np.divmod(mix(minimiser[begins]), np.uint64(buckets)))
        part_of %= PARTS
        by_bucket = np.lexsort((part_of, bucket))
        begins, counts, bucket, part_of = begins[by_bucket], counts[by_bucket] + window - 1, bucket[by_bucket], part_of[by_bucket]
        packed = spans(ids[of[begins]], sent[begins] - words.offsets[of[begins]], counts)
        dictionary = words.dictionary.cast(pa.string())
        press = zstandard.ZstdCompressor(level=3)
        borders = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]])
        for a, b in zip(borders[:-1], borders[1:]):
            held = dictionary.take(pa.array(codes[ragged(sent[begins[a:b]], counts[a:b])]))
            in_part = np.bincount(part_of[a:b], minlength=PARTS)
            word_ends = np.concatenate([[0], np.cumsum(counts[a:b])])[np.concatenate([[0], np.cumsum(in_part)])]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(word_ends, pa.int32()), held), " ").cast(pa.binary())
            # Fields one after another, ids as differences, which compress better.
            fields = [in_part.astype("<u4"), np.diff(packed["doc_id"][a:b], prepend=0), packed["start"][a:b], packed["size"][a:b]]
            content = b"".join([*(field.tobytes() for field in fields), b"\n".join(texts.to_pylist())])
            rows.append((int(bucket[a]), None, press.compress(content)))
    bucket, known, packed = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int64()), pa.array(known, pa.binary()), pa.array(packed, pa.binary())], ["bucket", "known", "packed"])


def unpack(content: bytes) -> Iterator[tuple[np.ndarray, bytes]]:
    """The spans and the words of each part of a packed string."""
    in_part = np.frombuffer(content, "<u4", PARTS)
    n, at = int(in_part.sum()), in_part.nbytes
    doc_id = np.cumsum(np.frombuffer(content, "<i8", n, at))
    every = spans(doc_id, np.frombuffer(content, "<i4", n, at + 8 * n), np.frombuffer(content, "<i4", n, at + 12 * n))
    return zip(np.split(every, np.cumsum(in_part)[:-1]), content[at + 16 * n :].split(b"\n"))


def find_repeats(group: pa.Table, window: int) -> np.ndarray:
    """Spans of a bucket's windows that occur in a document with a smaller id."""
    opener, parts = zstandard.ZstdDecompressor(), [([], []) for _ in range(PARTS)]
    for packed in group.column("packed").drop_null():
        for (found, texts), (some, text) in zip(parts, unpack(opener.decompress(packed.as_buffer()))):
            found.append(some)
            texts.append(text)
    made = [np.zeros(0, SPAN)]
    while parts:
        made.append(compare_windows(*parts.pop(), window))
    return np.concatenate(made)


def compare_windows(found: list[np.ndarray], texts: list[bytes], window: int) -> np.ndarray:
    """Those of the windows in ``found``, whose words are in ``texts``, that an earlier document has."""
    if not sum(map(len, found)):
        return np.zeros(0, SPAN)
    words, held = split_words(pa.array(texts, pa.large_binary()).cast(pa.large_string())), np.concatenate(found)
    begins = np.cumsum(held["size"], dtype=np.int64) - held["size"]
    order = np.argsort(held["doc_id"], kind="stable")
    held = held[order]
    codes = words.codes[ragged(begins[order], held["size"])]
    begins, counts = np.cumsum(held["size"], dtype=np.int64) - held["size"], held["size"] - window + 1
    position, of = ragged(begins, counts), np.repeat(np.arange(len(held)), counts)
    numbers = window_numbers(codes, window)[position]
    _, first, inverse = np.unique(numbers, return_index=True, return_inverse=True)
    repeated = held["doc_id"][of] > held["doc_id"][of[first[inverse]]]
    position, of = position[repeated], of[repeated]
    starts, lengths = runs(position, of)
    of = of[starts]
    return spans(held["doc_id"][of], held["start"][of] + position[starts] - begins[of], lengths + window - 1)


def repeated_spans(texts: DataFrame, window: int = 13) -> DataFrame:
    """Word spans that repeat an earlier document: doc_id, spans (a list of start and size).

    ``texts`` has doc_id and text. A null id comes before all others and is returned as the least
    64-bit integer. Null, empty and short texts have no windows.
    """
    total, frequent = frequent_words(texts)
    buckets = 1 + total // BUCKET_WINDOWS

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return by_slice(lambda part: send_windows(part, window, buckets, frequent), limit=SLICE)(batches)

    def find(group: pa.Table) -> pa.Table:
        known = [np.frombuffer(x.as_buffer(), SPAN) for x in group.column("known").drop_null()]
        every = np.concatenate([*known, find_repeats(group, window)])
        release_memory()
        return pa.table({"doc_id": every["doc_id"], "start": every["start"].astype(np.int64), "size": every["size"].astype(np.int64)})

    sent = texts.select("doc_id", "text").mapInArrow(send, "bucket long, known binary, packed binary")
    found = sent.groupBy("bucket").applyInArrow(find, "doc_id long, start long, size long")
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))


KEPT = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("text", StringType())])


@F.arrow_udf(KEPT)
def without_spans(texts: pa.Array, marked: pa.Array) -> pa.Array:
    """Word count, removed words, and the words outside the marked spans joined by one space."""
    rows = []
    for text, some in zip(texts, marked):
        words = (text.as_py() or "").encode().split()
        kept = words
        if some.is_valid:
            keep = np.ones(len(words), bool)
            for span in some.as_py():
                keep[span["start"] : span["start"] + span["size"]] = False
            kept = [word for word, stays in zip(words, keep.tolist()) if stays]
        rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "text": b" ".join(kept).decode()})
    made = pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))
    del rows
    release_memory()
    return made


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 13) -> DataFrame:
    """Add ``kept``, a struct of n_words, n_removed and text, to every document.

    A word goes if it lies in ``window`` consecutive words that also occur in a document with a
    smaller id. All columns stay, and the original text with them; only a column already named
    ``kept`` is replaced. An id names one text: rows that repeat an id are taken as copies of one
    row and get the same result. Null texts count as empty.
    """
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    marks = repeated_spans(docs.select(key.alias("doc_id"), F.col(text_column).alias("text")), window)
    # The caller's columns travel as one, so that none of them clashes with a name used here.
    marked = docs.select(F.struct("*").alias("row"), key.alias("doc_id")).join(marks, "doc_id", "left")
    row, columns = F.col("row"), [name for name in docs.columns if name != "kept"]
    return marked.select(*[row.getField(name).alias(name) for name in columns], without_spans(row.getField(text_column), "spans").alias("kept"))
