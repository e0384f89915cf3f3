"""Token ids in files of independent zstandard frames with a seek table.

A file holds one frame per document, in ascending order of id, for a bounded number of documents.
The files of a folder continue each other by the numbers in their names. Each frame carries a checksum of its content, which is checked when it is
decompressed. At the end, a frame that zstandard readers skip holds the seek table: for each
document its id and the sizes of its frame and content. A reader finds the table from the end of
the file and decompresses only the documents it wants.

Spark's text writer puts the files on shared storage, with its protocol for failed and repeated
tasks. It ends every row with a line feed, which is made the one-byte content of a skippable frame.
So each file is also one valid zstandard stream of all ids.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiband.llm.encoding import encoder
from lexiband.llm.storage import texts_of
from lexiband.llm.words import by_slice

# Start of a skippable frame, by the zstandard format; its content's size follows.
SKIPPED = (0x184D2A50).to_bytes(4, "little")
LINE_END = SKIPPED + (1).to_bytes(4, "little")
SLICE = 4 << 20
ENTRY = np.dtype([("doc_id", "<i8"), ("no_id", "<u4"), ("frame", "<u4"), ("content", "<u8")])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, file_documents: int = 10_000) -> None:
    """Write the ids of every document, each followed by ``end_id``, to a new folder ``path``.

    A file holds at most ``file_documents`` documents. A null text counts as empty. Rows that share an id are all written, in the order of their
    texts; rows without an id come first. An empty table gives a folder without token files.
    """

    def frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, end = zstandard.ZstdCompressor(level=3, write_checksum=True), np.array([end_id], "<u4").tobytes()
        entries: list[np.ndarray] = []

        def encode(part: pa.RecordBatch) -> pa.RecordBatch:
            ids, offsets = encoder(tokenizer).encode(part.column(1))
            rows = [packer.compress(ids[first:last].tobytes() + end) + LINE_END for first, last in zip(offsets[:-1], offsets[1:])]
            own = np.zeros(part.num_rows, ENTRY)
            own["doc_id"], own["no_id"] = part.column(0).fill_null(0), part.column(0).is_null()
            own["frame"], own["content"] = [len(row) + 1 for row in rows], 4 * (np.diff(offsets) + 1)
            entries.append(own)
            return pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["frame"])

        def table(count: int) -> pa.RecordBatch:
            """The seek table of the next ``count`` documents."""
            every = np.concatenate(entries)
            entries[:] = [every[count:]] if len(every) > count else []
            content = every[:count].tobytes() + count.to_bytes(8, "little")
            return pa.RecordBatch.from_arrays([pa.array([SKIPPED + (len(content) + 1).to_bytes(4, "little") + content], pa.binary())], ["frame"])

        # A file ends after every file_documents documents and their table.
        written = 0
        for made in by_slice(encode, limit=SLICE)(batches):
            while written + made.num_rows >= file_documents:
                yield made.slice(0, file_documents - written)
                yield table(file_documents)
                made, written = made.slice(file_documents - written), 0
            yield made
            written += made.num_rows
        if written:
            yield table(written)

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = ordered.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    rows.write.option("compression", "none").option("maxRecordsPerFile", file_documents + 1).text(path)


def seek_table(content: memoryview) -> tuple[np.ndarray, np.ndarray]:
    """Entries of a file's seek table, and where each document's frame begins."""
    rows = int.from_bytes(content[-9:-1], "little")
    entries = np.frombuffer(content[-9 - rows * ENTRY.itemsize : -9], ENTRY)
    return entries, np.cumsum(entries["frame"], dtype=np.int64) - entries["frame"]


def read_token_files(spark: SparkSession, path: str, doc_ids: Collection[int] | None = None, as_bytes: bool = False) -> DataFrame:
    """Documents of the token files in ``path``, or only those with the given ids.

    Columns: doc_id, start (the ids of all documents before it), ids. With ``as_bytes``, ids are the
    stored little-endian unsigned 32-bit integers as one binary value. Only frames of requested documents are decompressed. A damaged frame fails the read, as its checksum no longer fits.
    """
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [int(seek_table(memoryview(x.as_buffer()))[0]["content"].sum()) // 4 for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], ["path", "n"])

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor()
        for batch in batches:
            for content, before in zip(batch.column(0), batch.column(1).to_pylist()):
                view = memoryview(content.as_buffer())
                entries, begins = seek_table(view)
                starts = before + (np.cumsum(entries["content"]) - entries["content"]).astype(np.int64) // 4
                chosen = np.arange(len(entries)) if wanted is None else np.flatnonzero(np.isin(entries["doc_id"], wanted) & (entries["no_id"] == 0))
                for some in np.array_split(chosen, 1 + len(chosen) // 2000):
                    ids = [opener.decompress(view[begins[i] : begins[i] + entries["frame"][i]]) for i in some]
                    if as_bytes:
                        made = pa.array(ids, pa.binary())
                    else:
                        ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
                        made = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                    doc_id = pa.array(entries["doc_id"][some], mask=entries["no_id"][some] > 0)
                    yield pa.RecordBatch.from_arrays([doc_id, pa.array(starts[some], pa.int64()), made], ["doc_id", "start", "ids"])

    # One row per file; names hold the number of the task and that of its file.
    numbers = [F.regexp_extract("path", pattern, 1).cast("long") for pattern in (r"part-(\d+)-[^/]*$", r"-c(\d+)[^/]*$")]
    earlier = Window.orderBy(*numbers).rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.select("path", "content").mapInArrow(totals, "path string, n long")
    starts = sizes.select("path", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # Only this short list travels to the tasks; the files' contents are not shuffled.
    placed = files.join(F.broadcast(starts), "path").select("content", "before")
    return placed.mapInArrow(documents, f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}")
