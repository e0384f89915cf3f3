"""Checksums of token ids, to compare results without moving the ids themselves."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

DIGESTED = pa.schema([("part_0", pa.int64()), ("part_1", pa.int64()), ("sha256", pa.string())])


def ids_as_bytes(ids: pa.Array) -> list[bytes]:
    """The ids of each row as little-endian unsigned 32-bit integers."""
    flat = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
    ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]) * 4
    return [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of the ids; 0 for none."""
    return pa.array(list(map(zlib.crc32, ids_as_bytes(ids))), pa.int64())


def sha256_each(values: list[bytes]) -> pa.Array:
    """SHA-256 of each value in lower-case hexadecimal digits."""
    return pa.array([hashlib.sha256(value).hexdigest() for value in values], pa.string())


def joined_ids_sha256(members: DataFrame, group: str, id_column: str) -> DataFrame:
    """SHA-256 of the ids of each group, as decimal numbers in ascending order joined by commas.

    Returns ``group`` and ``sha256``. The group is a struct of two 64-bit integers. Ids are
    joined in pieces where they lie, and a group's pieces pass through its hash one after another, so
    a group of any size fits.
    """
    columns = [F.col(f"{group}.{field.name}").alias(f"part_{i}") for i, field in enumerate(members.schema[group].dataType.fields)]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, ids = (column.to_numpy() for column in batch.columns)
            order = np.lexsort((ids, b, a))
            a, b, ids = a[order], b[order], ids[order]
            starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int32()), pa.array(ids).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]), pc.binary_join(lists, ",")], ["part_0", "part_1", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for *own, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if own == key:
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    done.append([*key, state.hexdigest()])
                key, state = own, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(DIGESTED.names, row)) for row in done], DIGESTED)
        if key:
            yield pa.RecordBatch.from_pylist([dict(zip(DIGESTED.names, [*key, state.hexdigest()]))], DIGESTED)

    ordered = members.select(*columns, F.col(id_column).cast("long").alias("id")).repartitionByRange("id").sortWithinPartitions("id")
    pieces = ordered.mapInArrow(join, "part_0 long, part_1 long, first long, ids string")
    hashed = pieces.repartition("part_0", "part_1").sortWithinPartitions("part_0", "part_1", "first").mapInArrow(digest, "part_0 long, part_1 long, sha256 string")
    names = [field.name for field in members.schema[group].dataType.fields]
    return hashed.select(F.struct(*[F.col(f"part_{i}").alias(name) for i, name in enumerate(names)]).alias(group), "sha256")
