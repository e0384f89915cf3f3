"""CSV sheets and logs with a header line, read by header name and written one file per key.

Measurement sheets and tuning logs are small CSV files, one per experiment (and size). Their
column order can differ from file to file, so the reader matches cells to header names per
file instead of by position: each file is read whole (``wholetext``), its first line is the
header, and every later line becomes one row. Files are small by construction (one sheet or
one search), so a file per row is cheap, and files are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiband.session import has_partitions, spread
from lexiband.sources.small_files import write_local_files


def read_by_header(
    spark: SparkSession,
    path: str,
    fields: Sequence[tuple[str, T.DataType, str]],
    *,
    position_col: str = "line_no",
    keep_path: bool = True,
    keys: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Read header-line CSV files under ``path``.

    ``fields`` lists (header name, type, output column). Header names and cells are trimmed
    of spaces; blank cells are null; a header missing from a file gives null in that file. ``position_col`` is the 1-based data line
    within the file. ``keys`` lists the (name, type) of partition folders (``key=value``) under
    ``path``, which become columns; an output without any such folder has no rows.
    """
    schema = ", ".join(["value string", *(f"`{name}` {kind}" for name, kind in keys)])
    if keys and not has_partitions(spark, path, keys[0][0]):
        columns = [*keys, *([("file_path", "string")] if keep_path else []), (position_col, "int"), *((name, dtype.simpleString()) for _, dtype, name in fields)]
        return spark.createDataFrame([], ", ".join(f"`{name}` {kind}" for name, kind in columns))
    raw = spark.read.schema(schema).text(path, wholetext=True)
    base_cols = [c for c in raw.columns if c != "value"]
    lines = F.split(F.col("value"), r"\r\n|\r|\n", -1)
    parsed = raw.select(
        *base_cols,
        F.col("_metadata.file_path").alias("file_path"),
        F.transform(F.split(F.element_at(lines, 1), ",", -1), lambda name: F.trim(name)).alias("__header"),
        F.posexplode(F.slice(lines, F.lit(2), F.size(lines))).alias("__pos", "__line"),
    ).where(F.col("__line") != "")
    cells = F.map_from_arrays(
        F.col("__header"),
        F.slice(
            F.concat(F.split(F.col("__line"), ",", -1), F.array_repeat(F.lit(None).cast("string"), F.size("__header"))),
            1,
            F.size("__header"),
        ),
    )
    out: list[Column] = [F.col(c) for c in base_cols]
    if keep_path:
        out.append(F.col("file_path"))
    out.append((F.col("__pos") + 1).cast("int").alias(position_col))
    for header, dtype, name in fields:
        out.append(F.nullif(F.trim(F.try_element_at(cells, F.lit(header))), F.lit("")).cast(dtype).alias(name))
    return parsed.select(*out)


def write_partitioned_csv(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    drop: Sequence[str] = (),
) -> None:
    """Write one CSV file with a header per distinct ``keys`` value, rows in ``order``.

    Rows are hash-partitioned on the first key so each key's rows land in one task and one file,
    and sorted within partitions so the writer keeps them in order. A first key's folder comes from
    one task, so it moves into place as a whole when the job ends. ``drop`` names sort-only
    columns that are not written. Null cells are blank. An existing destination is refused.
    """
    cells = [name for name in df.columns if name not in {*keys, *drop}]
    lines = df.select(*keys, *order, F.to_csv(F.struct(*[F.col(f"`{name}`") for name in cells])).alias("line"))
    if write_local_files(lines, path, keys, order, ".csv", ",".join(cells)):
        return
    (
        spread(df, keys[0])
        .sortWithinPartitions(*keys, *order)
        .drop(*drop)
        .write.partitionBy(*keys)
        .option("header", True)
        .csv(path)
    )
