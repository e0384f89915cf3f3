"""Exact, gap-free ranking of a DataFrame by a total order, without a single-task sort.

``row_number()`` over an unpartitioned window moves every row into one task. Here the rows are
range-partitioned on the sort key instead, sorted inside each partition and numbered locally. A
small table with one row per (partition, group) block turns the local numbers into global ones:
each block's offset is the number of rows in earlier blocks of its group. Only that block table,
at most ``partitions + groups`` rows, is ordered as a whole.

The range partitioner samples the composite key, so a single hot frequency or group is spread
over many partitions rather than landing in one task. The numbered rows are checkpointed to
the shared checkpoint folder before the block table is built from them. The result does not
depend on how the data was partitioned before, as long as the order is total (ties broken by
a unique column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiband.session import checkpoint_root

_PID = "__part"
_MID = "__row_id"
_COUNT = "__block_rows"
_FIRST = "__block_first"
_OFFSET = "__block_offset"

# Largest block table (one row per partition and group) that is broadcast; about 100 bytes a row.
MAX_BROADCAST_BLOCKS = 200_000


def _as_columns(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def exact_rank(
    df: DataFrame,
    order: Sequence[str | Column],
    *,
    by: Sequence[str] = (),
    base: int = 0,
    rank_col: str = "rank",
    size_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: each row's position in ``order`` within its ``by`` group, from ``base``.

    ``size_col``, if given, receives the number of rows in the row's group.
    ``num_partitions`` fixes the width of the range shuffle. By default the session's shuffle
    width is used and adaptive execution may merge neighbouring range partitions of a small
    input; merged partitions stay in key order, and the ids are taken after the merge.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = list(by)
    order_cols = _as_columns(order)
    range_keys = [*[F.col(k) for k in keys], *order_cols]
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *range_keys)
    else:
        ranged = df.repartitionByRange(*range_keys)

    # The partition and row ids are materialized once, in the cluster's reliable checkpoint
    # folder: the block counts and the rows must see the same range bounds, and a second
    # evaluation of the range shuffle would draw a different sample (and so different bounds).
    # This also cuts the lineage, so a lost executor does not renumber anything.
    tagged = (
        ranged.sortWithinPartitions(*range_keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )

    blocks = tagged.groupBy(_PID, *keys).agg(
        F.count(F.lit(1)).alias(_COUNT), F.min(_MID).alias(_FIRST)
    )
    group_window = Window.partitionBy(*keys) if keys else Window.partitionBy()
    before = group_window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets_cols = [
        F.col(_PID),
        *[F.col(k) for k in keys],
        F.col(_FIRST),
        F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET),
    ]
    if size_col:
        offsets_cols.append(F.sum(_COUNT).over(group_window).cast("bigint").alias(size_col))
    offsets = blocks.select(*offsets_cols)

    if keys:
        # The block table grows with the number of groups, so its size is checked (a small job
        # over the checkpointed rows) before it is broadcast; a larger one is shuffle-joined.
        cond = [tagged[_PID] == offsets[_PID]] + [tagged[k].eqNullSafe(offsets[k]) for k in keys]
        right = F.broadcast(offsets) if offsets.count() <= MAX_BROADCAST_BLOCKS else offsets
        joined = tagged.join(right, cond, "inner").drop(offsets[_PID])
        for k in keys:
            joined = joined.drop(offsets[k])
    else:
        # At most one row per range partition: bounded by the shuffle width.
        joined = tagged.join(F.broadcast(offsets), _PID, "inner")

    ranked = joined.withColumn(
        rank_col,
        (F.col(_OFFSET) + (F.col(_MID) - F.col(_FIRST)) + F.lit(base)).cast("bigint"),
    )
    return ranked.drop(_PID, _MID, _FIRST, _OFFSET)


def small_rank(
    df: DataFrame,
    order: Sequence[str | Column],
    *,
    by: Sequence[str] = (),
    base: int = 0,
    rank_col: str = "rank",
    size_col: str | None = None,
) -> DataFrame:
    """Rank a table whose groups are bounded by a small constant (such as the 26 letters).

    A window over each group (or over the whole table without ``by``) is exact and cheap
    here because no group can grow with the data.
    """
    whole = Window.partitionBy(*by)
    out = df.withColumn(
        rank_col, (F.row_number().over(whole.orderBy(*_as_columns(order))) - 1 + base).cast("bigint")
    )
    if size_col:
        out = out.withColumn(size_col, F.count(F.lit(1)).over(whole).cast("bigint"))
    return out


def frequency_order() -> list[Column]:
    """Frequency descending, then term ascending: the order the bands are cut from."""
    return [F.col("frequency").desc(), F.col("term").asc()]


def rank_terms(
    counts: DataFrame, *, base: int = 0, by: Sequence[str] = (), bounded: bool = False
) -> DataFrame:
    """Rank a (term, frequency) table: frequency descending, then term ascending.

    Adds ``rank`` (from ``base``) and ``n``, the number of distinct terms in the group.
    ``bounded`` marks groups whose size is a small constant (letters), ranked in a window.
    """
    if bounded:
        return small_rank(counts, frequency_order(), by=by, base=base, size_col="n")
    return exact_rank(counts, frequency_order(), by=by, base=base, size_col="n")


def sort_by_frequency(counts: DataFrame) -> DataFrame:
    """Counts in frequency-descending, term-ascending order (a distributed range sort)."""
    return counts.orderBy(*frequency_order())


def running_total(df: DataFrame, order: Sequence[str | Column], value: str, total_col: str = "before") -> DataFrame:
    """Add ``total_col``: the sum of ``value`` over all rows that come before the row in ``order``.

    Like ``exact_rank``, it sums inside range partitions and adds what the partitions before hold.
    """
    checkpoint_root(df.sparkSession)
    keys = _as_columns(order)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id()).checkpoint(eager=True)
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition.
    offsets = tagged.groupBy(_PID).agg(F.sum(value).alias(_COUNT)).select(_PID, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_OFFSET))
    own = Window.partitionBy(_PID).orderBy(_MID).rowsBetween(Window.unboundedPreceding, -1)
    summed = tagged.join(F.broadcast(offsets), _PID).withColumn(total_col, F.col(_OFFSET) + F.coalesce(F.sum(value).over(own), F.lit(0)))
    return summed.drop(_PID, _MID, _OFFSET)
