"""Order statistics without funnelling data through one task.

`with_global_position` numbers rows in a total order: a range-partitioned sort spreads the
rows over many tasks, a tiny table of per-partition row counts (one row per partition) gives
each partition its offset, and each row adds its index within the partition.  The sorted
rows are checkpointed first, so the counts and the positions come from the same data even
if an executor is lost and a stage is recomputed.

`group_middle_values` builds on it to find, per group, the two middle values of a column
(equal when the count is odd), which is what an exact interpolated median needs.  Because
the sort is on (group, value), a group holding a third of all rows is still split over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.sources.storage import shared_root

_PID = "__pid"
_LOCAL = "__local_index"
_OFFSET = "__offset"


def _num_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_global_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "position",
    start: int = 0,
) -> DataFrame:
    """Add `name`: the row's position in the total order of `order_by`, counting from
    `start`.  Rows tied on every order key get consecutive positions in arbitrary order."""
    shared_root(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # The range partitioner samples its input before the sort reads it again; keep the
    # input on disk meanwhile so its lineage runs once.  A lost block is recomputed.
    source = df.persist(StorageLevel.DISK_ONLY)
    try:
        ordered = (
            source.repartitionByRange(_num_partitions(df), *keys)
            .sortWithinPartitions(*keys)
            .withColumn(_PID, F.spark_partition_id())
            .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
            .checkpoint(eager=True)
        )
    finally:
        source.unpersist()
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    offsets = (
        ordered.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
        .select(
            _PID,
            (F.sum("__n").over(_offset_window()) - F.col("__n")).alias(_OFFSET),
        )
    )
    return (
        ordered.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col(_OFFSET) + F.col(_LOCAL) + F.lit(start))
        .drop(_PID, _LOCAL, _OFFSET)
    )


def _offset_window():
    from pyspark.sql import Window

    return Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def middle_values(positioned: DataFrame, group_cols: Sequence[str], value: str, position: str,
                  lo_name: str = "lower_middle", hi_name: str = "upper_middle") -> DataFrame:
    """Per group, the lower and upper middle of the non-null values of `value`, given rows
    numbered by `with_global_position` in the order (groups, value ascending, nulls last).
    A group's non-null values then hold the positions start .. start + n - 1."""
    groups = list(group_cols)
    stats = (
        positioned.groupBy(*groups)
        .agg(F.min(position).alias("__start"), F.count(value).alias("__n"))
        .filter(F.col("__n") > 0)
    )
    targets = stats.select(
        F.explode(F.array_distinct(F.array(
            F.col("__start") + F.floor((F.col("__n") - 1) / 2).cast("long"),
            F.col("__start") + F.floor(F.col("__n") / 2).cast("long"),
        ))).alias(position)
    )
    picked = positioned.join(targets, position)
    return picked.groupBy(*groups).agg(F.min(value).alias(lo_name), F.max(value).alias(hi_name))


def group_middle_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    lo_name: str = "lower_middle",
    hi_name: str = "upper_middle",
) -> DataFrame:
    """Per group (null keys form groups), the lower and upper middle of the non-null
    values of `value` in ascending order.  Groups with no non-null value have no row."""
    groups = list(group_cols)
    vals = df.select(*groups, value).filter(F.col(value).isNotNull())
    positioned = with_global_position(vals, [*groups, value], "__pos")
    return middle_values(positioned, groups, value, "__pos", lo_name, hi_name)
