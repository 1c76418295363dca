"""Places of rows in an ordered table, without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.rows import stored


def ranked(frame: DataFrame, group: str, order: list[str], weight: str | None = None) -> DataFrame:
    """Add ``position``, ``before`` and ``total`` of every row within its group.

    ``position`` counts the rows of the group that come earlier in the order of
    the columns ``order``, nulls first; ``before`` sums their ``weight`` (the
    count again without one) and ``total`` that of the whole group. ``group``
    holds no nulls. Rows are dealt in ranges and stored, so a group of any size is spread
    over many tasks; each range of it then starts where the ones before it end.
    Rows that ``order`` can't tell apart take their places in any order.
    """
    keys = [F.col(group), *(F.col(name).asc_nulls_first() for name in order)]
    placed = stored(frame.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        F.col(group).alias("group"), F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place"),
        (F.col(weight) if weight else F.lit(1)).cast("long").alias("weight"), F.struct("*").alias("row")), "ranked")
    ranges = placed.groupBy("group", "range").agg(F.min("place").alias("first"), F.count("*").alias("rows"),
                                                  F.sum("weight").alias("weights"))
    # One row for each range of a group: as many as there were tasks.
    earlier = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("group", "range", "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows"),
                           F.coalesce(F.sum("weights").over(earlier), F.lit(0)).alias("weights"),
                           F.sum("weights").over(Window.partitionBy("group")).alias("total"))
    position = F.col("place") - F.col("first")
    inside = position
    if weight:
        range_so_far = Window.partitionBy("group", "range").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
        placed = placed.withColumn("inside", F.coalesce(F.sum("weight").over(range_so_far), F.lit(0)))
        inside = F.col("inside")
    return placed.join(starts.withColumnRenamed("weights", "earlier"), ["group", "range"]).select(
        "row.*", (position + F.col("rows")).alias("position"), (inside + F.col("earlier")).alias("before"), "total")
