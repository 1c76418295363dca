"""Dense surrogate keys without a single-task window.

A global ``row_number()`` runs in one task, and ``monotonically_increasing_id``
leaves gaps between partitions. Instead each row records its partition and
its position inside it; the rows are frozen in shared storage so a
recomputation (lost executor, AQE re-planning) cannot move them; per-partition
counts, one row per partition, give each partition its offset.

``assign_keys`` freezes rows by a checkpoint, which lasts as long as the result
is in use. ``stored_keys`` is for large batches that are written out at once: it
freezes them as Parquet and removes that copy afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.session import checkpoint_dir, new_run_root

_PART = "__part"
_POS = "__pos"


def assign_keys(df: DataFrame, key_col: str, start_after: int | Column = 0,
                order_by: list[Column] | None = None) -> DataFrame:
    """Add ``key_col`` with distinct integers ``start_after + 1 .. start_after + n``.

    Without ``order_by`` the numbering follows the existing partitioning and
    costs no shuffle. With ``order_by`` the rows are range-partitioned and
    sorted first, so keys increase with the ordering (used to number
    versions run by run). Existing keys are never touched: only new rows go
    through here.
    """
    checkpoint_dir(df.sparkSession)
    frozen = _placed(df.orderBy(*order_by) if order_by else df).checkpoint(eager=True)
    return _numbered(frozen, key_col, start_after)


@contextmanager
def stored_keys(df: DataFrame, key_col: str, start_after: int | Column = 0) -> Iterator[DataFrame]:
    """``df`` with keys as by ``assign_keys``, to be written out inside the ``with`` block."""
    spark = df.sparkSession
    folder = new_run_root(spark, "keys")
    try:
        _placed(df).write.parquet(folder)
        yield _numbered(spark.read.parquet(folder), key_col, start_after)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _placed(df: DataFrame) -> DataFrame:
    """Rows with their partition and their position in it."""
    return (df.withColumn(_PART, F.spark_partition_id())
            .withColumn(_POS, F.monotonically_increasing_id()))


def _numbered(frozen: DataFrame, key_col: str, start_after: int | Column) -> DataFrame:
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = (frozen.groupBy(_PART)
               .agg(F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__first"))
               .withColumn("__offset",
                           F.coalesce(F.sum("__n").over(
                               Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                               F.lit(0)))
               .select(_PART, "__offset", "__first"))
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    keyed = (frozen.join(F.broadcast(offsets), _PART)
             .withColumn(key_col, (start.cast("bigint") + F.col("__offset")
                                   + (F.col(_POS) - F.col("__first")) + F.lit(1)).cast("bigint")))
    return keyed.drop(_PART, _POS, "__offset", "__first")


def max_key(df: DataFrame, key_col: str) -> Column:
    """Largest existing key, 0 for an empty table, as a scalar subquery that
    runs inside the job that uses it (no separate action)."""
    return F.coalesce(df.agg(F.max(key_col).cast("bigint")).scalar(), F.lit(0).cast("bigint"))
