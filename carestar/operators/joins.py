"""Lookups of fact rows in dimensions, safe against hot and constant keys.

Raw prescription rows are dominated by a few prescribers (one organisation
may hold a large share of all rows), and claim facts carry the constant key
0 for facility and diagnosis, so a plain shuffle join would send those rows
to a single task. ``lookup`` therefore

* broadcasts the dimension when its row count, counted first, is under a
  limit (no shuffle of the fact at all), and otherwise
* finds the hot keys with a partial aggregate (their number is bounded by
  ``1 / hot_share``), spreads the fact rows of those keys and of NULL keys
  over ``salt_buckets`` partitions with a deterministic hash salt, and copies
  the dimension rows of the hot keys to every salt.

Missing keys give NULL attributes; several matching rows multiply the fact
row, as an equi-join does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

# Dimensions up to this many rows, and this many estimated bytes, are
# broadcast to every task.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 * 1024 * 1024
# A key holding more than this share of the fact rows is treated as hot.
HOT_SHARE = 0.001
SALT_BUCKETS = 64


# Estimated bytes of one value by type name, as Spark's own size estimates
# count them (a string counts 20 bytes; unknown types count 64).
_TYPE_BYTES = {"string": 20, "bigint": 8, "int": 4, "smallint": 2, "tinyint": 1, "double": 8,
               "float": 4, "boolean": 1, "date": 4, "timestamp": 8, "timestamp_ntz": 8,
               "binary": 100}


def row_bytes(df: DataFrame) -> int:
    """Estimated bytes per row of ``df`` (8 bytes of row overhead)."""
    total = 8
    for f in df.schema.fields:
        name = f.dataType.simpleString()
        total += 16 if name.startswith("decimal") else _TYPE_BYTES.get(name, 64)
    return total


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS,
                      max_bytes: int = BROADCAST_BYTES) -> DataFrame | None:
    """``broadcast(df)`` if ``df`` is provably small, else None.

    The row limit is the smaller of ``max_rows`` and what ``max_bytes``
    holds at the schema's estimated row size. Rows are counted where they are
    read; of a stored dimension that takes the file footers alone.
    """
    limit = max(0, min(max_rows, max_bytes // row_bytes(df)))
    return F.broadcast(df) if df.count() <= limit else None


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           how: str = "left", max_broadcast_rows: int = BROADCAST_ROWS,
           hot_share: float = HOT_SHARE, salt_buckets: int = SALT_BUCKETS, also: Column | None = None) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``fact[fact_key] == dim[dim_key]``.

    ``dim_key`` is dropped from the result; ``how`` is ``left`` or ``inner``. ``also`` is a
    further condition on a pair of rows, such as a range of dates.
    """
    small = bounded_broadcast(dim, max_broadcast_rows)
    # Past the bound, hot keys are salted instead.
    if small is not None:
        match = fact[fact_key] == small[dim_key]
        return fact.join(small, match if also is None else match & also, how).drop(small[dim_key])
    return salted_join(fact, dim, fact_key, dim_key, how, hot_share, salt_buckets, also)


def hot_keys(fact: DataFrame, key: str, share: float) -> DataFrame:
    """Keys with more than a share of the rows, found in one pass over that column.

    At most 1 / share keys can have that many, so only the most frequent ones reach Spark's driver.
    """
    seen = Observation()
    counts = (fact.where(F.col(key).isNotNull()).groupBy(key).count()
              .observe(seen, F.coalesce(F.sum("count"), F.lit(0)).alias("rows")))
    top = counts.orderBy(F.desc("count")).limit(int(1 / share) + 1).collect()
    least = max(1, int(seen.get["rows"] * share))
    schema = StructType([StructField("__hot_key", fact.schema[key].dataType), StructField("__hot", BooleanType())])
    return fact.sparkSession.createDataFrame([(row[0], True) for row in top if row[1] > least], schema)


def salted_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                how: str = "left", hot_share: float = HOT_SHARE,
                salt_buckets: int = SALT_BUCKETS, also: Column | None = None) -> DataFrame:
    """Shuffle join that splits hot keys over ``salt_buckets`` tasks."""
    hot = F.broadcast(hot_keys(fact, fact_key, hot_share))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salt_buckets))
    fact_s = (fact.join(hot, fact[fact_key] == hot["__hot_key"], "left")
              .withColumn("__salt", F.when(F.col("__hot") | F.col(fact_key).isNull(), spread)
                          .otherwise(F.lit(0)))
              .drop("__hot_key", "__hot"))
    dim_s = (dim.join(hot, dim[dim_key] == hot["__hot_key"], "left")
             .withColumn("__salt", F.explode(
                 F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                 .otherwise(F.array(F.lit(0)))))
             .drop("__hot_key", "__hot"))
    match = (fact_s[fact_key] == dim_s[dim_key]) & (fact_s["__salt"] == dim_s["__salt"])
    joined = fact_s.join(dim_s, match if also is None else match & also, how)
    return joined.drop(dim_s[dim_key]).drop(fact_s["__salt"]).drop(dim_s["__salt"])
