"""Versioned (type 2) and overwrite-in-place (type 1) dimension maintenance.

A type-2 load compares a source batch with the current rows of a dimension:

1. every current row whose natural key appears in the source with other
   tracked values (NULL equal to NULL) is expired: ``is_current`` false and,
   where the dimension has one, ``eff_to`` the day before the load;
2. every source row whose key then has no current row, and every source row
   with a NULL key, is inserted as a new current version.

Duplicate source rows insert duplicate versions; keys absent from the source
stay current. ``scd2_apply`` runs one load against a stored dimension;
``scd2_replay`` rebuilds the result of a whole sequence of loads at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.operators.keys import assign_keys, max_key

OPEN_END = dt.date(9999, 12, 31)

_V = "__v"


@dataclass(frozen=True)
class Scd2Spec:
    """How one versioned dimension is keyed, tracked and laid out."""

    name: str
    sk: str
    key: str
    tracked: tuple[str, ...]
    columns: tuple[str, ...]          # attribute columns carried from the source
    has_eff_to: bool = True
    # Extra columns set at insert time, given the load date as a Column.
    on_insert: Callable[[Column], dict[str, Column]] = field(default=lambda as_of: {})

    def output_columns(self) -> list[str]:
        extra = list(self.on_insert(F.current_date()).keys())
        cols = [self.sk, *self.columns, *extra, "eff_from"]
        if self.has_eff_to:
            cols.append("eff_to")
        return [*cols, "is_current"]


def _date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(str(value)).cast("date")


def new_versions(rows: DataFrame, spec: Scd2Spec, as_of: Column,
                 expires: Column | None = None) -> DataFrame:
    """Source rows as new current versions loaded at ``as_of``; with
    ``expires`` (the load date that ends them, NULL if none), versions that
    a later load already closed."""
    out = rows.withColumns(spec.on_insert(as_of)).withColumn("eff_from", as_of)
    if spec.has_eff_to:
        end = F.lit(OPEN_END) if expires is None else F.coalesce(
            F.date_sub(expires, 1), F.lit(OPEN_END))
        out = out.withColumn("eff_to", end)
    current = F.lit(True) if expires is None else expires.isNull()
    return out.withColumn("is_current", current)


def scd2_apply(existing: DataFrame, source: DataFrame, spec: Scd2Spec,
               as_of: dt.date | str) -> DataFrame:
    """The dimension after one type-2 load of ``source`` at ``as_of``.

    Only current versions with a key meet the source: expired versions never
    change and pass through without a shuffle, which matters once history is
    long. The current versions are joined to a per-key summary of the source
    (least and greatest tracked tuple, a partial aggregate, so a key's source
    rows need not meet in one task). NULL keys never match, so they bypass
    the join instead of piling into one partition.
    """
    day = _date(as_of)
    key = spec.key
    cols = spec.output_columns()
    tracked = F.struct(*spec.tracked)
    summary = (source.where(F.col(key).isNotNull())
               .groupBy(key)
               .agg(F.min(tracked).alias("__vmin"), F.max(tracked).alias("__vmax")))
    live = existing.where(F.col("is_current") & F.col(key).isNotNull())
    untouched = existing.where(~F.col("is_current") | F.col(key).isNull())
    matched = live.join(summary, key, "left")
    expire = (F.col("__vmin").isNotNull()
              & ~(F.col("__vmin").eqNullSafe(tracked) & F.col("__vmax").eqNullSafe(tracked)))
    updates = {"is_current": ~expire}
    if spec.has_eff_to:
        updates["eff_to"] = F.when(expire, F.date_sub(day, 1)).otherwise(F.col("eff_to"))
    checked = matched.withColumns(updates).select(*cols)
    live_keys = checked.where("is_current").select(key).distinct()
    inserts = new_versions(source.select(*spec.columns).join(live_keys, key, "left_anti"),
                           spec, day)
    start = max_key(existing, spec.sk)
    inserted = assign_keys(inserts, spec.sk, start).select(*cols)
    return untouched.select(*cols).unionByName(checked).unionByName(inserted)


def scd2_replay(source: DataFrame, spec: Scd2Spec, run_col: str = "run",
                as_of_col: str = "as_of") -> DataFrame:
    """The dimension after applying one type-2 load per run, in run order,
    starting empty; computed in one pass instead of one job per run.

    ``source`` holds the source rows of every run, tagged with the run's
    ordinal and load date. Per key, a run inserts new versions unless its
    rows all carry one tracked tuple that was among the previous run's
    tuples (then the current versions holding it survive). A version
    inserted at run r ends at the key's next run if that run inserts or
    carries another tuple; otherwise at the next inserting run. This needs
    only window functions over one row per key and run, partitioned by key.
    Surrogate keys number the versions run by run.
    """
    key = spec.key
    rows = source.select(key, *[c for c in spec.columns if c != key],
                         F.col(run_col).alias("__run"), _date(F.col(as_of_col)).alias("__as_of"))
    tracked = F.struct(*spec.tracked)
    keyed = rows.where(F.col(key).isNotNull())
    values = keyed.select(key, "__run", "__as_of", tracked.alias(_V)).distinct()
    per_run = (values.groupBy(key, "__run", "__as_of")
               .agg(F.count(F.lit(1)).alias("__n"), F.min(_V).alias("__v1")))
    by_key = Window.partitionBy(key).orderBy("__run")
    per_run = per_run.withColumn("__prev", F.lag("__run").over(by_key))
    prev_values = values.select(F.col(key).alias("__pk"), F.col("__run").alias("__pr"),
                                F.col(_V).alias("__pv"))
    hit = per_run.join(
        prev_values,
        (per_run[key] == prev_values["__pk"]) & (per_run["__prev"] == prev_values["__pr"])
        & per_run["__v1"].eqNullSafe(prev_values["__pv"]) & (per_run["__n"] == 1),
        "left_semi").select(key, "__run").withColumn("__survives", F.lit(True))
    runs = (per_run.join(hit, [key, "__run"], "left")
            .withColumn("__insert", F.col("__survives").isNull()))
    # Read backwards, so that the frame grows by a row at a time.
    following = Window.partitionBy(key).orderBy(F.desc("__run")).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        key, "__run", "__insert",
        F.lead("__as_of").over(by_key).alias("__next_as_of"),
        F.lead("__insert").over(by_key).alias("__next_inserts"),
        F.lead("__v1").over(by_key).alias("__next_v"),
        F.min(F.when(F.col("__insert"), F.col("__as_of"))).over(following).alias("__next_insert_as_of"),
    ).where("__insert")
    versions = keyed.join(runs, [key, "__run"])
    ends = (F.when(F.col("__next_as_of").isNull(), F.lit(None).cast("date"))
            .when(F.col("__next_inserts"), F.col("__next_as_of"))
            .when(F.col("__next_v").eqNullSafe(tracked), F.col("__next_insert_as_of"))
            .otherwise(F.col("__next_as_of")))
    versions = new_versions(versions.withColumn("__ends", ends), spec,
                            F.col("__as_of"), F.col("__ends"))
    unkeyed = new_versions(rows.where(F.col(key).isNull()), spec, F.col("__as_of"))
    cols = [c for c in spec.output_columns() if c != spec.sk]
    everything = versions.select(*cols, "__run").unionByName(unkeyed.select(*cols, "__run"))
    tie = F.xxhash64(*[F.col(c) for c in cols])
    keyed_out = assign_keys(everything, spec.sk, 0, order_by=[F.col("__run"), tie])
    return keyed_out.select(*spec.output_columns())


def scd1_apply(existing: DataFrame, source: DataFrame, key: str, sk: str,
               overwrite: tuple[str, ...]) -> DataFrame:
    """Overwrite-in-place load: a source row whose key exists replaces the
    row's ``overwrite`` columns (NULL included) and keeps its surrogate key;
    other source rows are inserted with new keys. A source that holds a key
    twice cannot be applied and raises ``ValueError`` before anything changes.
    """
    repeated = (source.groupBy(key).count().where(F.col("count") > 1).limit(1).count())
    if repeated:
        raise ValueError(f"source repeats a value of {key}; the load would be ambiguous")
    cols = [sk, key, *overwrite]
    incoming = source.select(key, *[F.col(c).alias(f"__new_{c}") for c in overwrite],
                             F.lit(True).alias("__hit"))
    merged = existing.join(incoming, key, "left")
    updated = merged.select(
        sk, key,
        *[F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
          for c in overwrite])
    new_rows = source.select(key, *overwrite).join(existing.select(key), key, "left_anti")
    start = max_key(existing, sk)
    inserted = assign_keys(new_rows, sk, start).select(*cols)
    return updated.select(*cols).unionByName(inserted)
