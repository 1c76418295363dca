"""Data-quality checks and diagnostic reports over raw, Silver and Gold tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions import parse_number
from carestar.functions.numbers import RATIO
from carestar.operators.dims import current


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_natural_keys(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys held by more than one row (all versions) in each dimension.

    ``dims`` maps a dimension name to (table, natural-key column); NULL is a
    key like any other.
    """
    frames = [
        table.groupBy(F.col(key).cast("string").alias("natural_key")).count()
        .where(F.col("count") > 1)
        .select(F.lit(name).alias("dimension"), "natural_key",
                F.col("count").alias("row_count"))
        for name, (table, key) in dims.items()]
    return _union(frames)


def duplicate_key_summary(dims: dict[str, tuple[DataFrame, str, bool]]) -> DataFrame:
    """Number of keys held by more than one row, per dimension; versioned
    dimensions (flag True) count current rows only."""
    frames = []
    for name, (table, key, versioned) in dims.items():
        rows = current(table) if versioned else table
        dup = rows.groupBy(key).count().where(F.col("count") > 1)
        frames.append(dup.agg(F.count(F.lit(1)).alias("duplicated_keys"))
                      .select(F.lit(name).alias("dimension"), "duplicated_keys"))
    return _union(frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([t.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(n).alias("table_name"), "row_count")
                   for n, t in tables.items()])


def current_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Total rows and, for tables with an ``is_current`` flag, current rows;
    sorted by table name."""
    frames = []
    for name, t in tables.items():
        live = (F.count_if(F.col("is_current")) if "is_current" in t.columns
                else F.lit(None).cast("bigint"))
        frames.append(t.agg(F.count(F.lit(1)).alias("total_rows"), live.alias("current_rows"))
                      .select(F.lit(name).alias("table_name"), "total_rows", "current_rows"))
    return _union(frames).orderBy("table_name")


def fact_key_coverage(facts: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Rows and non-NULL values of each foreign key column of each fact."""
    frames = []
    for name, (t, keys) in facts.items():
        counts = t.agg(F.count(F.lit(1)).alias("total_rows"),
                       *[F.count(k).alias(k) for k in keys])
        stacked = counts.unpivot("total_rows", keys, "key_column", "non_null")
        frames.append(stacked.select(F.lit(name).alias("fact"), "key_column", "total_rows",
                                     F.col("non_null").cast("bigint")))
    return _union(frames)


def join_match_count(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Size of the inner equi-join, from per-key counts on both sides (no
    row-level join, so hot or constant keys cost nothing)."""
    f = fact.where(F.col(fact_key).isNotNull()).groupBy(F.col(fact_key).alias("__k")).agg(
        F.count(F.lit(1)).alias("__fn"))
    d = dim.where(F.col(dim_key).isNotNull()).groupBy(F.col(dim_key).alias("__k")).agg(
        F.count(F.lit(1)).alias("__dn"))
    return f.join(d, "__k").agg(
        F.coalesce(F.sum(F.col("__fn") * F.col("__dn")), F.lit(0)).cast("bigint").alias("matched"))


def dimension_join_match_counts(pairs: list[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """``pairs``: (fact name, fact, key, dimension name, dimension, key)."""
    return _union([join_match_count(f, fk, d, dk)
                   .select(F.lit(fn).alias("fact"), F.lit(dn).alias("dimension"), "matched")
                   for fn, f, fk, dn, d, dk in pairs])


def join_fanout(drug_data: DataFrame, physician_dim: DataFrame) -> DataFrame:
    """Rows before and after the left join of raw prescriptions to current
    prescribers, from per-key counts: a row counts once per match, or once."""
    per_npi = drug_data.groupBy(F.col("prscrbr_npi").alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    matches = (current(physician_dim).where(F.col("npi").isNotNull())
               .groupBy(F.col("npi").alias("__k")).agg(F.count(F.lit(1)).alias("__m")))
    rows = per_npi.join(matches, "__k", "left")
    return rows.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum(F.col("__n") * F.coalesce(F.col("__m"), F.lit(1))), F.lit(0))
        .cast("bigint").alias("rows_after"))


def patient_key_cardinality(fact_claims: DataFrame, patient_dim: DataFrame) -> DataFrame:
    fact = fact_claims.agg(F.count(F.lit(1)).alias("rows"),
                           F.count_distinct("patient_sk").alias("distinct_keys"))
    dim = current(patient_dim).agg(F.count(F.lit(1)).alias("rows"),
                                   F.count_distinct("patient_id").alias("distinct_keys"))
    return (fact.select(F.lit("fact_claims").alias("source"), "rows", "distinct_keys")
            .unionByName(dim.select(F.lit("patient_dim_current").alias("source"), "rows",
                                    "distinct_keys")))


def key_range(df: DataFrame, column: str, measure: str) -> DataFrame:
    c = F.col(column).cast("bigint")
    return df.agg(F.min(c).alias("min_value"), F.max(c).alias("max_value"),
                  F.count_distinct(c).alias("distinct_values")).select(
        F.lit(measure).alias("measure"), "min_value", "max_value", "distinct_values")


def null_age_band_count(patient_dim: DataFrame, fact_claims: DataFrame) -> DataFrame:
    """Current patients without an age band, and claim facts pointing at them."""
    damaged = current(patient_dim).where(F.col("age_band").isNull())
    n_dim = damaged.agg(F.count(F.lit(1)).alias("row_count"))
    keys = damaged.select("patient_sk").distinct()
    n_fact = fact_claims.join(keys, "patient_sk", "left_semi").agg(
        F.count(F.lit(1)).alias("row_count"))
    return (n_dim.select(F.lit("patient_dim").alias("source"), "row_count")
            .unionByName(n_fact.select(F.lit("fact_claims").alias("source"), "row_count")))


def extreme_cost_count(drug_data: DataFrame, threshold: int = 10_000_000) -> DataFrame:
    return drug_data.agg(
        F.count_if(parse_number("tot_drug_cst") > F.lit(threshold)).alias("rows_over"))


def top_drug_costs(drug_data: DataFrame, k: int = 20) -> DataFrame:
    """The k rows with the highest parsed cost; unparseable costs first."""
    rows = drug_data.select(F.col("tot_drug_cst").alias("raw_cost"),
                            parse_number("tot_drug_cst").alias("parsed_cost"))
    return rows.orderBy(F.col("parsed_cost").desc_nulls_first(),
                        F.col("raw_cost").asc_nulls_last()).limit(k)


def drug_cost_outliers(drug_data: DataFrame, threshold: int = 100_000_000, k: int = 10) -> DataFrame:
    rows = drug_data.select(parse_number("tot_drug_cst").alias("parsed_cost"), "tot_clms",
                            "tot_benes", "brnd_name", "gnrc_name", "prscrbr_npi")
    return (rows.where(F.col("parsed_cost") > F.lit(threshold))
            .orderBy(F.col("parsed_cost").desc(),
                     *[F.col(c).asc_nulls_last() for c in
                       ("prscrbr_npi", "brnd_name", "gnrc_name", "tot_clms", "tot_benes")])
            .limit(k))


def top_cost_per_claim(drug_data: DataFrame, k: int = 10) -> DataFrame:
    """Cost per claim of the k rows with the highest total cost."""
    rows = drug_data.select("prscrbr_npi", "brnd_name", "gnrc_name",
                            parse_number("tot_drug_cst").alias("cost"),
                            parse_number("tot_clms").alias("claims"))
    top = rows.orderBy(F.col("cost").desc_nulls_first(),
                       *[F.col(c).asc_nulls_last() for c in ("prscrbr_npi", "brnd_name", "gnrc_name")]
                       ).limit(k)
    ratio = F.round(F.col("cost") / F.nullif(F.col("claims"), F.lit(0)), 6).cast(RATIO)
    return top.select("prscrbr_npi", "brnd_name", "cost", "claims", ratio.alias("cost_per_claim"))


def latest_loads(raw: DataFrame) -> DataFrame:
    # All rows of a file tie; the hash lets Spark sort them in many tasks.
    return raw.orderBy(F.col("load_time").desc(), F.col("source_file").asc(),
                       F.xxhash64("prscrbr_npi", "brnd_name", "gnrc_name")).select("source_file", "load_time")


def facilities_with_several_current_rows(facility_dim: DataFrame) -> DataFrame:
    return (current(facility_dim).groupBy("provider_ccn").agg(
        F.count(F.lit(1)).alias("current_rows"))
        .where(F.col("current_rows") > 1)
        .orderBy(F.col("current_rows").desc(), F.col("provider_ccn").asc_nulls_last()))


def load_history(raw_tables: dict[str, DataFrame], now: dt.datetime | str, hours: int = 24) -> DataFrame:
    """Per table and file: rows loaded in the window ``(now - hours, now]``;
    a naive ``now`` is taken as UTC."""
    naive_utc = isinstance(now, dt.datetime) and now.tzinfo is None
    end = F.lit(f"{now}Z" if naive_utc else str(now)).cast("timestamp")
    start = F.timestamp_add("HOUR", F.lit(-hours), end)
    frames = []
    for name, t in raw_tables.items():
        w = t.where((F.col("load_time") > start) & (F.col("load_time") <= end))
        frames.append(w.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows_loaded"),
            F.min("load_time").alias("first_load_time"),
            F.max("load_time").alias("last_load_time"))
            .select(F.lit(name).alias("table_name"), "source_file", "rows_loaded",
                    "first_load_time", "last_load_time"))
    return _union(frames)


def ingest_backlog(landed_files: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """Landed, loaded and pending files and pending bytes per feed.

    ``loaded`` maps a feed folder to its raw table; a file is loaded when its
    path equals a ``source_file`` of that table exactly.
    """
    sources = _union([t.select(F.lit(feed).alias("feed"), F.col("source_file").alias("file_path"))
                      .distinct() for feed, t in loaded.items()]).withColumn("__loaded", F.lit(True))
    files = landed_files.join(sources, ["feed", "file_path"], "left")
    pending = F.col("__loaded").isNull()
    return files.groupBy("feed").agg(
        F.count(F.lit(1)).alias("files_landed"),
        F.count_if(~pending).alias("files_loaded"),
        F.count_if(pending).alias("files_pending"),
        F.coalesce(F.sum(F.when(pending, F.col("size_bytes"))), F.lit(0)).cast("bigint")
        .alias("bytes_pending"))


def repeated_raw_rows(raw_tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per raw table and file: rows, and rows repeating an earlier row's data.

    Rows are ordered by load time, then file. Among rows with equal data
    fields all but the first are repeats. Rows are grouped once, by data and file; what
    is left of a group, a row a file, shows where its first row is. Data fields
    are compared by their SHA-256, so that no document is ever shuffled.
    """
    frames = []
    for name, (t, data_cols) in raw_tables.items():
        data = F.to_json(F.struct(*data_cols), {"ignoreNullFields": "false"})
        groups = (t.groupBy(F.unhex(F.sha2(data, 256)).alias("__data"), "source_file")
                  .agg(F.count("*").alias("__rows"), F.min("load_time").alias("__loaded")))
        first = F.min(F.struct("__loaded", "source_file")).over(Window.partitionBy("__data"))
        repeats = F.col("__rows") - (F.col("__first.source_file") == F.col("source_file")).cast("int")
        frames.append(groups.withColumn("__first", first).groupBy("source_file").agg(
            F.sum("__rows").alias("total_rows"), F.sum(repeats).alias("repeat_rows"))
            .select(F.lit(name).alias("table_name"), "source_file", "total_rows", "repeat_rows"))
    return _union(frames)


def load_log_audit(load_log: DataFrame, now: dt.datetime | str, hours: int = 24) -> DataFrame:
    """Files the streams loaded in the window ``(now - hours, now]``, from
    their load log: feed, file, load time, rows loaded and rejected, status;
    newest first. A naive ``now`` is taken as UTC."""
    naive_utc = isinstance(now, dt.datetime) and now.tzinfo is None
    end = F.lit(f"{now}Z" if naive_utc else str(now)).cast("timestamp")
    start = F.timestamp_add("HOUR", F.lit(-hours), end)
    return (load_log.where((F.col("load_time") > start) & (F.col("load_time") <= end))
            .select("feed", "source_file", "load_time", "rows_loaded", "rows_rejected", "status")
            .orderBy(F.col("load_time").desc(), "feed", "source_file"))
