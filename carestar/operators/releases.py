"""Releases of the diagnosis code list, all judged in one pass.

A release that repeats a code can't be applied, whatever came before it. So
which releases load follows from each one alone, and for every code the first release
that loads it inserts it while later ones overwrite it. No release has to wait for
the dimension that the one before it leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.operators.dims import DIAGNOSIS_COLUMNS, classify_diagnoses
from carestar.operators.keys import assign_keys, max_key

OUTCOME_COLUMNS = ("source_file", "release_no", "status", "codes", "repeated_codes", "new_codes", "overwritten_codes")


def judge_releases(icd_codes: DataFrame, existing: DataFrame | None = None, files: DataFrame | None = None,
                   after: int = 0) -> DataFrame:
    """What becomes of each release: loaded or rejected, with its codes.

    Releases are files in order of their first load time, numbered on from ``after``.
    ``existing`` is the dimension before them. ``files`` (``source_file, load_time``) names
    releases that may have no rows at all. The result has a row a release.
    """
    loads = icd_codes.select("source_file", "load_time")
    if files is not None:
        loads = loads.unionByName(files.select("source_file", "load_time"))
    order = Window.orderBy("loaded", "source_file")  # one short row a file
    releases = (loads.groupBy("source_file").agg(F.min("load_time").alias("loaded"))
                .select("source_file", (F.row_number().over(order) + after).alias("release_no")))
    rows = (classify_diagnoses(icd_codes, lineage=True).groupBy("source_file", "icd10_code").agg(F.count("*").alias("rows")))
    judged = releases.join(rows.groupBy("source_file").agg(
        F.sum("rows").alias("codes"), F.count_if(F.col("rows") > 1).alias("repeated_codes")), "source_file", "left").fillna(0)
    judged = judged.withColumn("status", F.when(F.col("repeated_codes") > 0, "REJECTED").otherwise("LOADED"))
    # A code is in as many rows here as there are releases.
    earlier = F.row_number().over(Window.partitionBy("icd10_code").orderBy("release_no")) > 1
    applied = rows.join(judged.where("status = 'LOADED'").select("source_file", "release_no"), "source_file")
    known = F.lit(False)
    if existing is not None:
        applied = applied.join(existing.select("icd10_code", F.lit(True).alias("known")), "icd10_code", "left")
        known = F.coalesce("known", F.lit(False))
    changes = (applied.withColumn("overwrites", earlier | known).groupBy("source_file")
               .agg(F.count_if(~F.col("overwrites")).alias("new_codes"), F.count_if("overwrites").alias("overwritten_codes")))
    return judged.join(changes, "source_file", "left").fillna(0).select(*OUTCOME_COLUMNS)


def apply_releases(existing: DataFrame, icd_codes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The diagnosis dimension after all loaded releases.

    Each code has the text of its latest release, NULL included. Existing codes keep their keys, new ones are
    numbered release by release.
    """
    attributes = DIAGNOSIS_COLUMNS[2:]
    loaded = outcomes.where("status = 'LOADED'").select("source_file", "release_no")
    latest = (classify_diagnoses(icd_codes, lineage=True).join(loaded, "source_file").groupBy("icd10_code")
              .agg(F.max_by(F.struct(*attributes), "release_no").alias("latest"), F.min("release_no").alias("first")))
    kept = existing.join(latest, "icd10_code", "left").select(
        "diag_sk", "icd10_code", *(F.when(F.col("latest").isNotNull(), F.col(f"latest.{name}")).otherwise(F.col(name)).alias(name)
                                   for name in attributes))
    new = latest.join(existing.select("icd10_code"), "icd10_code", "left_anti").select("icd10_code", "latest.*", "first")
    numbered = assign_keys(new, "diag_sk", max_key(existing, "diag_sk"), order_by=[F.col("first"), F.col("icd10_code")])
    return kept.unionByName(numbered.select(*DIAGNOSIS_COLUMNS))
