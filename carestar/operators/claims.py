"""Claims beside what they name: the patient as known at the time, the diagnosis, the hospital."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions import parse_number, safe_pct
from carestar.functions.numbers import WHOLE
from carestar.operators.facts import adjudicate
from carestar.operators.joins import lookup

MONEY = "decimal(38,2)"


def claims_with_patient_history(claims: DataFrame, patient_versions: DataFrame) -> DataFrame:
    """Each claim with the patient versions that were valid on the day it landed.

    Marts look up current versions only, so a later change of a patient rewrites their
    earlier claims. Here the version is the one of the landing day, which no later
    load changes. A claim without such a version keeps one row without attributes.
    """
    versions = patient_versions.select(
        F.col("patient_id").alias("__patient"), "gender", "birth_date", "age_band", "insurance_tier",
        F.col("eff_from").alias("version_from"), F.col("eff_to").alias("__until"))
    landed = adjudicate(claims).withColumn("landed_on", F.to_date("load_time"))
    covers = F.col("landed_on").between(F.col("version_from"), F.col("__until"))
    return lookup(landed, versions, "patient_id_raw", "__patient", also=covers).select(
        "claim_id", "patient_id_raw", "landed_on", "gender", "birth_date", "age_band", "insurance_tier", "version_from",
        "billed_amount", "paid_amount", "claim_decision")


def _money() -> list[Column]:
    """Totals of adjudicated claims."""
    return [F.sum("billed_amount").cast(WHOLE).alias("total_billed"), F.sum("paid_amount").cast(WHOLE).alias("total_paid"),
            F.count_if(F.col("claim_decision") == "DENIED").alias("__denied")]


def claims_by_diagnosis(claims: DataFrame, diagnosis_dim: DataFrame) -> DataFrame:
    """Claims, patients and money by the first diagnosis that each claim names.

    Claims are summed before codes are looked up; codes that no list holds, and claims without
    one, keep their rows.
    """
    sums = adjudicate(claims).groupBy("diagnosis_code").agg(
        F.count("*").alias("total_claims"), F.count_distinct("patient_id_raw").alias("unique_patients"), *_money())
    codes = diagnosis_dim.select(F.col("icd10_code").alias("__code"), "description", "chapter", "severity_tier")
    return lookup(sums, codes, "diagnosis_code", "__code").select(
        "diagnosis_code", "description", "chapter", "severity_tier", "total_claims", "unique_patients", "total_billed",
        "total_paid", safe_pct(F.col("__denied"), F.col("total_claims")).alias("denial_rate_pct"))


def hospital_scorecard(claims: DataFrame, hospital_cost: DataFrame) -> DataFrame:
    """Each hospital's claims beside the revenue and income of its cost reports.

    A report that was loaded several times counts once, as last loaded; if that
    load repeats it, its greatest values count. Rows without a report number
    are reports of their own.
    """
    billed = (adjudicate(claims).where("provider_ccn is not null").groupBy("provider_ccn")
              .agg(F.count("*").alias("claims"), *_money()))
    measures = ("net_patient_revenue", "net_income")
    rows = hospital_cost.where("provider_ccn is not null").select(
        "provider_ccn", "rpt_rec_num", "load_time", *(parse_number(name, 2).alias(name) for name in measures))
    numbered = F.col("rpt_rec_num").isNotNull()
    last = F.max_by(F.struct(*measures), "load_time").alias("last")
    reports = (rows.where(numbered).groupBy("provider_ccn", "rpt_rec_num", "load_time")
               .agg(*(F.max(name).alias(name) for name in measures))
               .groupBy("provider_ccn", "rpt_rec_num").agg(last).select("provider_ccn", "last.*")
               .unionByName(rows.where(~numbered).select("provider_ccn", *measures)))
    earned = reports.groupBy("provider_ccn").agg(F.count("*").alias("reports"),
                                                 *(F.sum(name).cast(MONEY).alias(name) for name in measures))
    both = billed.join(earned, "provider_ccn", "full")
    return both.select("provider_ccn", F.coalesce("claims", F.lit(0)).alias("claims"), "total_billed", "total_paid",
                       safe_pct(F.col("__denied"), F.col("claims")).alias("denial_rate_pct"),
                       F.coalesce("reports", F.lit(0)).alias("reports"), *measures)
