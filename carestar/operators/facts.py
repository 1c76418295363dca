"""Fact rows: adjudicated claims, prescription spend and bed capacity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions import capacity_tier, claim_decision, paid_amount, parse_number, parse_us_date
from carestar.functions.numbers import RATIO, WHOLE
from carestar.functions.rules import OCCUPANCY_RATE
from carestar.operators.dims import current
from carestar.operators.joins import lookup

CLAIM_COLUMNS = ("claim_sk", "claim_id", "patient_sk", "facility_sk", "diag_sk", "date_sk",
                 "billed_amount", "paid_amount", "claim_decision")
DRUG_SPEND_COLUMNS = ("drug_spend_sk", "physician_sk", "facility_sk", "date_sk", "brand_name",
                      "generic_name", "total_claims", "total_drug_cost", "total_benes")
CAPACITY_COLUMNS = ("capacity_sk", "facility_sk", "date_sk", "ward_type", "staffed_beds",
                    "occupied_beds", "occupancy_pct")


def adjudicate(claims: DataFrame) -> DataFrame:
    """Decision and whole-unit amounts for extracted claims.

    Paid is computed from the bill in cents and rounded to cents, then both
    amounts are stored whole, each step rounding half away from zero
    (2.94 bills 3 and pays 2.499 -> 2.50 -> 3).
    """
    decision = claim_decision(F.col("claim_status"))
    return (claims.withColumn("claim_decision", decision)
            .withColumn("paid_amount",
                        F.round(paid_amount(F.col("billed_amount"), F.col("claim_decision")), 0)
                        .cast(WHOLE))
            .withColumn("billed_amount", F.round("billed_amount", 0).cast(WHOLE)))


def claim_fact_rows(adjudicated: DataFrame, patient_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Claims with patient and date keys; facility and diagnosis keys are 0.

    A claim matches every current patient version with its patient id (and
    repeats once per match); unmatched claims keep a NULL key.
    """
    patients = current(patient_dim).select("patient_sk", F.col("patient_id").alias("__pid"))
    dates = date_dim.select("date_sk", F.col("calendar_date").alias("__date"))
    rows = lookup(adjudicated, patients, "patient_id_raw", "__pid")
    rows = lookup(rows, dates, "claim_date", "__date")
    return rows.select(
        "claim_id", "patient_sk", F.lit(0).cast("bigint").alias("facility_sk"),
        F.lit(0).cast("bigint").alias("diag_sk"), "date_sk", "billed_amount",
        "paid_amount", "claim_decision")


def date_key_of(date_dim: DataFrame, day: dt.date | str):
    """Key of one calendar date, or None (one-row lookup)."""
    row = (date_dim.where(F.col("calendar_date") == F.lit(str(day)).cast("date"))
           .agg(F.max("date_sk").alias("k")).first())
    return row["k"]


def drug_spend_rows(drug_data: DataFrame, physician_dim: DataFrame, date_dim: DataFrame | None = None,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """Each raw prescription row with its prescriber key and the run date's key, NULL without a date dimension."""
    prescribers = current(physician_dim).select("physician_sk", F.col("npi").alias("__npi"))
    rows = lookup(drug_data.select("prscrbr_npi", "brnd_name", "gnrc_name", "tot_clms",
                                   "tot_drug_cst", "tot_benes"),
                  prescribers, "prscrbr_npi", "__npi")
    run_key = date_key_of(date_dim, as_of) if date_dim is not None else None
    return rows.select(
        "physician_sk", F.lit(0).cast("bigint").alias("facility_sk"),
        F.lit(run_key).cast("bigint").alias("date_sk"),
        F.col("brnd_name").alias("brand_name"), F.col("gnrc_name").alias("generic_name"),
        parse_number("tot_clms").alias("total_claims"),
        parse_number("tot_drug_cst").alias("total_drug_cost"),
        parse_number("tot_benes").alias("total_benes"))


def capacity_measures(beds) -> dict:
    """Staffed and estimated occupied beds and occupancy for whole bed counts.

    Occupied is ``beds * 0.75`` rounded; occupancy is ``occupied / beds``
    to six decimals, times 100, to two places, then whole; NULL for 0 beds.
    """
    occupied = F.round(beds * F.lit(OCCUPANCY_RATE), 0).cast(WHOLE)
    ratio = F.round(occupied / F.nullif(beds, F.lit(0).cast(WHOLE)), 6).cast(RATIO)
    pct = F.round(F.round(ratio * F.lit(100), 2), 0).cast(WHOLE)
    return {"staffed_beds": beds.cast(WHOLE), "occupied_beds": occupied, "occupancy_pct": pct}


def capacity_tiers(hospital_cost: DataFrame) -> DataFrame:
    """Occupancy estimate and tier for every report with a parseable bed count."""
    beds = parse_number("number_of_beds")
    rows = hospital_cost.select("rpt_rec_num", "provider_ccn", beds.alias("__beds")).where(
        F.col("__beds").isNotNull())
    rows = rows.withColumns(capacity_measures(F.col("__beds")))
    return rows.select("rpt_rec_num", "provider_ccn", "staffed_beds", "occupied_beds",
                       "occupancy_pct", capacity_tier(F.col("occupancy_pct")).alias("capacity_tier"))


def with_fiscal_year(hospital_cost: DataFrame) -> DataFrame:
    """Cost reports with ``fiscal_year`` taken from the strictly parsed year-end date."""
    return hospital_cost.withColumn("fiscal_year", F.year(parse_us_date("fiscal_year_end_date")))


def capacity_fact_rows(hospital_cost: DataFrame, facility_dim: DataFrame,
                       date_dim: DataFrame) -> DataFrame:
    """Reports with a parseable bed count, matched to every current version of
    their facility (inner) and to the date key of the fiscal year end."""
    beds = parse_number("number_of_beds")
    reports = (hospital_cost.select("provider_ccn", "fiscal_year_end_date", beds.alias("__beds"))
               .where(F.col("__beds").isNotNull())
               .withColumns(capacity_measures(F.col("__beds")))
               .withColumn("__fy_end", parse_us_date("fiscal_year_end_date")))
    facilities = current(facility_dim).select("facility_sk", F.col("provider_ccn").alias("__ccn"))
    rows = lookup(reports, facilities, "provider_ccn", "__ccn", how="inner")
    dates = date_dim.select("date_sk", F.col("calendar_date").alias("__date"))
    rows = lookup(rows, dates, "__fy_end", "__date")
    return rows.select("facility_sk", "date_sk", F.lit("GENERAL").alias("ward_type"),
                       "staffed_beds", "occupied_beds", "occupancy_pct")
