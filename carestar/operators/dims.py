"""The five dimensions: source extraction and load specifications."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions import age_band, date_parts, parse_number, severity_tier, severity_tier_alt
from carestar.operators.keys import assign_keys, max_key
from carestar.operators.scd import Scd2Spec, new_versions

PATIENT = Scd2Spec(
    name="patient_dim", sk="patient_sk", key="patient_id",
    tracked=("gender", "birth_date"),
    columns=("patient_id", "gender", "birth_date"),
    on_insert=lambda as_of: {
        "age_band": age_band(F.col("birth_date"), as_of),
        "insurance_tier": F.lit("STANDARD"),
    },
)

FACILITY = Scd2Spec(
    name="facility_dim", sk="facility_sk", key="provider_ccn",
    tracked=("type_of_control", "number_of_beds"),
    columns=("provider_ccn", "facility_name", "state_code", "type_of_control", "number_of_beds"),
)

PHYSICIAN = Scd2Spec(
    name="physician_dim", sk="physician_sk", key="npi",
    tracked=("prscrbr_type", "prscrbr_state"),
    columns=("npi", "prscrbr_name", "prscrbr_type", "prscrbr_state"),
    has_eff_to=False,
)

DIAGNOSIS_COLUMNS = ("diag_sk", "icd10_code", "description", "chapter", "severity_tier")
DATE_COLUMNS = ("date_sk", "calendar_date", "year", "month", "quarter", "month_name", "is_holiday")


def extract_facilities(hospital_cost: DataFrame, lineage: bool = False) -> DataFrame:
    """Facility attributes of every cost report, beds parsed to whole numbers."""
    extra = ["rpt_rec_num", "load_time", "source_file"] if lineage else []
    return hospital_cost.select(
        "provider_ccn", "facility_name", "state_code", "type_of_control",
        parse_number("number_of_beds").alias("number_of_beds"), *extra)


def physician_rows(drug_data: DataFrame) -> DataFrame:
    """Prescriber attributes of every raw row (before de-duplication)."""
    return drug_data.select(
        F.col("prscrbr_npi").alias("npi"),
        F.concat(F.col("prscrbr_first_name"), F.lit(" "),
                 F.col("prscrbr_last_org_name")).alias("prscrbr_name"),
        F.col("prscrbr_type"),
        F.col("prscrbr_state_abrvtn").alias("prscrbr_state"),
    )


def extract_physicians(drug_data: DataFrame) -> DataFrame:
    """Distinct prescribers over npi, name, specialty and state."""
    return physician_rows(drug_data).distinct()


def classify_diagnoses(icd_codes: DataFrame, lineage: bool = False) -> DataFrame:
    """Trimmed codes with chapter (first character of the untrimmed code) and tier."""
    chapter = F.left(F.col("icd_code"), F.lit(1))
    extra = ["load_time", "source_file"] if lineage else []
    return icd_codes.where(F.col("icd_code").isNotNull()).select(
        F.trim("icd_code").alias("icd10_code"),
        F.trim("description").alias("description"),
        chapter.alias("chapter"),
        severity_tier(chapter).alias("severity_tier"),
        *extra,
    )


def classify_diagnoses_alt(icd_codes: DataFrame) -> DataFrame:
    """The alternative preview rule: no trimming or filtering."""
    chapter = F.left(F.col("icd_code"), F.lit(1))
    return icd_codes.select("icd_code", "description", chapter.alias("chapter"),
                            severity_tier_alt(chapter).alias("severity_tier"))


def calendar_rows(dates: DataFrame, date_col: str = "calendar_date") -> DataFrame:
    """Distinct non-NULL dates with their calendar parts."""
    d = dates.select(F.col(date_col).alias("calendar_date")).where(
        F.col("calendar_date").isNotNull()).distinct()
    return d.select("calendar_date", *date_parts("calendar_date"),
                    F.lit(False).alias("is_holiday"))


def load_date_dim(existing: DataFrame | None, dates: DataFrame,
                  date_col: str = "claim_date") -> DataFrame:
    """Insert unseen dates after the current maximum key; existing rows stay."""
    fresh = calendar_rows(dates, date_col)
    if existing is None:
        return assign_keys(fresh, "date_sk", 0).select(*DATE_COLUMNS)
    fresh = fresh.join(existing.select("calendar_date"), "calendar_date", "left_anti")
    start = max_key(existing, "date_sk")
    return existing.select(*DATE_COLUMNS).unionByName(
        assign_keys(fresh, "date_sk", start).select(*DATE_COLUMNS))


def initial_load(source: DataFrame, spec: Scd2Spec, as_of: dt.date | str) -> DataFrame:
    """First load into an empty versioned dimension: every source row is a
    current version (duplicates included)."""
    day = F.lit(str(as_of)).cast("date")
    rows = new_versions(source.select(*spec.columns), spec, day)
    return assign_keys(rows, spec.sk, 0).select(*spec.output_columns())


def current(dim: DataFrame) -> DataFrame:
    """Live versions of a versioned dimension."""
    return dim.where(F.col("is_current"))


def empty_diagnosis_dim(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "diag_sk bigint, icd10_code string, description string, chapter string, "
            "severity_tier string")
