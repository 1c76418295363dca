"""The raw (landed) tables and their column layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Positional fields of a prescription line (22 fields).
DRUG_FIELDS = (
    "prscrbr_npi", "prscrbr_last_org_name", "prscrbr_first_name", "prscrbr_city",
    "prscrbr_state_abrvtn", "prscrbr_state_fips", "prscrbr_type", "prscrbr_type_src",
    "brnd_name", "gnrc_name", "tot_clms", "tot_30day_fills", "tot_day_suply", "tot_drug_cst",
    "tot_benes", "ge65_sprsn_flag", "ge65_tot_clms", "ge65_tot_30day_fills",
    "ge65_tot_drug_cst", "ge65_tot_day_suply", "ge65_bene_sprsn_flag", "ge65_tot_benes",
)

# Positional fields of a hospital cost-report line (the first 31 fields).
COST_FIELDS = (
    "rpt_rec_num", "provider_ccn", "facility_name", "street_address", "city", "state_code",
    "zip_code", "county", "medicare_cbsa_number", "rural_versus_urban",
    "fiscal_year_begin_date", "fiscal_year_end_date", "type_of_control", "number_of_beds",
    "total_bed_days_available", "total_days_title_xviii", "total_days_total",
    "total_discharges_title_xviii", "total_discharges_total", "inpatient_revenue",
    "outpatient_revenue", "total_patient_revenue", "less_contractual", "net_patient_revenue",
    "less_total_operating", "net_income_from_service", "net_income", "drg_amounts_other_than",
    "total_ime_payment", "allowable_dsh_percentage", "cost_to_charge_ratio",
)

# Fields of a diagnosis-code line (tab-separated).
ICD_FIELDS = ("icd_code", "description")

# Landing-area folder of each feed and the raw table it loads.
FEED_TABLES = {
    "MUP_CSV": "drug_data",
    "Cost_csv": "hospital_cost",
    "icd_text": "icd_codes",
    "json_file": "bundle_docs",
}

RAW_TABLES = ("drug_data", "hospital_cost", "icd_codes", "bundle_docs")


def read_raw(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """One landed table stored as ``<folder>/<name>.parquet``.

    A table stored as fewer splits than the cluster has cores (a small file
    with one row group) is spread over all cores, since the parsing that
    follows is CPU-bound; large tables already arrive as many splits and are
    left as they are.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread_small(df) if spread else df


# Larger tables have enough splits, and moving them would cost more than idle cores do.
SMALL_BYTES = 256 << 20


def spread_small(df: DataFrame) -> DataFrame:
    """Round-robin a small table over all cores if it has fewer partitions."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    cores = df.sparkSession.sparkContext.defaultParallelism
    if size <= SMALL_BYTES and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def data_columns(name: str) -> tuple[str, ...]:
    """Columns that carry landed data (not lineage) of a raw table."""
    return {
        "drug_data": DRUG_FIELDS,
        "hospital_cost": COST_FIELDS,
        "icd_codes": ICD_FIELDS,
        "bundle_docs": ("raw_json",),
    }[name]
