"""One job per published query: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the landed tables as ``<name>.parquet``. Jobs that
publish tables write them under a fresh folder inside the session's shared
checkpoint folder and return what they wrote. Reports over warehouse tables can
read a stored warehouse instead: ``report(spark, warehouse=folder)``.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators import claims as claim_reports
from carestar.operators import dims, episodes, facts, marts, outliers, quality
from carestar.operators.dims import FACILITY, PHYSICIAN
from carestar.operators.episodes import GAP_DAYS
from carestar.operators.joins import lookup
from carestar.operators.scd import scd2_replay
from carestar.plans.build import StoredWarehouse, WarehouseBuild
from carestar.session import apply_job_conf
from carestar.sources import bundles as bundle_src
from carestar.sources.delimited import bad_csv_lines
from carestar.sources.raw import RAW_TABLES, data_columns, read_raw

# Window of the load audit.
AUDIT_NOW = dt.datetime(2026, 6, 30, 0, 0, 0)
AUDIT_HOURS = 24


def job(fn):
    """Run a job with the session settings every job relies on (UTC time
    zone, JSON reading rules)."""
    @functools.wraps(fn)
    def run(spark: SparkSession, source_dir: str, *args, **kwargs) -> DataFrame:
        apply_job_conf(spark)
        return fn(spark, source_dir, *args, **kwargs)
    return run


def report(fn):
    """Run a report over warehouse tables: those of ``warehouse``, a folder that
    refreshes keep up to date, or without one those built from ``source_dir``."""
    @functools.wraps(fn)
    def run(spark: SparkSession, source_dir: str | None = None, *args, warehouse: str | None = None,
            **kwargs) -> DataFrame:
        tables = (StoredWarehouse(spark, warehouse, source_dir) if warehouse
                  else _build(spark, source_dir, fn.__name__))
        return fn(tables, *args, **kwargs)
    del run.__wrapped__  # callers see the parameters of run
    return run


def _build(spark: SparkSession, source_dir: str, label: str) -> WarehouseBuild:
    return WarehouseBuild(spark, source_dir, label=label)


# -- bundles and extraction ------------------------------------------------------

@job
def load_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw bundle table: whole document, id, type and entry count."""
    return _build(spark, source_dir, "load_bundles").bundles().select(
        "complete_raw", "patient_id", "resource_type", "entry_count")


@job
def flatten_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return bundle_src.flatten_entries(_build(spark, source_dir, "flatten_entries").bundles())


@job
def extract_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return bundle_src.extract_patients(_build(spark, source_dir, "extract_patients").bundles())


@job
def extract_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    return bundle_src.extract_conditions(_build(spark, source_dir, "extract_conditions").bundles())


@job
def extract_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return bundle_src.extract_claims(_build(spark, source_dir, "extract_claims").bundles())


@job
def adjudicate_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    claims = bundle_src.extract_claims(_build(spark, source_dir, "adjudicate_claims").bundles())
    return facts.adjudicate(claims).select("claim_id", "claim_status", "billed_amount",
                                           "paid_amount", "claim_decision")


@job
def extract_facilities(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.extract_facilities(read_raw(spark, source_dir, "hospital_cost"))


@job
def extract_physicians(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.extract_physicians(read_raw(spark, source_dir, "drug_data"))


@job
def classify_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.classify_diagnoses(read_raw(spark, source_dir, "icd_codes"))


@job
def classify_diagnoses_alt(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.classify_diagnoses_alt(read_raw(spark, source_dir, "icd_codes"))


@job
def fiscal_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct fiscal year-end dates of the cost reports with calendar parts."""
    from carestar.functions import parse_us_date
    cost = read_raw(spark, source_dir, "hospital_cost")
    return dims.calendar_rows(cost.select(parse_us_date("fiscal_year_end_date").alias("d")), "d")


@job
def backfill_fiscal_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cost-report table with ``fiscal_year`` filled from the
    strictly parsed fiscal year-end date (a new table, never the stream's
    own output)."""
    b = _build(spark, source_dir, "backfill_fiscal_year")
    written = b.wh.publish("hospital_cost_fy", facts.with_fiscal_year(b.raw("hospital_cost")))
    return written.select("rpt_rec_num", "provider_ccn", "fiscal_year_end_date", "fiscal_year",
                          "load_time", "source_file")


@job
def capacity_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.capacity_tiers(read_raw(spark, source_dir, "hospital_cost"))


# -- dimensions --------------------------------------------------------------------

@job
def load_patient_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir, "load_patient_dim").patient_dim_two_runs()


@job
def load_facility_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir, "load_facility_dim").facility_dim_two_runs()


@job
def load_physician_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir, "load_physician_dim").physician_dim_two_runs()


@job
def load_diagnosis_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir, "load_diagnosis_dim").diagnosis_dim()


@job
def load_date_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir, "load_date_dim").date_dim()


def _file_runs(rows: DataFrame) -> DataFrame:
    """Tag rows with their file's load run: (first load time, file) orders
    the runs, the UTC date of that time is the run's load date. One row per
    file is computed and joined back (a size-checked broadcast)."""
    per_file = rows.groupBy(F.col("source_file").alias("__file")).agg(
        F.min("load_time").alias("__t"))
    tagged = lookup(rows, per_file, "source_file", "__file", how="inner")
    return (tagged.withColumn("run", F.struct(F.col("__t"), F.col("source_file")))
            .withColumn("as_of", F.to_date("__t")).drop("__t"))


@job
def patient_dim_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient history as if loaded once per load day, in order."""
    return _build(spark, source_dir, "patient_dim_history_replay").patient_history()


def _physician_history(b: WarehouseBuild) -> DataFrame:
    raw = b.raw("drug_data")
    per_row = raw.select(
        F.col("prscrbr_npi").alias("npi"),
        F.concat(F.col("prscrbr_first_name"), F.lit(" "), F.col("prscrbr_last_org_name"))
        .alias("prscrbr_name"),
        "prscrbr_type", F.col("prscrbr_state_abrvtn").alias("prscrbr_state"),
        "load_time", "source_file")
    source = _file_runs(per_row).select(*PHYSICIAN.columns, "run", "as_of").distinct()
    return b.wh.publish("physician_dim_replayed", scd2_replay(source, PHYSICIAN))


@job
def physician_dim_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prescriber history as if loaded once per prescription file, in load order."""
    return _physician_history(_build(spark, source_dir, "physician_dim_history_replay"))


@job
def facility_dim_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility history as if loaded once per cost-report file, in load order."""
    b = _build(spark, source_dir, "facility_dim_history_replay")
    rows = dims.extract_facilities(b.raw("hospital_cost"), lineage=True)
    source = _file_runs(rows)
    return b.wh.publish("facility_dim_replayed", scd2_replay(source, FACILITY))


@job
def prescriber_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prescribers with more than one version after the per-file replay."""
    dim = _physician_history(_build(spark, source_dir, "prescriber_changes"))
    return (dim.where(F.col("npi").isNotNull()).groupBy("npi").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("is_current").alias("current_versions"),
        F.min("eff_from").alias("first_eff_from"),
        F.max("eff_from").alias("last_eff_from"))
        .where(F.col("versions") > 1))


# -- facts -----------------------------------------------------------------------

@job
def load_fact_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir, "load_fact_claims").fact_claims()


@job
def load_fact_drug_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir, "load_fact_drug_spend").fact_drug_spend()


@job
def load_fact_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir, "load_fact_capacity").fact_capacity()


# -- marts -------------------------------------------------------------------------

@report
def claims_summary(b: WarehouseBuild) -> DataFrame:
    return b.claims_summary()


@report
def claims_by_month(b: WarehouseBuild) -> DataFrame:
    return b.claims_by_month()


@report
def monthly_claims_trend(b: WarehouseBuild) -> DataFrame:
    """The documented user query: monthly totals in calendar order."""
    return marts.monthly_trend(b.claims_by_month())


@report
def drug_analytics(b: WarehouseBuild) -> DataFrame:
    return b.drug_analytics()


@report
def capacity_kpi(b: WarehouseBuild) -> DataFrame:
    return b.capacity_kpi()


@report
def patient_summary(b: WarehouseBuild) -> DataFrame:
    return b.patient_summary()


@report
def billed_by_age_band(b: WarehouseBuild) -> DataFrame:
    return marts.billed_by_age_band(b.claims_summary())


@report
def claims_by_decision(b: WarehouseBuild) -> DataFrame:
    return marts.claims_by_decision(b.claims_summary())


@report
def benes_by_specialty(b: WarehouseBuild) -> DataFrame:
    return marts.benes_by_specialty(b.drug_analytics())


@report
def capacity_tier_counts(b: WarehouseBuild) -> DataFrame:
    return marts.capacity_tier_counts(b.capacity_kpi())


@report
def spend_by_drug_type(b: WarehouseBuild) -> DataFrame:
    return marts.spend_by_drug_type(b.drug_analytics())


@job
def drug_spend_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish drug spend by prescriber state and drug type."""
    b = _build(spark, source_dir, "drug_spend_by_state")
    # The mart has no dates, so the fact's rows do without the date dimension and the claims behind it.
    rows = facts.drug_spend_rows(b.raw("drug_data"), b.physician_dim())
    return b.wh.publish("gold_drug_spend_by_state", marts.drug_spend_by_state(rows, b.physician_dim()))


@job
def capacity_by_fiscal_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Beds and facilities per fiscal year, also of years without claims."""
    return marts.capacity_by_fiscal_year(read_raw(spark, source_dir, "hospital_cost"))


@report
def current_claims(b: WarehouseBuild) -> DataFrame:
    """Every claim once, as last submitted."""
    return marts.current_claims(facts.adjudicate(b.claims().withColumn("billed_cents", F.col("billed_amount"))))


@report
def claims_with_patient_history(b: WarehouseBuild) -> DataFrame:
    """Every claim with the patient's attributes on the day it landed."""
    return claim_reports.claims_with_patient_history(b.claims(), b.patient_history())


@report
def claims_by_diagnosis(b: WarehouseBuild) -> DataFrame:
    """Claims, billing and denials by the diagnosis that claims name."""
    return claim_reports.claims_by_diagnosis(b.claims(), b.diagnosis_dim())


@report
def hospital_scorecard(b: WarehouseBuild) -> DataFrame:
    """Each hospital's claims beside the revenue and income it reports."""
    return claim_reports.hospital_scorecard(b.claims(), b.raw("hospital_cost"))


@job
def drug_cost_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost of each drug from year to year, repeated lines counted once."""
    return marts.drug_cost_by_year(read_raw(spark, source_dir, "drug_data"))


@report
def care_episodes(b: WarehouseBuild, gap_days: int = GAP_DAYS) -> DataFrame:
    """Each patient's claims as episodes, separated by more than ``gap_days`` days without a claim."""
    submitted = facts.adjudicate(b.claims().withColumn("billed_cents", F.col("billed_amount")))
    return episodes.care_episodes(marts.current_claims(submitted), gap_days)


@job
def implausible_drug_costs(spark: SparkSession, source_dir: str, factor: float = outliers.FACTOR) -> DataFrame:
    """Publish the prescriptions that cost ``factor`` times their drug's median per claim, and report each drug's cost without them."""
    b = _build(spark, source_dir, "implausible_drug_costs")
    judged = outliers.judged_costs(b.raw("drug_data"), factor)
    b.wh.publish("implausible_prescriptions", judged.where("implausible").drop("implausible"))
    return outliers.implausible_drug_costs(judged)


@report
def dashboard(b: WarehouseBuild) -> DataFrame:
    """Headline figures of the claims, patient, drug and capacity marts."""
    return marts.dashboard_figures(b.claims_summary(), b.patient_summary(), b.drug_analytics(), b.capacity_kpi())


@job
def dashboard_from_stored_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a warehouse once, then report its headline figures from the stored marts alone."""
    b = _build(spark, source_dir, "dashboard")
    for mart in (b.claims_summary, b.patient_summary, b.drug_analytics, b.capacity_kpi):
        mart()
    return dashboard(spark, warehouse=b.wh.root)


@report
def top_patients_by_billed(b: WarehouseBuild, k: int = 100) -> DataFrame:
    return marts.top_patients_by_billed(
        b.patient_summary(), k)


# -- claims reports --------------------------------------------------------------

@report
def orphan_claims(b: WarehouseBuild) -> DataFrame:
    """Valid claims whose patient reference matches no Patient resource."""
    known = b.patients().where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    claims = b.claims()
    return (claims.join(known, claims["patient_id_raw"] == known["patient_id"], "left_anti")
            .select("claim_id", "patient_id_raw", "claim_date", "billed_amount"))


@report
def claim_resubmissions(b: WarehouseBuild) -> DataFrame:
    claims = b.claims()
    return (claims.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("claim_status").alias("statuses"),
        F.count_distinct("bundle_id").alias("documents"))
        .where(F.col("occurrences") > 1))


@report
def conditions_by_severity(b: WarehouseBuild) -> DataFrame:
    """Recorded conditions per severity tier and chapter of the code list."""
    codes = b.diagnosis_dim().select(F.col("icd10_code").alias("__code"), "severity_tier", "chapter")
    rows = lookup(b.conditions(), codes, "diagnosis_code", "__code")
    return rows.groupBy("severity_tier", "chapter").agg(
        F.count(F.lit(1)).alias("conditions"),
        F.count_distinct("diagnosis_code").alias("distinct_codes"))


@report
def approx_unique_patients_by_month(b: WarehouseBuild,
                                    sketch_bits: int = 14) -> DataFrame:
    """Claims and approximate distinct patients per claim month.

    The sketches have 2**``sketch_bits`` slots: an error of about 0.8%, and
    next to none in months with few patients.
    """
    claims = b.claims()
    return (claims.where(F.col("claim_date").isNotNull())
            .groupBy(F.year("claim_date").alias("year"), F.month("claim_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("claims"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("patient_id_raw", F.lit(sketch_bits))).cast("double")
                 .alias("approx_patients")))


# -- quality checks ----------------------------------------------------------------

def _two_run_dims(b: WarehouseBuild) -> dict[str, DataFrame]:
    return {
        "patient_dim": b.patient_dim_two_runs(stored=True),
        "facility_dim": b.facility_dim_two_runs(stored=True),
        "physician_dim": b.physician_dim_two_runs(stored=True),
        "diagnosis_dim": b.diagnosis_dim(),
        "date_dim": b.date_dim(),
    }


_NATURAL_KEYS = {"patient_dim": "patient_id", "facility_dim": "provider_ccn", "physician_dim": "npi",
                 "diagnosis_dim": "icd10_code", "date_dim": "calendar_date"}
_VERSIONED = {"patient_dim", "facility_dim", "physician_dim"}


@report
def duplicate_natural_keys(b: WarehouseBuild) -> DataFrame:
    d = _two_run_dims(b)
    return quality.duplicate_natural_keys({n: (t, _NATURAL_KEYS[n]) for n, t in d.items()})


@report
def duplicate_key_summary(b: WarehouseBuild) -> DataFrame:
    d = _two_run_dims(b)
    return quality.duplicate_key_summary(
        {n: (t, _NATURAL_KEYS[n], n in _VERSIONED) for n, t in d.items()})


@report
def current_row_counts(b: WarehouseBuild) -> DataFrame:
    tables = _two_run_dims(b)
    tables.update({"fact_claims": b.fact_claims(), "fact_drug_spend": b.fact_drug_spend(),
                   "fact_capacity": b.fact_capacity()})
    return quality.current_row_counts(tables)


@report
def table_row_counts(b: WarehouseBuild) -> DataFrame:
    return quality.table_row_counts({
        "patient_dim": b.patient_dim(), "facility_dim": b.facility_dim(),
        "physician_dim": b.physician_dim(), "diagnosis_dim": b.diagnosis_dim(),
        "date_dim": b.date_dim(), "fact_claims": b.fact_claims(),
        "fact_drug_spend": b.fact_drug_spend(), "fact_capacity": b.fact_capacity(),
        "gold_claims_summary": b.claims_summary(), "gold_drug_analytics": b.drug_analytics(),
        "gold_capacity_kpi": b.capacity_kpi(), "mv_claims_by_month": b.claims_by_month(),
        "gold_patient_summary": b.patient_summary()})


@report
def fact_key_coverage(b: WarehouseBuild) -> DataFrame:
    return quality.fact_key_coverage({
        "fact_claims": (b.fact_claims(), ["patient_sk", "facility_sk", "diag_sk", "date_sk"]),
        "fact_drug_spend": (b.fact_drug_spend(), ["physician_sk", "facility_sk", "date_sk"]),
        "fact_capacity": (b.fact_capacity(), ["facility_sk", "date_sk"])})


@report
def dimension_join_match_counts(b: WarehouseBuild) -> DataFrame:
    fc, fd, fk = b.fact_claims(), b.fact_drug_spend(), b.fact_capacity()
    return quality.dimension_join_match_counts([
        ("fact_claims", fc, "patient_sk", "patient_dim", b.patient_dim(), "patient_sk"),
        ("fact_claims", fc, "date_sk", "date_dim", b.date_dim(), "date_sk"),
        ("fact_claims", fc, "facility_sk", "facility_dim", b.facility_dim(), "facility_sk"),
        ("fact_claims", fc, "diag_sk", "diagnosis_dim", b.diagnosis_dim(), "diag_sk"),
        ("fact_drug_spend", fd, "physician_sk", "physician_dim", b.physician_dim(), "physician_sk"),
        ("fact_drug_spend", fd, "date_sk", "date_dim", b.date_dim(), "date_sk"),
        ("fact_capacity", fk, "facility_sk", "facility_dim", b.facility_dim(), "facility_sk"),
        ("fact_capacity", fk, "date_sk", "date_dim", b.date_dim(), "date_sk")])


@report
def source_vs_target_counts(b: WarehouseBuild) -> DataFrame:

    def pair(name: str, src: DataFrame, tgt: DataFrame) -> DataFrame:
        marks = (src.select(F.lit(1).alias("s"), F.lit(0).alias("t"))
                 .unionByName(tgt.select(F.lit(0).alias("s"), F.lit(1).alias("t"))))
        return marks.agg(F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_rows"),
                         F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("target_rows")
                         ).select(F.lit(name).alias("check_name"), "source_rows", "target_rows")

    return (pair("drug_data", b.raw("drug_data"), b.fact_drug_spend())
            .unionByName(pair("hospital_cost", b.raw("hospital_cost"), b.fact_capacity()))
            .unionByName(pair("icd_codes", b.raw("icd_codes"), b.diagnosis_dim()))
            .unionByName(pair("patients", b.patients(), b.patient_dim())))


@report
def patient_key_cardinality(b: WarehouseBuild) -> DataFrame:
    return quality.patient_key_cardinality(b.fact_claims(), b.patient_dim())


@report
def key_ranges(b: WarehouseBuild) -> DataFrame:
    fk = b.fact_capacity()
    return (quality.key_range(fk, "facility_sk", "capacity_facility_sk")
            .unionByName(quality.key_range(fk, "date_sk", "capacity_date_sk"))
            .unionByName(quality.key_range(b.capacity_kpi(), "fiscal_year", "kpi_fiscal_year")))


@report
def null_age_band_count(b: WarehouseBuild) -> DataFrame:
    return quality.null_age_band_count(b.patient_dim(), b.fact_claims())


@report
def join_fanout(b: WarehouseBuild) -> DataFrame:
    return quality.join_fanout(b.raw("drug_data"), b.physician_dim())


@job
def extreme_cost_count(spark: SparkSession, source_dir: str, threshold: int = 10_000_000) -> DataFrame:
    return quality.extreme_cost_count(read_raw(spark, source_dir, "drug_data"), threshold)


@job
def top_drug_costs(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return quality.top_drug_costs(read_raw(spark, source_dir, "drug_data"), k)


@job
def drug_cost_outliers(spark: SparkSession, source_dir: str, threshold: int = 100_000_000,
                       k: int = 10) -> DataFrame:
    return quality.drug_cost_outliers(read_raw(spark, source_dir, "drug_data"), threshold, k)


@job
def top_cost_per_claim(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return quality.top_cost_per_claim(read_raw(spark, source_dir, "drug_data"), k)


@job
def latest_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.latest_loads(read_raw(spark, source_dir, "drug_data"))


@report
def facilities_with_several_current_rows(b: WarehouseBuild) -> DataFrame:
    return quality.facilities_with_several_current_rows(b.facility_dim_two_runs())


@job
def preview_table(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Up to n raw prescription rows, in no particular order (a sample look)."""
    return (read_raw(spark, source_dir, "drug_data")
            .select("prscrbr_npi", "brnd_name", "tot_drug_cst", "load_time", "source_file")
            .limit(n))


@job
def load_history(spark: SparkSession, source_dir: str, now: dt.datetime = AUDIT_NOW,
                 hours: int = AUDIT_HOURS) -> DataFrame:
    return quality.load_history({t: read_raw(spark, source_dir, t) for t in RAW_TABLES}, now, hours)


@job
def ingest_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    from carestar.sources.raw import FEED_TABLES
    return quality.ingest_backlog(
        read_raw(spark, source_dir, "landed_files"),
        {feed: read_raw(spark, source_dir, t) for feed, t in FEED_TABLES.items()})


@job
def repeated_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.repeated_raw_rows(
        {t: (read_raw(spark, source_dir, t), list(data_columns(t))) for t in RAW_TABLES})


@job
def skipped_json_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files the document load skips, with their document and malformed counts."""
    checked = bundle_src.document_checks(read_raw(spark, source_dir, "bundle_docs"))
    return bundle_src.bad_files(checked)


@job
def quarantine_bad_csv_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write landed CSV lines with broken quoting to a quarantine table."""
    b = _build(spark, source_dir, "quarantine_bad_csv_rows")
    return b.wh.publish("quarantine_csv_lines", bad_csv_lines(b.raw("feed_lines")))


# -- added reports ---------------------------------------------------------------

@job
def facility_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities whose control type or bed count changed across cost-report
    files (per-file replay), with their versions and first/last load dates."""
    b = _build(spark, source_dir, "facility_changes")
    source = _file_runs(dims.extract_facilities(b.raw("hospital_cost"), lineage=True))
    dim = b.wh.publish("facility_dim_replayed", scd2_replay(source, FACILITY))
    return (dim.where(F.col("provider_ccn").isNotNull()).groupBy("provider_ccn").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("is_current").alias("current_versions"),
        F.count_distinct(F.struct("type_of_control", "number_of_beds")).alias("distinct_states"),
        F.min("eff_from").alias("first_eff_from"),
        F.max("eff_from").alias("last_eff_from"))
        .where(F.col("distinct_states") > 1))


@report
def claim_status_mapping(b: WarehouseBuild) -> DataFrame:
    """Each claim status as written, the decision it maps to, and how many
    valid claims and how much billing carry it; shows statuses such as
    'ACTIVE' or 'Active ' that fall to PENDING because the match is exact."""
    claims = facts.adjudicate(b.claims())
    return claims.groupBy("claim_status", "claim_decision").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("billed_amount").cast("decimal(38,0)").alias("total_billed"))


@job
def unparseable_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per measure of the raw prescription rows: values present, values that
    are not plain numbers (and so drop out of every sum), and how many of
    those are suppressed ('*'), words, thousands separators or currency."""
    from carestar.functions import parse_number
    raw = read_raw(spark, source_dir, "drug_data")
    measures = ["tot_clms", "tot_drug_cst", "tot_benes"]
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("m")
    ).select("m.measure", "m.value")
    bad = F.col("value").isNotNull() & parse_number(F.col("value")).isNull()
    return stacked.groupBy("measure").agg(
        F.count("value").alias("present"),
        F.count_if(bad).alias("unparseable"),
        F.count_if(bad & (F.trim("value") == "*")).alias("suppressed"),
        F.count_if(bad & F.col("value").rlike("[A-Za-z]")).alias("words"),
        F.count_if(bad & F.col("value").rlike("[0-9],[0-9]")).alias("thousands_separators"),
        F.count_if(bad & F.col("value").contains("$")).alias("currency"))
