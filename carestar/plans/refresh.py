"""Scheduled warehouse runs: full refresh and incremental refresh.

A run takes a batch of raw rows per feed (everything for a full refresh, the
newly loaded rows for an incremental one) and, in order:

1. appends the batch to the raw tables and the raw bundle table,
2. applies the versioned loads (patients, facilities, prescribers), the
   code-list releases and the date dimension to the batch,
3. appends the batch's facts keyed against the current dimensions,
4. rebuilds the five marts from all facts, the cost reports and the prescriptions' stored sums.

Each dimension is published in one write per run; facts and raw tables only
grow. A run that stopped halfway is repeated by the next one, which overwrites what
it left. Returns the row count of every table after the run.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators import dims, facts, marts, quality
from carestar.operators.dims import FACILITY, PATIENT, PHYSICIAN
from carestar.operators.facts import CAPACITY_COLUMNS, CLAIM_COLUMNS, DRUG_SPEND_COLUMNS
from carestar.operators.releases import apply_releases, judge_releases
from carestar.operators.scd import Scd2Spec, scd2_apply
from carestar.plans.build import FIRST_RUN, SECOND_RUN
from carestar.plans.warehouse import FINISHED, Warehouse
from carestar.session import apply_job_conf, new_run_root
from carestar.sources import bundles as bundle_src
from carestar.sources.raw import FEED_TABLES, RAW_TABLES, read_raw
from carestar.streaming.ingest import loaded_batches, loaded_files, loaded_rows

STORED_TABLES = ("patient_dim", "facility_dim", "physician_dim", "diagnosis_dim", "date_dim", "fact_claims",
                 "fact_drug_spend", "fact_capacity", "gold_claims_summary", "gold_drug_analytics",
                 "gold_capacity_kpi", "gold_patient_summary")
# Sums of prescriptions by prescriber and drug, a part for each run.
DRUG_SUMS = "drug_sums"


def _versioned(wh: Warehouse, spec: Scd2Spec, source: DataFrame, as_of: dt.date) -> DataFrame:
    before = wh.before(spec.name)
    if before is not None:
        # Stored, as the load reads its source several times and the raw rows behind it are many more.
        source = wh.publish(f"{spec.name}_source", source)
        return wh.publish(spec.name, scd2_apply(before, source, spec, as_of))
    return wh.publish(spec.name, dims.initial_load(source, spec, as_of))


def _drug_mart(wh: Warehouse, drug_data: DataFrame, physician_dim: DataFrame) -> DataFrame:
    """Add new prescriptions to the stored sums and publish the mart from them.

    No earlier prescription is read again, also if prescribers have changed.
    """
    sums = wh.append(DRUG_SUMS, marts.prescriber_sums(drug_data))
    added_up = marts.add_up(sums, single=wh.added_before(DRUG_SUMS) is None)
    return wh.publish("gold_drug_analytics", marts.drug_mart(added_up, physician_dim))


def code_releases(wh: Warehouse, icd_codes: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Record what became of new code-list releases and publish the diagnosis dimension.

    ``files`` names the releases' files where some may have no rows.
    """
    existing = wh.before("diagnosis_dim")
    if existing is None:
        existing = dims.empty_diagnosis_dim(wh.spark)
    recorded = wh.added_before("code_list_releases")
    last = recorded.agg(F.max("release_no")).first()[0] if recorded is not None else None
    wh.append("code_list_releases", judge_releases(icd_codes, existing, files, after=last or 0))
    return wh.publish("diagnosis_dim", apply_releases(existing, icd_codes, wh.added("code_list_releases")))


def run_batch(spark: SparkSession, wh: Warehouse, batch: dict[str, DataFrame], as_of: dt.date,
              drug_spend_as_of: dt.date | None = None,
              raw_tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Apply one batch of raw rows to the warehouse; returns table row counts.

    ``raw_tables`` are the raw tables as loaded so far (this batch included), of
    which the capacity mart reads the cost reports. When the caller has no raw
    layer of its own, leave it out: the batch is then appended to raw copies
    kept in the warehouse.
    """
    apply_job_conf(spark)
    with wh.run():
        if raw_tables is None:
            raw_tables = {name: wh.append(f"raw_{name}", batch[name]) for name in RAW_TABLES}
        documents = bundle_src.loaded_documents(
            batch["bundle_docs"], stage=lambda df: wh.publish("documents_checked", df))
        return _apply(wh, batch, documents, raw_tables["hospital_cost"], as_of, drug_spend_as_of)


def _apply(wh: Warehouse, batch: dict[str, DataFrame], documents: DataFrame, raw_cost: DataFrame, as_of: dt.date,
           drug_spend_as_of: dt.date | None = None, code_files: DataFrame | None = None) -> DataFrame:
    """Bring dimensions, facts and marts up to date with a batch and its parsed ``documents``."""
    wh.append("patient_raw", bundle_src.bundle_rows(documents))
    wh.append("claims_extract", bundle_src.extract_claims(wh.added("patient_raw"), lineage=True, details=True))
    claims, patients = wh.added("claims_extract"), bundle_src.extract_patients(wh.added("patient_raw"))

    date_dim = wh.publish("date_dim", dims.load_date_dim(wh.before("date_dim"), claims))

    def drug_tables() -> dict[str, DataFrame]:
        physician_dim = _versioned(wh, PHYSICIAN, dims.extract_physicians(batch["drug_data"]), as_of)
        fact_drug = wh.append_keyed("fact_drug_spend", facts.drug_spend_rows(
            batch["drug_data"], physician_dim, date_dim, drug_spend_as_of or as_of),
            "drug_spend_sk", DRUG_SPEND_COLUMNS)
        return {"physician_dim": physician_dim, "fact_drug_spend": fact_drug,
                "gold_drug_analytics": _drug_mart(wh, batch["drug_data"], physician_dim)}

    def capacity_tables(facility_dim: DataFrame) -> dict[str, DataFrame]:
        fact_capacity = wh.append_keyed("fact_capacity", facts.capacity_fact_rows(
            batch["hospital_cost"], facility_dim, date_dim), "capacity_sk", CAPACITY_COLUMNS)
        return {"fact_capacity": fact_capacity, "gold_capacity_kpi": wh.publish("gold_capacity_kpi", marts.capacity_kpi(
            fact_capacity, facility_dim, date_dim, raw_cost))}

    # Tables that don't need each other are built side by side, so that cores are not idle while one
    # is planned or its last tasks run. After an error the others still end before the run does.
    with ThreadPoolExecutor() as pool:
        drugs = pool.submit(inheritable_thread_target(wh.spark)(drug_tables))
        facility_dim = _versioned(wh, FACILITY, dims.extract_facilities(batch["hospital_cost"]), as_of)
        capacity = pool.submit(inheritable_thread_target(wh.spark)(capacity_tables), facility_dim)
        patient_dim = _versioned(wh, PATIENT, patients, as_of)
        diagnosis_dim = code_releases(wh, batch["icd_codes"], code_files)
        fact_claims = wh.append_keyed("fact_claims", facts.claim_fact_rows(
            facts.adjudicate(claims), patient_dim, date_dim), "claim_sk", CLAIM_COLUMNS)
        summary = wh.publish("gold_claims_summary", marts.claims_summary(
            fact_claims, patient_dim, date_dim, facility_dim, diagnosis_dim))
        patient_mart = wh.publish("gold_patient_summary", marts.patient_summary(patient_dim, fact_claims))
        tables = {
            "patient_dim": patient_dim, "facility_dim": facility_dim, "diagnosis_dim": diagnosis_dim,
            "date_dim": date_dim, "fact_claims": fact_claims, "gold_claims_summary": summary,
            "mv_claims_by_month": wh.view("mv_claims_by_month", marts.claims_by_month(summary)),
            "gold_patient_summary": patient_mart, **drugs.result(), **capacity.result(),
        }
    return quality.table_row_counts(tables)


def refresh_from_streams(spark: SparkSession, ingested: str, warehouse: str, as_of: dt.date) -> DataFrame:
    """Bring a warehouse up to date with the landed files that the streams loaded.

    ``ingested`` is the folder that the streams write to. Only files that no
    earlier refresh took are applied, and their cost reports get their fiscal
    year. Without new files nothing changes. Returns the tables' row counts.

    A refresh that stopped halfway is repeated by the next one, with any files that
    have come since.
    """
    apply_job_conf(spark)
    wh = Warehouse(spark, warehouse)
    batches = loaded_batches(spark, ingested)
    if wh.exists(FINISHED):
        batches = batches.join(wh.read(FINISHED), "ingest", "left_anti")
    # One name for each micro-batch since the last refresh.
    new = [row["ingest"] for row in batches.collect()]
    if not new and wh.exists(FINISHED):
        return quality.table_row_counts({name: wh.read(name) for name in STORED_TABLES})
    with wh.run(taken=spark.createDataFrame([(name,) for name in new], "ingest string")):
        batch = {table: loaded_rows(spark, ingested, feed, new) for feed, table in FEED_TABLES.items()}
        documents = batch.pop("bundle_docs").withColumnRenamed("raw_column", "doc")
        reports = wh.append("raw_hospital_cost", facts.with_fiscal_year(batch["hospital_cost"]))
        return _apply(wh, batch, documents, reports, as_of, code_files=loaded_files(spark, ingested, "icd_text", new))


def _raw_batch(spark: SparkSession, source_dir: str, where=None) -> dict[str, DataFrame]:
    tables = {name: read_raw(spark, source_dir, name) for name in RAW_TABLES}
    return {n: (t.where(where) if where is not None else t) for n, t in tables.items()}


def warehouse_full_refresh(spark: SparkSession, source_dir: str, as_of: dt.date = SECOND_RUN) -> DataFrame:
    """Build the whole warehouse from all landed rows in one run."""
    apply_job_conf(spark)
    wh = Warehouse(spark, new_run_root(spark, "warehouse_full_refresh"))
    raw = _raw_batch(spark, source_dir)
    return run_batch(spark, wh, raw, as_of, raw_tables=raw)


def warehouse_incremental_refresh(spark: SparkSession, source_dir: str,
                                  cutoff: dt.date = FIRST_RUN) -> DataFrame:
    """A scheduled pair of runs: rows loaded before ``cutoff`` first, then
    only the rows loaded since, applied to the stored warehouse."""
    apply_job_conf(spark)
    wh = Warehouse(spark, new_run_root(spark, "warehouse_incremental_refresh"))
    boundary = F.lit(f"{cutoff.isoformat()} 00:00:00Z").cast("timestamp")
    earlier = _raw_batch(spark, source_dir, F.col("load_time") < boundary)
    run_batch(spark, wh, earlier, cutoff, raw_tables=earlier)
    return run_batch(spark, wh, _raw_batch(spark, source_dir, F.col("load_time") >= boundary),
                     SECOND_RUN, raw_tables=_raw_batch(spark, source_dir))


def drug_mart_from_new_rows(spark: SparkSession, source_dir: str, cutoff: dt.date = FIRST_RUN) -> DataFrame:
    """The drug mart after two refreshes, of which the second reads only the rows loaded since ``cutoff``."""
    apply_job_conf(spark)
    wh = Warehouse(spark, new_run_root(spark, "drug_mart_from_new_rows"))
    rows = read_raw(spark, source_dir, "drug_data")
    later = F.col("load_time") >= F.lit(f"{cutoff.isoformat()} 00:00:00Z").cast("timestamp")
    for new, as_of in ((rows.where(~later), cutoff), (rows.where(later), SECOND_RUN)):
        with wh.run():
            mart = _drug_mart(wh, new, _versioned(wh, PHYSICIAN, dims.extract_physicians(new), as_of))
    return mart
