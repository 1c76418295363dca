"""The warehouse built from the landed tables, step by step.

``WarehouseBuild`` runs each step at most once per build and stores its
result in the build's warehouse folder, so a report that needs, say, the
claims fact and the patient dimension builds exactly those and what they
depend on. Bundles are flattened once and the extracts persisted, since
pruning cannot reach inside a JSON document.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators import dims, facts, marts
from carestar.operators.dims import FACILITY, PATIENT, PHYSICIAN
from carestar.operators.facts import CAPACITY_COLUMNS, CLAIM_COLUMNS, DRUG_SPEND_COLUMNS
from carestar.operators.releases import apply_releases, judge_releases
from carestar.operators.scd import Scd2Spec, scd2_apply, scd2_replay
from carestar.plans.warehouse import Warehouse
from carestar.session import apply_job_conf, new_run_root
from carestar.sources import bundles as bundle_src
from carestar.sources.raw import read_raw

# Load dates of the warehouse's scheduled runs.
FIRST_RUN = dt.date(2025, 1, 1)
SECOND_RUN = dt.date(2026, 7, 1)
# Run date of the drug-spend fact load.
DRUG_SPEND_RUN = dt.date(2025, 6, 30)


class WarehouseBuild:
    """Dimensions, facts and marts of one warehouse, built on demand."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None,
                 label: str = "warehouse", as_of: dt.date = SECOND_RUN,
                 drug_spend_as_of: dt.date = DRUG_SPEND_RUN):
        apply_job_conf(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.wh = Warehouse(spark, root or new_run_root(spark, label))
        self.as_of = as_of
        self.drug_spend_as_of = drug_spend_as_of
        self._done: dict[str, DataFrame] = {}

    def _once(self, name: str, make) -> DataFrame:
        if name not in self._done:
            self._done[name] = make()
        return self._done[name]

    # -- raw tables --------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    # -- bundles -----------------------------------------------------------
    def bundles(self) -> DataFrame:
        """The raw bundle table (documents of files that load whole)."""
        def make():
            docs = bundle_src.loaded_documents(
                self.raw("bundle_docs"), stage=lambda df: self.wh.publish("documents_checked", df))
            return self.wh.publish("patient_raw", bundle_src.bundle_rows(docs))
        return self._once("bundles", make)

    def claims(self) -> DataFrame:
        """Extracted valid claims with the bundle id and lineage."""
        return self._once("claims", lambda: self.wh.publish(
            "claims_extract", bundle_src.extract_claims(self.bundles(), lineage=True, details=True)))

    def patients(self) -> DataFrame:
        """Patient resources with lineage (read from the stored bundles)."""
        return self._once("patients", lambda: bundle_src.extract_patients(
            self.bundles(), lineage=True))

    def conditions(self) -> DataFrame:
        return bundle_src.extract_conditions(self.bundles())

    # -- single-load dimensions -------------------------------------------
    def _initial(self, spec: Scd2Spec, source: DataFrame, as_of: dt.date) -> DataFrame:
        return self.wh.publish(spec.name, dims.initial_load(source, spec, as_of))

    def patient_dim(self) -> DataFrame:
        return self._once("patient_dim", lambda: self._initial(
            PATIENT, self.patients(), self.as_of))

    def facility_dim(self) -> DataFrame:
        return self._once("facility_dim", lambda: self._initial(
            FACILITY, dims.extract_facilities(self.raw("hospital_cost")), self.as_of))

    def physician_dim(self) -> DataFrame:
        return self._once("physician_dim", lambda: self._initial(
            PHYSICIAN, dims.extract_physicians(self.raw("drug_data")), self.as_of))

    def date_dim(self) -> DataFrame:
        return self._once("date_dim", lambda: self.wh.publish(
            "date_dim", dims.load_date_dim(None, self.claims())))

    def diagnosis_dim(self) -> DataFrame:
        """All code-list releases applied in load order."""
        def make():
            codes, empty = self.raw("icd_codes"), dims.empty_diagnosis_dim(self.spark)
            outcomes = self.wh.append("code_list_releases", judge_releases(codes))
            return self.wh.publish("diagnosis_dim", apply_releases(empty, codes, outcomes))
        return self._once("diagnosis_dim", make)

    # -- two-run dimensions ------------------------------------------------
    # With ``stored``, the second run's source is stored first, as the load reads it several times and the
    # raw rows behind it are many more. New versions may then get each other's keys: it is for reports without keys.
    def _two_runs(self, spec: Scd2Spec, source: DataFrame, first: dt.date, second: dt.date,
                  name: str, stored: bool = False) -> DataFrame:
        cutoff = F.lit(f"{first.isoformat()} 00:00:00Z").cast("timestamp")
        run1 = source.where(F.col("load_time") < cutoff).select(*spec.columns)
        run2 = source.where(F.col("load_time") >= cutoff).select(*spec.columns)
        dim = self.wh.publish(name, dims.initial_load(run1, spec, first))
        if stored:
            run2 = self.wh.publish(f"{name}_source", run2)
        return self.wh.publish(name, scd2_apply(dim, run2, spec, second))

    def patient_dim_two_runs(self, stored: bool = False) -> DataFrame:
        return self._once("patient_dim_2", lambda: self._two_runs(
            PATIENT, self.patients(), FIRST_RUN, SECOND_RUN, "patient_dim_history", stored))

    def patient_history(self) -> DataFrame:
        """All patient versions, as if loaded once per load day, in order."""
        def make():
            source = self.patients().withColumn("as_of", F.to_date("load_time")).withColumn("run", F.unix_date("as_of"))
            return self.wh.publish("patient_dim_replayed", scd2_replay(source, PATIENT))
        return self._once("patient_history", make)

    def facility_dim_two_runs(self, stored: bool = False) -> DataFrame:
        return self._once("facility_dim_2", lambda: self._two_runs(
            FACILITY, dims.extract_facilities(self.raw("hospital_cost"), lineage=True),
            FIRST_RUN, SECOND_RUN, "facility_dim_history", stored))

    def physician_dim_two_runs(self, stored: bool = False) -> DataFrame:
        def make():
            rows = self.raw("drug_data")
            cutoff = F.lit(f"{FIRST_RUN.isoformat()} 00:00:00Z").cast("timestamp")
            run1 = dims.extract_physicians(rows.where(F.col("load_time") < cutoff))
            run2 = dims.extract_physicians(rows.where(F.col("load_time") >= cutoff))
            dim = self.wh.publish("physician_dim_history", dims.initial_load(run1, PHYSICIAN, FIRST_RUN))
            if stored:
                run2 = self.wh.publish("physician_dim_history_source", run2)
            return self.wh.publish("physician_dim_history", scd2_apply(dim, run2, PHYSICIAN, SECOND_RUN))
        return self._once("physician_dim_2", make)

    # -- facts ---------------------------------------------------------------
    def fact_claims(self) -> DataFrame:
        return self._once("fact_claims", lambda: self.wh.append_keyed(
            "fact_claims",
            facts.claim_fact_rows(facts.adjudicate(self.claims()), self.patient_dim(), self.date_dim()),
            "claim_sk", CLAIM_COLUMNS))

    def fact_drug_spend(self) -> DataFrame:
        return self._once("fact_drug_spend", lambda: self.wh.append_keyed(
            "fact_drug_spend",
            facts.drug_spend_rows(self.raw("drug_data"), self.physician_dim(), self.date_dim(),
                                  self.drug_spend_as_of),
            "drug_spend_sk", DRUG_SPEND_COLUMNS))

    def fact_capacity(self) -> DataFrame:
        return self._once("fact_capacity", lambda: self.wh.append_keyed(
            "fact_capacity",
            facts.capacity_fact_rows(self.raw("hospital_cost"), self.facility_dim(), self.date_dim()),
            "capacity_sk", CAPACITY_COLUMNS))

    # -- marts ---------------------------------------------------------------
    def claims_summary(self) -> DataFrame:
        return self._once("claims_summary", lambda: self.wh.publish(
            "gold_claims_summary",
            marts.claims_summary(self.fact_claims(), self.patient_dim(), self.date_dim())))

    def claims_by_month(self) -> DataFrame:
        return self._once("claims_by_month", lambda: self.wh.view(
            "mv_claims_by_month", marts.claims_by_month(self.claims_summary())))

    def drug_analytics(self) -> DataFrame:
        return self._once("drug_analytics", lambda: self.wh.publish(
            "gold_drug_analytics", marts.drug_analytics(self.raw("drug_data"), self.physician_dim())))

    def capacity_kpi(self) -> DataFrame:
        return self._once("capacity_kpi", lambda: self.wh.publish(
            "gold_capacity_kpi",
            marts.capacity_kpi(self.fact_capacity(), self.facility_dim(), self.date_dim(),
                               self.raw("hospital_cost"))))

    def patient_summary(self) -> DataFrame:
        return self._once("patient_summary", lambda: self.wh.publish(
            "gold_patient_summary", marts.patient_summary(self.patient_dim(), self.fact_claims())))


class StoredWarehouse(WarehouseBuild):
    """The tables of a warehouse that refreshes keep up to date, for reports.

    Nothing is written: tables are read as last refreshed, and extracts are taken
    from the stored bundles. Raw rows come from ``source_dir`` if it is given.
    """

    _TABLES = {
        "bundles": "patient_raw", "claims": "claims_extract", "patient_dim_2": "patient_dim", "patient_history": "patient_dim", "facility_dim_2": "facility_dim",
        "physician_dim_2": "physician_dim", "claims_summary": "gold_claims_summary",
        "drug_analytics": "gold_drug_analytics", "capacity_kpi": "gold_capacity_kpi",
        "patient_summary": "gold_patient_summary",
    }
    _DERIVED = ("patients", "claims_by_month")

    def __init__(self, spark: SparkSession, root: str, source_dir: str | None = None):
        super().__init__(spark, source_dir, root)

    def _once(self, name: str, make) -> DataFrame:
        if name in self._DERIVED:
            return super()._once(name, make)
        return super()._once(name, lambda: self.wh.read(self._TABLES.get(name, name)))

    def raw(self, name: str) -> DataFrame:
        return super().raw(name) if self.source_dir else self.wh.read(f"raw_{name}")
