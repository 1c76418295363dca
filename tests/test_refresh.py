"""From landed files to marts, and reports on the warehouse that refreshes keep."""

import datetime as dt
import json
import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carestar.operators import marts
from carestar.operators.dims import PHYSICIAN
from carestar.operators.keys import stored_keys
from carestar.plans import jobs, refresh
from carestar.plans.build import FIRST_RUN, SECOND_RUN, WarehouseBuild
from carestar.plans.warehouse import Warehouse
from carestar.session import checkpoint_dir

DAY = dt.date(2026, 7, 1)


def land(folder, name, text):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def line(fields, **values):
    return ",".join(values.get(name, "") for name in fields)


def bundle(patient, *bills):
    """A made-up bundle of one patient and a claim for each bill."""
    claims = [{"resource": {"resourceType": "Claim", "id": f"{patient}-{bill}", "status": "active", "created": "2024-03-05",
                            "patient": {"reference": f"urn:uuid:{patient}"}, "total": {"value": bill}}} for bill in bills]
    person = {"resource": {"resourceType": "Patient", "id": patient, "gender": "female", "birthDate": "1980-01-02"}}
    return json.dumps({"resourceType": "Bundle", "id": patient, "entry": [person, *claims]})


def counts(frame):
    return {row["table_name"]: row["row_count"] for row in frame.collect()}


def test_facts_that_do_not_need_each_other_are_built_side_by_side(spark, small_dir, tmp_path, monkeypatch):
    # Each fact waits for the two others to begin, which never happens if they are built in turn.
    begun = threading.Barrier(3, timeout=120)

    def together(make):
        def wait(*args):
            begun.wait()
            return make(*args)
        return wait

    for name in ("claim_fact_rows", "drug_spend_rows", "capacity_fact_rows"):
        monkeypatch.setattr(refresh.facts, name, together(getattr(refresh.facts, name)))
    raw = refresh._raw_batch(spark, small_dir)
    found = counts(refresh.run_batch(spark, Warehouse(spark, str(tmp_path / "warehouse")), raw, DAY, raw_tables=raw))
    assert all(found[name] > 0 for name in ("fact_claims", "fact_drug_spend", "fact_capacity"))


def test_reports_read_a_stored_warehouse_and_write_nothing(spark, small_dir, tmp_path):
    folder = tmp_path / "warehouse"
    raw = refresh._raw_batch(spark, small_dir)
    refresh.run_batch(spark, Warehouse(spark, str(folder)), raw, DAY, raw_tables=raw)
    before = sorted(folder.rglob("*"))
    for name in ("monthly_claims_trend", "claims_by_decision", "top_patients_by_billed", "orphan_claims", "capacity_tier_counts",
                 "benes_by_specialty", "conditions_by_severity", "patient_key_cardinality", "null_age_band_count"):
        report = getattr(jobs, name)
        read = Counter(map(tuple, report(spark, warehouse=str(folder)).collect()))
        assert read == Counter(map(tuple, report(spark, small_dir).collect())), name
    assert sorted(folder.rglob("*")) == before


def test_stored_keys_are_dense_and_leave_no_copy(spark, tmp_path):
    runs = f"{checkpoint_dir(spark)}/carestar-runs".removeprefix("file:")
    with stored_keys(spark.range(1000).repartition(7), "sk", F.lit(10)) as keyed:
        keyed.write.parquet(str(tmp_path / "keyed"))
    assert sorted(r.sk for r in spark.read.parquet(str(tmp_path / "keyed")).collect()) == list(range(11, 1011))
    import glob
    assert not glob.glob(f"{runs}/keys-*")


def test_prescriptions_of_a_first_batch_are_summed_once(spark, tmp_path, monkeypatch):
    columns = ("prscrbr_npi", "brnd_name", "gnrc_name", "tot_clms", "tot_drug_cst", "tot_benes")
    schema = ", ".join(f"{name} string" for name in columns)
    batches = [spark.createDataFrame(batch, schema) for batch in (
        [("1", "x", "x", "5", "10", "*"), ("1", "x", "x", "5", "10", "*"), (None, None, "x", "2", None, "1"), (None, None, "x", "2", "3", "1")],
        [("1", "x", "x", "7", "1", "4"), (None, None, "x", "1", "1", None), ("2", "y", None, None, None, None)])]
    prescribers = spark.createDataFrame([("1", "Surgery", "TX", True), ("1", "Cardiology", "TX", True), ("2", "Surgery", "NY", False)],
                                        "npi string, prscrbr_type string, prscrbr_state string, is_current boolean")
    make, shuffled = marts.drug_mart, []

    def watched(sums, dim):
        shuffled.append("Exchange" in sums._jdf.queryExecution().executedPlan().toString())
        return make(sums, dim)

    monkeypatch.setattr(marts, "drug_mart", watched)
    wh = Warehouse(spark, str(tmp_path))
    rows = None
    for batch in batches:
        rows = batch if rows is None else rows.unionByName(batch)
        with wh.run():
            mart = refresh._drug_mart(wh, batch, prescribers)
        rebuilt = make(marts.prescriber_sums(rows), prescribers)
        assert Counter(map(tuple, mart.collect())) == Counter(map(tuple, rebuilt.collect()))
    assert shuffled == [False, True]


def test_a_versioned_load_evaluates_its_source_once(spark, tmp_path):
    evaluated = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            evaluated.add(batch.num_rows)
            yield batch

    schema = "npi string, prscrbr_name string, prscrbr_type string, prscrbr_state string"
    wh = Warehouse(spark, str(tmp_path))
    for specialty in ("Surgery", "Cardiology"):
        source = spark.createDataFrame([(str(n), "A", specialty, "TX") for n in range(5)], schema)
        with wh.run():
            evaluated.value = 0
            dim = refresh._versioned(wh, PHYSICIAN, source.mapInArrow(watched, schema), dt.date(2026, 1, 1))
            assert evaluated.value == 5
    assert dim.where("is_current").count() == 5 and dim.count() == 10


def test_a_stored_second_load_evaluates_its_source_once(spark, tmp_path):
    evaluated = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            evaluated.add(batch.num_rows)
            yield batch

    schema = "npi string, prscrbr_name string, prscrbr_type string, prscrbr_state string, load_time timestamp"
    loads = [(dt.datetime(2024, 5, 1), [("1", "Surgery"), ("1", "Surgery"), ("2", "Surgery"), (None, "Surgery")]),
             (dt.datetime(2025, 5, 1), [("1", "Cardiology"), ("2", "Surgery"), (None, "Surgery"), ("3", None), ("3", None)])]
    rows = [(npi, "A", specialty, "TX", time) for time, load in loads for npi, specialty in load]
    source = spark.createDataFrame(rows, schema).mapInArrow(watched, schema)
    build = WarehouseBuild(spark, "", str(tmp_path))
    dim = build._two_runs(PHYSICIAN, source, FIRST_RUN, SECOND_RUN, "physician_dim_history", stored=True)
    assert evaluated.value == 2 * len(rows)  # once for each load
    found = Counter((r.npi, r.prscrbr_type, r.is_current) for r in dim.collect())
    assert found == Counter({("1", "Surgery", False): 2, ("1", "Cardiology", True): 1, ("2", "Surgery", True): 1,
                             (None, "Surgery", True): 2, ("3", None, True): 2})
