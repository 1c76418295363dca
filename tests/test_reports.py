"""Quality reports on rows with planted defects, and claim reports against plain Python."""

import os
from collections import Counter, defaultdict

import pytest

from carestar.operators import quality
from carestar.plans import jobs
from tests import brute_force as ref


@pytest.fixture(scope="module")
def patients(spark):
    rows = [(1, "a", "0-17", True), (2, "a", None, True), (3, "b", None, False), (4, None, "60+", True), (5, None, None, True)]
    return spark.createDataFrame(rows, "patient_sk int, patient_id string, age_band string, is_current boolean")


@pytest.fixture(scope="module")
def claims(spark):
    return spark.createDataFrame([(1, 10), (2, 11), (2, None), (3, 12), (None, 12), (5, 12)], "patient_sk int, date_sk int")


def found(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_patients_without_age_band_and_their_claims(patients, claims):
    assert found(quality.null_age_band_count(patients, claims)) == [("fact_claims", 3), ("patient_dim", 2)]


def test_duplicated_keys(patients):
    assert found(quality.duplicate_natural_keys({"patient": (patients, "patient_id")})) == [
        ("patient", "a", 2), ("patient", None, 2)]
    assert found(quality.duplicate_key_summary({"all": (patients, "patient_id", False), "live": (patients, "age_band", True)})) == [
        ("all", 2), ("live", 1)]


def test_row_counts(patients, claims):
    tables = {"patients": patients, "claims": claims}
    assert found(quality.table_row_counts(tables)) == [("claims", 6), ("patients", 5)]
    assert [tuple(r) for r in quality.current_row_counts(tables).collect()] == [("claims", 6, None), ("patients", 5, 4)]


def test_keys_of_facts(patients, claims):
    assert found(quality.fact_key_coverage({"claims": (claims, ["patient_sk", "date_sk"])})) == [
        ("claims", "date_sk", 6, 5), ("claims", "patient_sk", 6, 5)]
    assert found(quality.patient_key_cardinality(claims, patients)) == [("fact_claims", 6, 4), ("patient_dim_current", 4, 1)]
    assert found(quality.key_range(claims, "date_sk", "date")) == [("date", 10, 12, 3)]
    twice = patients.unionByName(patients.where("patient_sk = 2"))
    assert found(quality.dimension_join_match_counts(
        [("claims", claims, "patient_sk", "patient", twice, "patient_sk")])) == [("claims", "patient", 7)]


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "bundle_docs.parquet")).collect()
    return ref.loaded_docs([(r.source_file, r.raw_json) for r in rows])


def test_orphan_and_resubmitted_claims(spark, small_dir, loaded):
    all_claims = ref.claims(loaded)
    known = {patient for patient, *_ in ref.patients(loaded)} - {None}
    orphans = Counter((claim, patient) for claim, patient, *_ in all_claims if patient not in known)
    assert Counter((r["claim_id"], r["patient_id_raw"]) for r in jobs.orphan_claims(spark, small_dir).collect()) == orphans
    sent = defaultdict(list)
    for claim, _, _, _, status in all_claims:
        sent[claim].append(status)
    assert {r["claim_id"]: (r["occurrences"], r["statuses"]) for r in jobs.claim_resubmissions(spark, small_dir).collect()} == {
        claim: (len(statuses), len(set(statuses) - {None})) for claim, statuses in sent.items() if len(statuses) > 1}


def test_entries_of_all_types(spark, small_dir, loaded):
    fields = ("id", "resourceType", "gender", "birthDate")
    expected = Counter(tuple(r.get(f) if isinstance(r.get(f), str) else None for f in fields) for _, r in ref.entries(loaded))
    entries = jobs.flatten_entries(spark, small_dir).collect()
    assert Counter((r["resource_id"], r["resource_type"], r["gender"], r["birth_date"]) for r in entries) == expected


def test_preview_shows_raw_rows(spark, small_dir):
    columns = ["prscrbr_npi", "brnd_name", "tot_drug_cst", "load_time", "source_file"]
    raw = {tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "drug_data.parquet")).select(columns).collect()}
    shown = [tuple(r) for r in jobs.preview_table(spark, small_dir, 7).collect()]
    assert len(shown) == 7 and set(shown) <= raw
