"""Marts checked against plain-Python expectations."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carestar.operators import marts
from carestar.plans import jobs
from carestar.sources.bundles import parse_document


def test_latest_submission_of_each_claim(spark):
    day, early, late = dt.date(2024, 5, 1), dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)
    # Claims made up for the test: a later load wins, then the greatest status, with null lowest.
    rows = [("a", "p1", day, "active", "APPROVED", 10, 9, early, 10.2), ("a", "p1", day, None, "PENDING", 11, 0, late, 11.0),
            ("a", "p1", day, "draft", "PENDING", 12, 0, late, 12.0), ("a", "p1", day, "draft", "PENDING", 12, 0, late, 12.0),
            ("b", None, None, "active", "APPROVED", 5, 4, early, 5.0)]
    claims = spark.createDataFrame(rows, "claim_id string, patient_id_raw string, claim_date date, claim_status string, "
                                         "claim_decision string, billed_amount int, paid_amount int, load_time timestamp, "
                                         "billed_cents double")
    found = {r["claim_id"]: tuple(r)[1:8] for r in marts.current_claims(claims).collect()}
    assert found == {"a": ("p1", day, "draft", "PENDING", 12, 0, 4), "b": (None, None, "active", "APPROVED", 5, 4, 1)}


def test_capacity_by_the_year_of_the_report(spark):
    rows = [("1", "6/30/2021", "100"), ("1", "6/30/2021", "100"), ("2", "06/30/2021", "40"), (None, "bad", "10"), ("3", "1/1/2022", "n/a")]
    reports = spark.createDataFrame(rows, "provider_ccn string, fiscal_year_end_date string, number_of_beds string")
    found = defaultdict(lambda: [0, 0, 0])
    for r in marts.capacity_by_fiscal_year(reports).collect():
        for i, name in enumerate(("reports", "staffed_beds", "occupied_beds")):
            found[r["fiscal_year"]][i] += r[name]
    assert found == {2021: [3, 240, 180], None: [1, 10, 8]}


def test_drug_spend_by_state_adds_up_to_the_drug_mart(spark, small_dir):
    sums = ("total_claims", "total_drug_cost", "total_benes")
    spend = {(r["state"], r["drug_type"]): tuple(r[c] for c in sums) for r in jobs.drug_spend_by_state(spark, small_dir).collect()}
    mart = jobs.drug_analytics(spark, small_dir)
    state = next(c for c in mart.columns if "state" in c)
    expected = mart.groupBy(state, "drug_type").agg(*(F.sum(c).alias(c) for c in mart.columns if c in sums or c == "total_cost"))
    assert len(spend) == expected.count() > 10
    for r in expected.collect():
        assert spend[r[0], r[1]] == tuple(r)[2:]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approximate_patients_are_close_in_every_month(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    patients = defaultdict(set)
    for r in jobs.extract_claims(spark, folder).select("patient_id_raw", "claim_date").collect():
        if r["claim_date"] and r["patient_id_raw"] is not None:
            patients[r["claim_date"].year, r["claim_date"].month].add(r["patient_id_raw"])
    found = jobs.approx_unique_patients_by_month(spark, folder).collect()
    assert len(found) >= len(patients) > 0
    for r in found:
        exact = len(patients[r["year"], r["month"]])
        assert abs(r["approx_patients"] - exact) <= 0.05 * exact


def test_a_large_valid_document_is_not_called_malformed(spark):
    # Numbers take more room as a variant than as text: these pass its limit, while the text is well below.
    text = F.concat(F.lit("["), F.repeat(F.lit("1,"), (F.col("id") + 23_000_000).cast("int")), F.lit("1"))
    doc, valid = parse_document(F.concat(text, F.lit("]")), F.lit("big.json"))
    with pytest.raises(Exception, match="too large to load: big.json"):
        spark.range(1).select(valid.alias("valid")).collect()
    doc, valid = parse_document(text, F.lit("cut.json"))
    assert not spark.range(1).select(valid.alias("valid")).first()["valid"]
