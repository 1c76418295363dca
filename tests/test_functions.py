import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carestar.functions import (
    age_band, capacity_tier, claim_decision, drug_type, parse_iso_date, parse_number,
    parse_us_date, safe_pct, severity_tier, severity_tier_alt,
)
from carestar.operators.facts import adjudicate, capacity_measures


def _one(spark, col, rows, typ="string"):
    df = spark.createDataFrame([(r,) for r in rows], f"x {typ}")
    return [r[0] for r in df.select(col).collect()]


def test_parse_number(spark):
    raw = ["12.5", "1,234.0", "$12.00", "n/a", "1234E0", " 85", "120.0", "*", "-2.5", "", None,
           "12,345.67", "N/A", "1e40", "0.5"]
    got = _one(spark, parse_number("x"), raw)
    want = [13, None, None, None, 1234, 85, 120, None, -3, None, None, None, None, None, 1]
    assert got == [None if w is None else Decimal(w) for w in want]


def test_parse_number_with_scale(spark):
    got = _one(spark, parse_number("x", scale=2), ["2.945", "-2.945", "7"])
    assert got == [Decimal("2.95"), Decimal("-2.95"), Decimal("7.00")]


def test_us_dates_are_strict(spark):
    raw = ["6/30/2023", "06/30/2023", "2/30/2023", "6/70/2023", "2023-06-30", " 6/30/2023",
           "6/30/23", "2/29/2024", None, ""]
    got = _one(spark, parse_us_date("x"), raw)
    assert got == [dt.date(2023, 6, 30), dt.date(2023, 6, 30), None, None, None, None, None,
                   dt.date(2024, 2, 29), None, None]


def test_iso_dates_are_strict(spark):
    got = _one(spark, parse_iso_date("x"), ["1980-05-01", "1980-05", "05/01/1980", "1980-5-1",
                                           "1980-05-01T00:00"])
    assert got == [dt.date(1980, 5, 1), None, None, None, None]


def test_age_band_counts_year_boundaries(spark):
    births = [dt.date(2008, 12, 31), dt.date(2009, 1, 1), None, dt.date(1986, 1, 1),
              dt.date(1967, 1, 1), dt.date(1966, 12, 31)]
    got = _one(spark, age_band(F.col("x"), F.lit(dt.date(2026, 1, 1))), births, "date")
    assert got == ["18-39", "0-17", "60+", "40-59", "40-59", "60+"]


def test_claim_decision_is_exact(spark):
    got = _one(spark, claim_decision(F.col("x")), ["active", "ACTIVE", "Active ", "cancelled", None,
                                                   "draft"])
    assert got == ["APPROVED", "PENDING", "PENDING", "DENIED", "PENDING", "PENDING"]


def test_adjudication_keeps_each_rounding(spark):
    df = spark.createDataFrame(
        [("c1", Decimal("100.50"), "active"), ("c2", Decimal("2.94"), "active"),
         ("c3", Decimal("200.00"), "cancelled"), ("c4", Decimal("50.00"), "draft")],
        "claim_id string, billed_amount decimal(14,2), claim_status string")
    rows = {r.claim_id: (r.billed_amount, r.paid_amount, r.claim_decision)
            for r in adjudicate(df).collect()}
    assert rows == {"c1": (Decimal(101), Decimal(85), "APPROVED"),
                    "c2": (Decimal(3), Decimal(3), "APPROVED"),
                    "c3": (Decimal(200), Decimal(0), "DENIED"),
                    "c4": (Decimal(50), Decimal(0), "PENDING")}


def test_capacity_measures_and_tiers(spark):
    df = spark.createDataFrame([(Decimal(b),) for b in (100, 2, 3, 0, 1, 4)], "beds decimal(38,0)")
    out = df.select(*[c.alias(n) for n, c in capacity_measures(F.col("beds")).items()])
    out = out.withColumn("tier", capacity_tier(F.col("occupancy_pct")))
    got = [(int(r.occupied_beds), None if r.occupancy_pct is None else int(r.occupancy_pct), r.tier)
           for r in out.collect()]
    assert got == [(75, 75, "OPTIMAL"), (2, 100, "OVER CAPACITY"), (2, 67, "UNDER UTILIZED"),
                   (0, None, "CRITICAL"), (1, 100, "OVER CAPACITY"), (3, 75, "OPTIMAL")]


def test_safe_pct_rounds_twice_and_guards_zero(spark):
    df = spark.createDataFrame([(1, 3), (0, 5), (2, 0), (88, 104)], "n long, d long")
    got = [r[0] for r in df.select(safe_pct(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("33.33"), Decimal("0.00"), None, Decimal("84.62")]


def test_drug_type_and_severity(spark):
    df = spark.createDataFrame([("Alpha", "Alpha"), ("ALPHA", "Alpha"), (None, "x")], "b string, g string")
    assert [r[0] for r in df.select(drug_type(F.col("b"), F.col("g"))).collect()] == [
        "GENERIC", "BRANDED", "BRANDED"]
    chapters = ["I", "E", "A", " ", "i", None, "D"]
    assert _one(spark, severity_tier(F.col("x")), chapters) == [
        "HIGH", "MEDIUM", "LOW", "LOW", "LOW", "LOW", "LOW"]
    assert _one(spark, severity_tier_alt(F.col("x")), chapters) == [
        "LOW", "MED", "HIGH", "LOW", "LOW", "LOW", "MED"]
