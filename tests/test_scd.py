import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from carestar.operators import dims
from carestar.operators.dims import FACILITY, PATIENT
from carestar.operators.keys import assign_keys
from carestar.operators.scd import OPEN_END, Scd2Spec, scd1_apply, scd2_apply, scd2_replay

SPEC = Scd2Spec(name="t", sk="sk", key="k", tracked=("a", "b"), columns=("k", "a", "b", "note"))


def simulate(runs):
    """Brute-force type-2 loads: runs is a list of (as_of, [(k, a, b, note), ...])."""
    rows = []   # dicts
    for as_of, source in runs:
        cur = [r for r in rows if r["is_current"]]
        for r in cur:
            if r["k"] is None:
                continue
            if any(s[0] == r["k"] and (s[1], s[2]) != (r["a"], r["b"]) for s in source):
                r["is_current"] = False
                r["eff_to"] = as_of - dt.timedelta(days=1)
        live = {r["k"] for r in rows if r["is_current"] and r["k"] is not None}
        for s in source:
            if s[0] is None or s[0] not in live:
                rows.append({"k": s[0], "a": s[1], "b": s[2], "note": s[3], "eff_from": as_of,
                             "eff_to": OPEN_END, "is_current": True})
    return Counter((r["k"], r["a"], r["b"], r["note"], r["eff_from"], r["eff_to"], r["is_current"])
                   for r in rows)


def _as_counter(df):
    return Counter((r.k, r.a, r.b, r.note, r.eff_from, r.eff_to, r.is_current) for r in df.collect())


def _random_runs(seed, n_runs=4):
    rnd = random.Random(seed)
    runs = []
    for i in range(n_runs):
        source = [(rnd.choice(["x", "y", "z", None]), rnd.choice(["A", "B", None]), rnd.choice([1, 2]),
                   rnd.choice(["n1", "n2"])) for _ in range(rnd.randint(0, 9))]
        runs.append((dt.date(2024, 1, 1) + dt.timedelta(days=10 * i), source))
    return runs


def _frame(spark, runs):
    rows = [(k, a, b, note, i, as_of) for i, (as_of, src) in enumerate(runs) for k, a, b, note in src]
    return spark.createDataFrame(rows, "k string, a string, b int, note string, run int, as_of date")


def _apply_all(spark, runs):
    schema = "sk bigint, k string, a string, b int, note string, eff_from date, eff_to date, is_current boolean"
    dim = spark.createDataFrame([], schema)
    for as_of, src in runs:
        source = spark.createDataFrame(src, "k string, a string, b int, note string")
        dim = scd2_apply(dim, source, SPEC, as_of).checkpoint(eager=True)
    return dim


def _dense_by_run(df):
    keys = sorted(r.sk for r in df.collect())
    assert keys == list(range(1, len(keys) + 1))
    by_run = {}
    for r in df.collect():
        by_run.setdefault(r.eff_from, []).append(r.sk)
    spans = [(min(v), max(v)) for _, v in sorted(by_run.items())]
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_apply_and_replay_match_brute_force(spark):
    for seed in range(6):
        runs = _random_runs(seed)
        want = simulate(runs)
        applied = _apply_all(spark, runs)
        assert _as_counter(applied) == want, seed
        _dense_by_run(applied)
        replayed = scd2_replay(_frame(spark, runs), SPEC)
        assert _as_counter(replayed) == want, seed
        _dense_by_run(replayed)


def test_existing_keys_never_change(spark):
    runs = _random_runs(42, 3)
    first = _apply_all(spark, runs[:2])
    before = {r.sk: (r.k, r.a, r.b, r.note, r.eff_from) for r in first.collect()}
    source = spark.createDataFrame(runs[2][1], "k string, a string, b int, note string")
    after = scd2_apply(first, source, SPEC, runs[2][0])
    kept = {r.sk: (r.k, r.a, r.b, r.note, r.eff_from) for r in after.collect() if r.sk in before}
    assert kept == before


def test_second_patient_run_of_worked_example(spark):
    # Made-up patients for the test.
    src1 = spark.createDataFrame([("p1", "female", dt.date(2008, 12, 31)), ("p2", "male", None),
                                  ("p3", "female", dt.date(1980, 5, 1))],
                                 "patient_id string, gender string, birth_date date")
    dim = dims.initial_load(src1, PATIENT, dt.date(2026, 1, 1))
    assert {r.patient_id: r.age_band for r in dim.collect()} == {"p1": "18-39", "p2": "60+", "p3": "40-59"}
    src2 = spark.createDataFrame([("p2", "male", dt.date(2015, 1, 1))],
                                 "patient_id string, gender string, birth_date date")
    dim2 = scd2_apply(dim, src2, PATIENT, dt.date(2026, 2, 1)).collect()
    p2 = sorted((r for r in dim2 if r.patient_id == "p2"), key=lambda r: r.patient_sk)
    assert [(r.is_current, r.eff_to, r.age_band) for r in p2] == [
        (False, dt.date(2026, 1, 31), "60+"), (True, OPEN_END, "0-17")]
    assert p2[1].patient_sk == 4


def test_new_ccn_with_several_reports_gets_several_current_rows(spark):
    # Made-up cost reports for the test.
    cost = spark.createDataFrame(
        [("010001", "A", "S", "1", "100"), ("010002", "B", "S", "1", "2"), ("010002", "B", "S", "1", "3"),
         ("010003", "C", "S", "1", "0"), ("010004", "D", "S", "1", "N/A")],
        "provider_ccn string, facility_name string, state_code string, type_of_control string, number_of_beds string")
    dim = dims.initial_load(dims.extract_facilities(cost), FACILITY, dt.date(2026, 1, 1))
    assert dim.count() == 5
    current = Counter(r.provider_ccn for r in dim.where("is_current").collect())
    assert current["010002"] == 2
    renamed = spark.createDataFrame([("010003", "C2", "S", "1", Decimal(0))],
                                    "provider_ccn string, facility_name string, state_code string, type_of_control string, number_of_beds decimal(38,0)")
    after = scd2_apply(dim, renamed, FACILITY, dt.date(2026, 2, 1))
    assert after.count() == 5


def test_scd1_overwrites_in_place_and_rejects_repeats(spark):
    existing = spark.createDataFrame([(1, "I10", "old", "I", "HIGH"), (2, "E11", "e", "E", "MEDIUM")],
                                     "diag_sk bigint, icd10_code string, description string, chapter string, severity_tier string")
    source = spark.createDataFrame([("I10", None, "I", "HIGH"), ("A00", "new", "A", "LOW")],
                                   "icd10_code string, description string, chapter string, severity_tier string")
    out = {r.icd10_code: (r.diag_sk, r.description) for r in scd1_apply(
        existing, source, "icd10_code", "diag_sk", ("description", "chapter", "severity_tier")).collect()}
    assert out == {"I10": (1, None), "E11": (2, "e"), "A00": (3, "new")}
    twice = source.unionByName(source)
    try:
        scd1_apply(existing, twice, "icd10_code", "diag_sk", ("description", "chapter", "severity_tier"))
    except ValueError:
        pass
    else:
        raise AssertionError("a repeated code must fail the run")


def test_assign_keys_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).withColumn("g", F.col("id") % 7).repartition(13)
    keyed = assign_keys(df, "sk", 100, order_by=[F.col("g")]).collect()
    assert sorted(r.sk for r in keyed) == list(range(101, 5101))
    last = {}
    for r in keyed:
        last[r.g] = (min(last.get(r.g, (r.sk, r.sk))[0], r.sk), max(last.get(r.g, (r.sk, r.sk))[1], r.sk))
    spans = [last[g] for g in sorted(last)]
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
