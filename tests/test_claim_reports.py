"""Reports on what claims name, on releases and on drug costs, against plain Python on small tables with odd rows."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pytest

from carestar.operators import outliers, releases
from carestar.operators.dims import empty_diagnosis_dim
from carestar.operators.marts import drug_analytics
from carestar.plans import jobs, refresh
from carestar.plans.build import WarehouseBuild
from carestar.sources.bundles import loaded_documents
from carestar.sources.raw import DRUG_FIELDS, read_raw
from carestar.streaming.intake import weekly_intake
from tests import brute_force as ref

CENT = Decimal("0.01")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def documents(spark, folder):
    """(load day, document) of all files that load whole."""
    rows = spark.read.parquet(f"{folder}/bundle_docs.parquet").collect()
    whole = {name for name, _ in ref.loaded_docs([(r.source_file, r.raw_json) for r in rows])}
    return [(r.load_time.date(), ref.parse_doc(r.raw_json)[1]) for r in rows if r.source_file in whole]


@pytest.fixture(scope="module")
def claims(documents):
    """(day, resource, patient, billed, paid, decision) of each valid claim."""
    found = []
    for day, doc in documents:
        for _, resource in ref.entries([(None, doc)]):
            one = ref.claims([(None, {"entry": [{"resource": resource}]})])
            if one:
                found.append((day, resource, one[0][1], *ref.adjudicate(one[0])))
    return found


def part(value, *path):
    """A value inside a resource, or None."""
    for step in path:
        if isinstance(step, int):
            value = value[step] if isinstance(value, list) and len(value) > step else None
        else:
            value = value.get(step) if isinstance(value, dict) else None
    return value


def percent(share, whole):
    return (Decimal(share) * 100 / whole).quantize(CENT, ROUND_HALF_UP) if whole else None


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def test_claims_keep_the_patient_of_their_landing_day(spark, folder, documents, claims):
    versions = defaultdict(list)
    days = defaultdict(list)
    for day, doc in documents:
        days[day] += [dict(pid=p, gender=g, birth=b) for p, g, b in ref.patients([(None, doc)])]
    for v in ref.scd2_simulate(sorted(days.items()), "pid", ("gender", "birth")):
        versions[v["pid"]].append(v)
    versions.pop(None, None)
    expected = Counter()
    for day, resource, patient, billed, paid, decision in claims:
        then = [(v["gender"], v["birth"], ref.age_band(v["birth"], v["eff_from"]), "STANDARD", v["eff_from"])
                for v in versions.get(patient, []) if v["eff_from"] <= day <= v["eff_to"]]
        for attributes in then or [(None,) * 5]:
            expected[(resource["id"], patient, day, *attributes, billed, paid, decision)] += 1
    assert rows(jobs.claims_with_patient_history(spark, folder)) == expected


def test_claims_by_diagnosis(spark, folder, claims):
    codes = {r.icd10_code: (r.description, r.chapter, r.severity_tier) for r in jobs.load_diagnosis_dim(spark, folder).collect()}
    groups = defaultdict(list)
    for claim in claims:
        groups[part(claim[1], "diagnosis", 0, "diagnosisCodeableConcept", "coding", 0, "code")].append(claim)
    expected = Counter((code, *codes.get(code, (None,) * 3), len(group), len({c[2] for c in group} - {None}), sum(c[3] for c in group),
                        sum(c[4] for c in group), percent(sum(c[5] == "DENIED" for c in group), len(group)))
                       for code, group in groups.items())
    assert rows(jobs.claims_by_diagnosis(spark, folder)) == expected


def test_hospital_scorecard(spark, folder, claims):
    billed = defaultdict(list)
    for claim in claims:
        named = part(claim[1], "provider", "reference")
        if named is not None:
            billed[named.removeprefix("Organization/")].append(claim)
    reports = defaultdict(lambda: defaultdict(list))
    for i, r in enumerate(spark.read.parquet(f"{folder}/hospital_cost.parquet").collect()):
        if r.provider_ccn is not None:
            reports[r.provider_ccn][r.rpt_rec_num or i].append(r)
    expected = Counter()
    for hospital in {*billed, *reports}:
        group, money = billed[hospital], []
        for name in ("net_patient_revenue", "net_income"):
            values = []
            for loads in reports[hospital].values():
                last = [r[name] for r in loads if r.load_time == max(r.load_time for r in loads)]
                parsed = [v for v in (text and ref.number(text, 2) for text in last) if v is not None and v != ""]
                values += [max(parsed)] if parsed else []
            money.append(sum(values) if values else None)
        expected[(hospital, len(group), sum(c[3] for c in group) if group else None, sum(c[4] for c in group) if group else None,
                  percent(sum(c[5] == "DENIED" for c in group), len(group)), len(reports[hospital]), *money)] += 1
    assert rows(jobs.hospital_scorecard(spark, folder)) == expected


def test_drug_cost_by_year(spark, folder):
    lines = {(re.match(r"MUP_CSV/(\d{4})/", r.source_file), *(r[f] for f in DRUG_FIELDS))
             for r in spark.read.parquet(f"{folder}/drug_data.parquet").collect()}
    lines = {(int(year[1]) if year else None, *fields) for year, *fields in lines}
    groups = defaultdict(list)
    for year, *fields in lines:
        groups[year, fields[DRUG_FIELDS.index("gnrc_name")]].append(dict(zip(DRUG_FIELDS, fields)))

    def total(group, name):
        values = [ref.number(r[name], 0) for r in group if r[name] is not None]
        return sum(v for v in values if v is not None) if any(v is not None for v in values) else None

    found = {(r.data_year, r.generic_name): r for r in jobs.drug_cost_by_year(spark, folder).collect()}
    assert set(found) == set(groups)
    for (year, drug), group in groups.items():
        row, cost = found[year, drug], total(group, "tot_drug_cst")
        assert row[2:5] == (len({r["prscrbr_npi"] for r in group} - {None}), total(group, "tot_clms"), cost)
        earlier = [y for y, d in groups if d == drug and y is not None and year is not None and y < year]
        before = total(groups[max(earlier), drug], "tot_drug_cst") if earlier else None
        assert row.previous_cost == before
        assert row.growth_pct == (pytest.approx(float((cost - before) * 100 / before)) if before and cost is not None else None)


def test_the_drug_mart_from_new_rows_equals_a_rebuilt_one(spark, folder):
    rebuilt = drug_analytics(read_raw(spark, folder, "drug_data"), jobs.load_physician_dim(spark, folder))
    assert rows(refresh.drug_mart_from_new_rows(spark, folder)) == rows(rebuilt)


def test_dashboard_figures_come_from_the_stored_marts(spark, folder, tmp_path):
    b = WarehouseBuild(spark, folder, str(tmp_path / "stored"))
    claims, patients = b.claims_summary().collect(), b.patient_summary().collect()
    drugs, beds = b.drug_analytics().collect(), b.capacity_kpi().collect()
    before = sorted((tmp_path / "stored").rglob("*"))
    found = {r.kpi: r.value for r in jobs.dashboard(spark, warehouse=b.wh.root).collect()}
    assert sorted((tmp_path / "stored").rglob("*")) == before

    def total(mart, name):
        return sum(r[name] for r in mart if r[name] is not None)

    count, billed, paid = (total(claims, name) for name in ("total_claims", "total_billed", "total_paid"))
    assert found == {
        "claims": count, "billed": billed, "paid": paid, "collection_rate_pct": percent(paid, billed),
        "denial_rate_pct": percent(sum(r.total_claims for r in claims if r.claim_decision == "DENIED"), count),
        "patients": len({r.patient_id for r in patients} - {None}), "drug_claims": total(drugs, "total_claims"),
        "drug_cost": total(drugs, "total_cost"), "drug_benes": total(drugs, "total_benes"),
        "facilities": len({r.provider_ccn for r in beds} - {None}),
        "facilities_over_capacity": len({r.provider_ccn for r in beds if r.capacity_tier == "OVER CAPACITY"} - {None})}


def test_weekly_intake(spark, folder, documents, claims):
    expected = defaultdict(lambda: [0, 0, Decimal(0)])
    for _, doc in documents:
        text = part(doc, "timestamp")
        try:
            shape = re.fullmatch(r"(\d{4}-\d\d-\d\d)(T\d\d:\d\d:\d\d)?(?:\.\d+)?(Z|[+-]\d\d:\d\d)?", text or "")
            if bool(shape[2]) != bool(shape[3]):
                raise ValueError
            time = dt.datetime.fromisoformat(shape[1] + (shape[2] or "T00:00:00") + (shape[3] or "Z"))
            day = time.astimezone(dt.timezone.utc).date()
            week = day - dt.timedelta(days=day.weekday())
        except (TypeError, ValueError):
            week = None
        bills = [c[3] for c in ref.claims([(None, doc)])]
        for i, value in enumerate((1, len(bills), sum(bills))):
            expected[week][i] += value
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    found = weekly_intake(loaded_documents(spark.read.parquet(f"{folder}/bundle_docs.parquet")), "doc")
    assert {r.week_start: [r.bundles, r.claims, r.billed_amount or 0] for r in found.collect()} == dict(expected)


def test_releases_are_judged_at_once_as_if_one_by_one(spark):
    # Made-up releases: b repeats a code and is rejected, d has no rows, e overwrites and adds.
    day = dt.datetime(2025, 1, 1)
    listed = [("a", "A00", "x"), ("a", " B00", "y"), ("a", None, "z"), ("b", "A00", "no"), ("b", "A00 ", "no"), ("b", "C00", "no"),
              ("c", "A00", None), ("c", "a00", "lower"), ("e", "C00", "new"), ("e", "B00", "again")]
    codes = spark.createDataFrame([(code, text, name, day + dt.timedelta(days=ord(name))) for name, code, text in listed],
                                  "icd_code string, description string, source_file string, load_time timestamp")
    files = spark.createDataFrame([("d", day + dt.timedelta(days=ord("d")))], "source_file string, load_time timestamp")
    outcomes = releases.judge_releases(codes, files=files)
    assert sorted(map(tuple, outcomes.collect())) == [
        ("a", 1, "LOADED", 2, 0, 2, 0), ("b", 2, "REJECTED", 3, 1, 0, 0), ("c", 3, "LOADED", 2, 0, 1, 1),
        ("d", 4, "LOADED", 0, 0, 0, 0), ("e", 5, "LOADED", 2, 0, 1, 1)]
    dimension = releases.apply_releases(empty_diagnosis_dim(spark), codes, outcomes)
    assert {r.icd10_code: (r.diag_sk, r.description) for r in dimension.collect()} == {
        "A00": (1, None), "B00": (2, "again"), "a00": (3, "lower"), "C00": (4, "new")}

    # The same in two parts, the second on the dimension that the first left.
    early, late = codes.where("source_file < 'c'"), codes.where("source_file >= 'c'")
    first = releases.apply_releases(empty_diagnosis_dim(spark), early, releases.judge_releases(early))
    later = releases.judge_releases(late, first, files, after=2)
    assert sorted(map(tuple, later.collect())) == sorted(map(tuple, outcomes.collect()))[2:]
    assert sorted(map(tuple, releases.apply_releases(first, late, later).collect())) == sorted(map(tuple, dimension.collect()))


@pytest.mark.parametrize("gap", [0, 30, 200])
def test_care_episodes(spark, folder, gap):
    patients = defaultdict(list)
    for r in jobs.current_claims(spark, folder).collect():
        if r.patient_id_raw is not None and r.claim_date is not None:
            patients[r.patient_id_raw.removeprefix("Patient/")].append((r.claim_date, r.billed_amount, r.paid_amount))
    expected = Counter()
    for patient, visits in patients.items():
        episodes = []
        for visit in sorted(visits):
            if not episodes or (visit[0] - episodes[-1][-1][0]).days > gap:
                episodes.append([])
            episodes[-1].append(visit)
        for i, episode in enumerate(episodes):
            pause = (episode[0][0] - episodes[i - 1][-1][0]).days if i else None
            expected[(patient, i + 1, episode[0][0], episode[-1][0], len(episode), sum(v[1] for v in episode),
                      sum(v[2] for v in episode), pause)] += 1
    assert rows(jobs.care_episodes(spark, folder, gap_days=gap)) == expected


@pytest.mark.parametrize("large, factor", [(10_000, 1000), (100, 3)])
def test_implausible_drug_costs(spark, folder, monkeypatch, large, factor):
    monkeypatch.setattr(outliers.exact_medians, "__defaults__", (large,))
    drugs = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/drug_data.parquet").collect():
        cost, claims = r.tot_drug_cst and ref.number(r.tot_drug_cst, 2), r.tot_clms and ref.number(r.tot_clms, 0)
        drugs[r.gnrc_name].append((cost if cost != "" else None, float(cost) / float(claims) if cost not in (None, "") and claims and claims > 0 else None))
    found = {r.generic_name: r for r in jobs.implausible_drug_costs(spark, folder, factor=factor).collect()}
    assert set(found) == set(drugs)
    for drug, listed in drugs.items():
        ratios = [ratio for _, ratio in listed if ratio is not None]
        middle = median(ratios) if ratios else None
        high = [ratio is not None and ratio > middle * factor for _, ratio in listed]
        costs = [(cost, flag) for (cost, _), flag in zip(listed, high) if cost is not None]
        kept = [cost for cost, flag in costs if not flag]
        row = found[drug]
        assert row.median_cost_per_claim == (middle and pytest.approx(middle))
        assert (row.drug_rows, row.implausible_rows) == (len(listed), sum(high))
        assert (row.total_cost, row.plausible_cost) == (sum(c for c, _ in costs) if costs else None, sum(kept) if kept else None)
