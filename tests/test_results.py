"""Reports on a warehouse of the smallest landed tables against plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from carestar.functions.rules import HIGH_CHAPTERS, MEDIUM_CHAPTERS
from carestar.operators import facts
from carestar.plans import jobs, refresh
from carestar.plans.warehouse import Warehouse
from tests import brute_force as ref

DAY = dt.date(2026, 7, 1)


@pytest.fixture(scope="module")
def warehouse(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    raw = refresh._raw_batch(spark, small_dir)
    refresh.run_batch(spark, Warehouse(spark, folder), raw, DAY, raw_tables=raw)
    return folder


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return {name: spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).collect()
            for name in ("drug_data", "hospital_cost", "icd_codes", "bundle_docs")}


@pytest.fixture(scope="module")
def loaded(raw):
    return ref.loaded_docs([(r.source_file, r.raw_json) for r in raw["bundle_docs"]])


@pytest.fixture(scope="module")
def claim_facts(loaded):
    """(number of the patient version or None, its fields, date, billed, paid, decision) of each claim fact."""
    versions = defaultdict(list)
    for number, (patient, gender, birth) in enumerate(ref.patients(loaded)):
        versions[patient].append((number, (patient, gender, ref.age_band(birth, DAY))))
    return [(number, patient, claim[2], *ref.adjudicate(claim)) for claim in ref.claims(loaded)
            for number, patient in versions.get(claim[1], [(None, (None, None, None))])]


def number(text):
    return None if text is None else ref.number(text, 0)


def test_claims_by_age_band_and_decision(spark, warehouse, claim_facts):
    groups = defaultdict(list)
    for _, (_, gender, band), day, billed, _, decision in claim_facts:
        groups[band, decision, gender, day and (day.year, day.month)].append(billed)
    bands, decisions = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for (band, decision, *_), bills in groups.items():
        bands[band] = [bands[band][0] + 1, bands[band][1] + sum(bills)]
        decisions[decision] = [decisions[decision][0] + 1, decisions[decision][1] + len(bills)]
    assert {r[0]: list(r[1:]) for r in jobs.billed_by_age_band(spark, warehouse=warehouse).collect()} == bands
    assert {r[0]: list(r[1:]) for r in jobs.claims_by_decision(spark, warehouse=warehouse).collect()} == decisions


def test_patients_with_the_highest_bills(spark, warehouse, claim_facts):
    bills = defaultdict(list)
    for version, (patient, *_), _, billed, _, _ in claim_facts:
        if version is not None:
            bills[version, patient].append(billed)
    expected = sorted(((-sum(b), patient, -len(b)) for (_, patient), b in bills.items()))[:20]
    top = jobs.top_patients_by_billed(spark, warehouse=warehouse, k=20).collect()
    assert [(-r.total_billed, r.patient_id, -r.total_claims) for r in top] == expected


def test_drug_spend_facts(spark, small_dir, warehouse, raw):
    versions = defaultdict(set)
    for r in raw["drug_data"]:
        named = r.prscrbr_first_name is not None and r.prscrbr_last_org_name is not None
        versions[r.prscrbr_npi].add((f"{r.prscrbr_first_name} {r.prscrbr_last_org_name}" if named else None,
                                     r.prscrbr_type, r.prscrbr_state_abrvtn))
    expected = Counter()
    for r in raw["drug_data"]:
        expected[r.prscrbr_npi is not None, r.brnd_name, r.gnrc_name, *map(number, (r.tot_clms, r.tot_drug_cst, r.tot_benes))] += (
            1 if r.prscrbr_npi is None else len(versions[r.prscrbr_npi]))
    stored = Warehouse(spark, warehouse).read("fact_drug_spend").collect()
    assert Counter((r.physician_sk is not None, r.brand_name, r.generic_name, r.total_claims, r.total_drug_cost, r.total_benes)
                   for r in stored) == expected

    reports, readable = Counter(), Counter()
    for r in raw["hospital_cost"]:
        reports[r.provider_ccn] += r.provider_ccn is not None
        readable[r.provider_ccn] += number(r.number_of_beds) is not None
    counts = {r[0]: tuple(r[1:]) for r in jobs.source_vs_target_counts(spark, small_dir, warehouse=warehouse).collect()}
    assert counts["drug_data"] == (len(raw["drug_data"]), sum(expected.values()))
    assert counts["hospital_cost"] == (len(raw["hospital_cost"]), sum(reports[c] * readable[c] for c in reports))


def test_code_releases_and_conditions_by_severity(spark, warehouse, raw, loaded):
    releases = defaultdict(list)
    for r in raw["icd_codes"]:
        releases[r.source_file].append(r)
    codes = {}
    for rows in sorted(releases.values(), key=lambda rows: (min(r.load_time for r in rows), rows[0].source_file)):
        release = [(r.icd_code.strip(" "), r.description and r.description.strip(" "), r.icd_code[:1])
                   for r in rows if r.icd_code is not None]
        if len({code for code, *_ in release}) == len(release):
            codes.update({code: (text, chapter, "HIGH" if chapter in HIGH_CHAPTERS else "MEDIUM" if chapter in MEDIUM_CHAPTERS
                                 else "LOW") for code, text, chapter in release})
    stored = Warehouse(spark, warehouse).read("diagnosis_dim").collect()
    assert {r.icd10_code: (r.description, r.chapter, r.severity_tier) for r in stored} == codes
    assert len(stored) == len(codes)

    found = defaultdict(list)
    for _, code, _ in ref.conditions(loaded):
        _, chapter, tier = codes.get(code, (None, None, None))
        found[tier, chapter].append(code)
    assert {tuple(r[:2]): tuple(r[2:]) for r in jobs.conditions_by_severity(spark, warehouse=warehouse).collect()} == {
        group: (len(members), len(set(members) - {None})) for group, members in found.items()}


def test_claims_summary_with_patients_and_rates(spark, warehouse, claim_facts):
    groups = defaultdict(list)
    for version, (_, gender, band), day, *money in claim_facts:
        calendar = (day.year, day.month, (day.month + 2) // 3, day.strftime("%b")) if day else (None,) * 4
        groups[(*calendar, money[2], gender, band, None if version is None else "STANDARD", None, None, None, None)].append((version, *money))

    def percent(share, whole):
        return (Decimal(share) * 100 / whole).quantize(Decimal("0.01"), ROUND_HALF_UP) if whole else None

    expected = Counter()
    for group, facts in groups.items():
        billed, paid = (sum(fact[i] for fact in facts) for i in (1, 2))
        expected[(*group, len(facts), len({fact[0] for fact in facts} - {None}), billed, paid,
                  percent(sum(fact[3] == "DENIED" for fact in facts), len(facts)), percent(paid, billed))] += 1
    assert Counter(map(tuple, jobs.claims_summary(spark, warehouse=warehouse).collect())) == expected


def test_drug_spend_carries_the_key_of_its_run_date(spark):
    rows = spark.createDataFrame([("1", "x", "x", "5", "7", None)],
                                 "prscrbr_npi string, brnd_name string, gnrc_name string, tot_clms string, tot_drug_cst string, tot_benes string")
    prescribers = spark.createDataFrame([(4, "1", True)], "physician_sk long, npi string, is_current boolean")
    dates = spark.createDataFrame([(8, DAY - dt.timedelta(days=1)), (9, DAY)], "date_sk long, calendar_date date")
    assert [(r.physician_sk, r.date_sk) for r in facts.drug_spend_rows(rows, prescribers, dates, DAY).collect()] == [(4, 9)]
    later = facts.drug_spend_rows(rows, prescribers, dates, DAY + dt.timedelta(days=1))
    assert [r.date_sk for r in later.collect()] == [None]
