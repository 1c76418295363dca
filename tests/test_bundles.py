import os
from collections import Counter
from decimal import Decimal

import pytest

from carestar.sources import bundles
from tests import brute_force as ref

# Made-up bundle documents for the test, with the oddities the feed has.
ODD_DOCS = [
    ("f/a.ndjson", '{"resourceType":"Bundle","id":"b1","entry":[{"resource":{"resourceType":"Patient","id":"p1","gender":"Female","birthDate":"1980-05"}},'
     '{"resource":{"resourceType":"Claim","id":"c1","status":"active","patient":{"reference":"urn:uuid:p1"},"created":"2025-03-31T23:30:00-05:00","total":{"value":100.505}}},'
     '{"resource":{"resourceType":"Claim","id":"c2","status":"Active ","patient":{"reference":"Patient/p1"},"created":"05/01/2024","total":{"value":" 12.345 "}}},'
     '{"resource":{"resourceType":"Claim","id":"c3","total":{"value":true}}},'
     '{"resource":{"resourceType":"Claim","id":"c4","total":{"value":"1e2"},"created":"2024-01-05Z"}},'
     '{"resource":{"resourceType":"Claim","total":{"value":5}}},'
     '{"resource":{"resourceType":"Claim","id":"c5","total":{"value":1e20}}},'
     '{"resource":{"resourceType":"Claim","id":"c6","total":{"value":-3}}},'
     '{"resource":{"resourceType":"Claim","id":"c7","total":{"value":"n/a"}}},'
     '{"resource":{"resourceType":"Encounter","id":"e1","total":{"value":"n/a"}}},'
     '{"resource":{"resourceType":"claim","id":"c8","total":{"value":9}}},'
     '{"resource":{"resourceType":"Condition","id":"d1","code":{"coding":[],"text":"none"}}},'
     '{"resource":{"resourceType":"Condition","id":"d2","code":{"coding":[{"code":"I10"},{"code":"E11"}],"text":"t"}}}]}'),
    ("f/a.ndjson", '{"resourceType":"Bundle","id":"b2","entry":{"resource":{"resourceType":"Patient","id":"px"}}}'),
    ("f/a.ndjson", '{"resourceType":"Bundle","id":"b3"}'),
    ("f/a.ndjson", '{"resourceType":"Bundle","id":"b4","entry":[]}'),
    ("f/pretty.json", '{\n  "resourceType": "Bundle",\n  "id": "b5",\n  "entry": [\n    {"resource": {"resourceType": "Patient", "id": "p5", "gender": "male", "birthDate": "1990-01-02"}}\n  ]\n}\n'),
    ("f/bad.ndjson", '{"resourceType":"Bundle","id":"b6","entry":[{"resource":{"resourceType":"Patient","id":"p6"}}]}'),
    ("f/bad.ndjson", '{"resourceType":"Bundle","id":"b7","entry":[{"resource":{"resourceType":"Pat'),
    ("f/tail.json", '{"resourceType":"Bundle","id":"b8"} trailing'),
    ("f/nan.json", '{"resourceType":"Bundle","id":"b9","x":NaN}'),
]


def _frame(spark, rows):
    import datetime as dt
    return spark.createDataFrame([(f, t, dt.datetime(2025, 1, 1)) for f, t in rows],
                                 "source_file string, raw_json string, load_time timestamp")


def _spark_results(spark, rows):
    b = bundles.bundle_rows(bundles.loaded_documents(_frame(spark, rows))).cache()
    claims = [tuple(r) for r in bundles.extract_claims(b).collect()]
    patients = [tuple(r) for r in bundles.extract_patients(b).collect()]
    conditions = [tuple(r) for r in bundles.extract_conditions(b).collect()]
    return claims, patients, conditions


def _brute_force(rows):
    docs = ref.loaded_docs(rows)
    return ref.claims(docs), ref.patients(docs), ref.conditions(docs)


def test_odd_bundles_match_brute_force(spark):
    got = _spark_results(spark, ODD_DOCS)
    want = _brute_force(ODD_DOCS)
    for g, w in zip(got, want):
        assert Counter(g) == Counter(w)
    claims = {c[0]: c for c in got[0]}
    assert set(claims) == {"c1", "c2", "c4"}
    assert claims["c1"][3] == Decimal("100.51") and str(claims["c1"][2]) == "2025-03-31"
    assert claims["c2"][1] == "Patient/p1" and claims["c2"][2] is None
    assert claims["c4"][3] == Decimal("100.00")


def test_only_whole_files_load(spark):
    b = bundles.bundle_rows(bundles.loaded_documents(_frame(spark, ODD_DOCS)))
    ids = sorted(r.patient_id for r in b.collect())
    assert ids == ["b1", "b2", "b3", "b4", "b5"]
    counts = {r.patient_id: r.entry_count for r in b.collect()}
    assert counts["b2"] is None and counts["b3"] is None and counts["b4"] == 0
    bad = {r.source_file: (r.documents, r.malformed)
           for r in bundles.bad_files(bundles.document_checks(_frame(spark, ODD_DOCS))).collect()}
    assert bad == {"f/bad.ndjson": (2, 1), "f/tail.json": (1, 1), "f/nan.json": (1, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_bundles_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder, "bundle_docs.parquet")
    if not os.path.exists(path):
        pytest.skip("table not present")
    docs = spark.read.parquet(path)
    rows = [(r.source_file, r.raw_json) for r in docs.select("source_file", "raw_json").collect()]
    b = bundles.bundle_rows(bundles.loaded_documents(docs)).cache()
    got = (Counter(tuple(r) for r in bundles.extract_claims(b).collect()),
           Counter(tuple(r) for r in bundles.extract_patients(b).collect()),
           Counter(tuple(r) for r in bundles.extract_conditions(b).collect()))
    want = tuple(Counter(x) for x in _brute_force(rows))
    assert got == want


def test_entries_without_a_usable_resource(spark):
    # Made-up entries: the resource is missing, null, no object, or has fields of other types.
    entries = ('[null, 7, "x", [], {}, {"resource":null}, {"resource":"Claim"}, {"resource":[{"resourceType":"Claim"}]},'
               '{"resource":{"resourceType":"Claim","id":"c1","total":7}}, {"resource":{"resourceType":"Claim","id":"c2","total":{"value":null}}},'
               '{"resource":{"resourceType":"Claim","id":3,"total":{"value":"2.005"},"patient":"p"}},'
               '{"resource":{"resourceType":"Patient","gender":true}}, {"resource":{"resourceType":"Patient","id":"q"}}]')
    docs = _frame(spark, [("f/odd.json", '{"id":"b","entry":%s}' % entries)])
    b = bundles.bundle_rows(bundles.loaded_documents(docs))
    assert [tuple(r) for r in bundles.extract_claims(b).collect()] == [("3", None, None, Decimal("2.01"), None)]
    assert Counter(map(tuple, bundles.extract_patients(b).collect())) == Counter([(None, "true", None), ("q", None, None)])
    assert bundles.flatten_entries(b).count() == 13


def test_a_resource_is_not_copied_for_each_field(spark):
    b = bundles.bundle_rows(bundles.loaded_documents(_frame(spark, ODD_DOCS)))
    for extract in (bundles.extract_claims, bundles.extract_patients, bundles.extract_conditions):
        assert "$.resource, VariantType" not in extract(b)._jdf.queryExecution().executedPlan().toString()


def test_documents_are_not_shuffled_to_leave_out_bad_files(spark, tmp_path):
    def stage(checked):
        checked.write.parquet(str(tmp_path / "checked"))
        return spark.read.parquet(str(tmp_path / "checked"))

    docs = _frame(spark, ODD_DOCS)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, "-1")  # the stored documents are too many to send to every task
    try:
        loaded = bundles.loaded_documents(docs, stage)
        plan = loaded._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(r.source_file for r in loaded.select("source_file").collect()) == sorted(
        r.source_file for r in bundles.loaded_documents(docs).select("source_file").collect())
