"""Weekly claim totals that stay right when bundles arrive late, twice or after a stop."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carestar.session import apply_job_conf
from carestar.streaming.intake import IntakeStream, claims_intake_by_week, event_time


def bundle(timestamp, *bills):
    """A made-up bundle with a claim for each bill."""
    claims = [{"resource": {"resourceType": "Claim", "id": f"c{i}", "total": {"value": bill}}} for i, bill in enumerate(bills)]
    return json.dumps({"resourceType": "Bundle", "timestamp": timestamp, "entry": claims})


def land(folder, name, *lines):
    path = folder / "json_file" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")


def totals(frame):
    return {r.week_start and r.week_start.isoformat(): (r.bundles, r.claims, r.billed_amount) for r in frame.collect()}


def test_late_bundles_restarts_and_replays(spark, tmp_path):
    landing, warehouse, checkpoint = tmp_path / "landing", str(tmp_path / "warehouse"), str(tmp_path / "checkpoint")

    def run():
        # A new stream object each time, as after a restart.
        IntakeStream(spark, str(landing), warehouse, checkpoint, max_files_per_trigger=1).run_available()
        return totals(claims_intake_by_week(spark, warehouse))

    assert claims_intake_by_week(spark, warehouse).collect() == []
    land(landing, "a.ndjson", bundle("2024-03-04T00:00:00Z", 1.25, 2), bundle("2024-03-11"), bundle(None, 5))
    land(landing, "b.ndjson", bundle("2024-03-10T23:59:59.999999999Z", "n/a", -1, "3.10"))
    first = run()
    assert first == {"2024-03-04": (2, 3, Decimal("6.35")), "2024-03-11": (1, 0, Decimal("0.00")), None: (1, 1, Decimal("5.00"))}
    assert run() == first

    # Two years late, and one day that belongs to the week before in UTC.
    land(landing, "c.ndjson", bundle("2022-01-05", 7), bundle("2024-03-11T01:00:00+05:00", 1))
    # A file with a malformed document counts nothing.
    land(landing, "d.ndjson", bundle("2022-01-05", 7), '{"entry":')
    second = run()
    assert second == {**first, "2022-01-03": (1, 1, Decimal("7.00")), "2024-03-04": (3, 4, Decimal("7.35"))}

    stream = IntakeStream(spark, str(landing), warehouse, checkpoint)
    files = spark.createDataFrame([(f"file:{landing}/json_file/e.ndjson",)], "path string")
    land(landing, "e.ndjson", bundle("2022-01-05", 1))
    for _ in range(2):  # the same micro-batch, delivered again
        stream.process_batch(files, 99)
    assert totals(claims_intake_by_week(spark, warehouse)) == {**second, "2022-01-03": (2, 2, Decimal("8.00"))}


@pytest.mark.parametrize("text, expected", [
    ("2024-02-29", "2024-02-29T00:00:00"), ("2024-02-30", None), ("2024-01-01T12:00:00", None), ("2024-01-01 12:00:00Z", None),
    ("2024-01-01T12:00:00Z", "2024-01-01T12:00:00"), ("2024-01-01T12:00:00.5-05:00", "2024-01-01T17:00:00"),
    ("2024-01-01T25:00:00Z", None), ("20240101", None), ("", None), (5, None), ({}, None), (" 2024-01-01", None)])
def test_event_times(spark, text, expected):
    apply_job_conf(spark)
    doc = spark.createDataFrame([(json.dumps({"timestamp": text}),)], "doc string")
    found = doc.select(event_time(F.parse_json("doc")).cast("string")).first()[0]
    assert found == (expected and dt.datetime.fromisoformat(expected).isoformat(" "))
