"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io
import os

from carestar.operators import dims, marts, quality
from carestar.plans.warehouse import Warehouse


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_reads_only_the_needed_column(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "drug_data.parquet"))
    plan = _plan(quality.extreme_cost_count(raw))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<tot_drug_cst:string>"]


def test_drug_mart_pre_aggregates_and_broadcasts_prescribers(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "drug_data.parquet"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    dim = wh.publish("physician_dim", dims.initial_load(dims.extract_physicians(raw), dims.PHYSICIAN,
                                                        "2026-07-01"))
    plan = _plan(marts.drug_analytics(raw, dim))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # The current-version filter reaches the dimension's scan.
    assert "EqualTo(is_current,true)" in plan
    # Raw rows are summed per prescriber and drug before the join: the first
    # aggregate groups by the prescriber key.
    first_agg = next(line for line in plan.splitlines()
                     if line.startswith("Keys") and "prscrbr_npi" in line)
    assert "brnd_name" in first_agg and "gnrc_name" in first_agg


def test_claims_never_shuffle_on_constant_keys(spark, small_dir):
    from carestar.plans.build import WarehouseBuild
    b = WarehouseBuild(spark, small_dir, root=None, label="plan-test")
    plan = _plan(marts.claims_summary(b.fact_claims(), b.patient_dim(), b.date_dim(),
                                      b.facility_dim(), b.diagnosis_dim()))
    # Every dimension lookup is a broadcast join; claims are only shuffled by
    # the summary's own grouping columns.
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan
    assert "hashpartitioning(facility_sk" not in plan and "hashpartitioning(diag_sk" not in plan
