"""Streaming extraction of adjudicated claims from arriving bundle files.

The stream shares the bundle feed's exactly-once machinery (file listing
checkpoint, per-batch folders overwritten on replay, its own load log) and
appends, per micro-batch, the valid claims of the files that load whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.facts import adjudicate
from carestar.sources.bundles import extract_claims
from carestar.streaming.ingest import FeedIngest

CLAIM_STREAM_COLUMNS = ("source_file", "claim_id", "patient_id_raw", "claim_date", "billed_amount",
                        "paid_amount", "claim_status", "claim_decision")


class ClaimsStream(FeedIngest):
    """Bundle files in, adjudicated claims out (append-only)."""

    log_table = "claims_load_log"

    def __init__(self, spark, landing_root, warehouse_root, checkpoint, clock=None,
                 max_files_per_trigger=1000):
        super().__init__(spark, landing_root, warehouse_root, "json_file", checkpoint, clock,
                         max_files_per_trigger)

    def output_table(self) -> str:
        return "claims_stream"

    def load_files(self, paths: list[str]) -> tuple[DataFrame, DataFrame]:
        docs, counts = self._load_json(paths)
        bundles = docs.select(F.col("raw_column").alias("complete_raw"),
                              F.lit(None).cast("string").alias("patient_id"),
                              F.lit(None).cast("timestamp").alias("load_time"), "source_file")
        claims = adjudicate(extract_claims(bundles, lineage=True))
        return claims.select(*CLAIM_STREAM_COLUMNS), counts
