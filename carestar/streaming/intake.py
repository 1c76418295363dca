"""Running weekly totals of arriving claims, by the bundles' own timestamps.

Each micro-batch writes the totals of its own files, a row a week, into a folder
that a replay overwrites. The running totals are the sum of the folders. So a bundle
that arrives years late still counts in its week, no restart loses or repeats
a file, and no state grows inside the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.sources.bundles import claim_amount, entry_array
from carestar.streaming.ingest import FeedIngest, exists, read_table

TOTALS = "week_start date, bundles bigint, claims bigint, billed_amount decimal(38,2)"
# A date, or a date and time with a zone; fractions of a second never change the week.
EVENT_TIME = r"^\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))?$"


def event_time(document: Column) -> Column:
    """The instant of a bundle's ``timestamp``, a bare date being its midnight in UTC; NULL if it is anything else."""
    text = F.try_variant_get(document, "$.timestamp", "string")
    return F.when(text.rlike(EVENT_TIME), F.regexp_replace(text, r"\.\d+", "").try_cast("timestamp"))


def weekly_intake(documents: DataFrame, doc_col: str = "raw_column") -> DataFrame:
    """Documents, valid claims and their billing in cents by week of the event time, from Monday on."""
    doc = F.col(doc_col)
    # A document without entries still gives one row, and its first row counts it.
    rows = documents.select(F.date_trunc("week", event_time(doc)).cast("date").alias("week_start"),
                            F.posexplode_outer(entry_array(doc)).alias("place", "entry"))
    amount = claim_amount(F.try_variant_get("entry", "$.resource", "variant"))
    return (rows.select("week_start", (F.coalesce("place", F.lit(0)) == 0).alias("first"), amount.alias("amount"))
            .groupBy("week_start").agg(F.count_if("first").alias("bundles"), F.count("amount").alias("claims"),
                                       F.sum("amount").cast("decimal(38,2)").alias("billed_amount")))


class IntakeStream(FeedIngest):
    """Bundle files in, partial weekly totals out."""

    log_table = "claims_intake_log"

    def __init__(self, spark, landing_root, warehouse_root, checkpoint, clock=None, max_files_per_trigger=1000):
        super().__init__(spark, landing_root, warehouse_root, "json_file", checkpoint, clock, max_files_per_trigger)

    def output_table(self) -> str:
        return "claims_intake"

    def load_files(self, paths: list[str]) -> tuple[DataFrame, DataFrame]:
        docs, counts = self._load_json(paths)
        return weekly_intake(docs), counts


def claims_intake_by_week(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Totals of all files that the stream has taken in so far, one row a week."""
    if not exists(spark, f"{warehouse_root.rstrip('/')}/claims_intake"):
        return spark.createDataFrame([], TOTALS)
    return read_table(spark, warehouse_root, "claims_intake").groupBy("week_start").agg(
        F.sum("bundles").alias("bundles"), F.sum("claims").alias("claims"),
        F.coalesce(F.sum("billed_amount"), F.lit(0)).cast("decimal(38,2)").alias("billed_amount"))
