"""Episodes of care: each patient's claims, split where a longer time passes without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.numbers import WHOLE

GAP_DAYS = 30


def care_episodes(current_claims: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Episodes of every patient, numbered by date, with their claims and money.

    ``current_claims`` has every claim once. A claim more than ``gap_days`` days after the one before it starts a
    new episode. Claims without a patient or a date are left out. Claims are first
    summed by day, so that what is sorted for a patient is a row a day, however many claims there are.
    """
    patient = F.regexp_replace("patient_id_raw", "^Patient/", "").alias("patient_id")
    days = (current_claims.where("patient_id_raw is not null and claim_date is not null").groupBy(patient, "claim_date")
            .agg(F.count("*").alias("claims"), *(F.sum(name).alias(name) for name in ("billed_amount", "paid_amount"))))
    by_date = Window.partitionBy("patient_id").orderBy("claim_date")
    pause = F.date_diff("claim_date", F.lag("claim_date").over(by_date))
    days = days.withColumn("pause", pause).withColumn("starts", F.col("pause").isNull() | (F.col("pause") > gap_days))
    return (days.withColumn("episode_no", F.sum(F.col("starts").cast("int")).over(by_date).cast("int"))
            .groupBy("patient_id", "episode_no")
            .agg(F.min("claim_date").alias("first_date"), F.max("claim_date").alias("last_date"), F.sum("claims").alias("claims"),
                 *(F.sum(name).cast(WHOLE).alias(name) for name in ("billed_amount", "paid_amount")),
                 F.max(F.when(F.col("starts"), F.col("pause"))).alias("days_since_previous")))
