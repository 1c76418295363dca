"""Prescriptions that cost far more per claim than is usual for their drug."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions import parse_number
from carestar.operators.joins import lookup

MONEY = "decimal(38,2)"
FACTOR = 1000
# Groups from this size on are narrowed to the middle before their values are sorted.
LARGE_GROUP = 10_000


def exact_medians(rows: DataFrame, group: str, value: str, large_group: int = LARGE_GROUP) -> DataFrame:
    """The exact median of ``value`` for each ``group``, the mean of the middle two if their number is even.

    An approximate percentile, whose error is far below one percent of the ranks, first tells between which
    values the middle of a large group lies. Only these are sorted, those below are counted, so
    no task sorts a whole large group. Neither column may be NULL.
    """
    near = rows.groupBy(group).agg(F.count("*").alias("__n"), F.percentile_approx(value, [0.49, 0.51], 10_000).alias("__near"))
    large = F.col("__n") >= large_group
    ends = near.select(F.col(group).alias("__group"), "__n", F.when(large, F.col("__near")[0]).alias("__low"),
                       F.when(large, F.col("__near")[1]).alias("__high"))
    placed = lookup(rows.select(group, value), ends, group, "__group")
    below = F.coalesce(F.col(value) < F.col("__low"), F.lit(False))
    # All smaller values count as one step before the middle.
    steps = (placed.where(F.col("__high").isNull() | (F.col(value) <= F.col("__high")))
             .groupBy(group, "__n", F.when(~below, F.col(value)).alias("__value")).agg(F.count("*").alias("__rows")))
    upto = F.sum("__rows").over(Window.partitionBy(group).orderBy(F.col("__value").asc_nulls_first())
                                .rowsBetween(Window.unboundedPreceding, 0))
    steps = steps.withColumn("__upto", upto)
    lower, upper = (F.min(F.when(F.col("__upto") >= rank, F.col("__value")))
                    for rank in (F.ceil(F.col("__n") / 2), F.floor(F.col("__n") / 2) + 1))
    return steps.groupBy(group).agg(((lower + upper) / 2).alias("median"))


def judged_costs(drug_data: DataFrame, factor: float = FACTOR) -> DataFrame:
    """All prescription rows with their cost, their drug's median cost per claim and whether they exceed it ``factor`` times."""
    cost, claims = parse_number("tot_drug_cst", 2), parse_number("tot_clms")
    rows = drug_data.withColumns({
        # A name for every drug, so that the one without any is looked up too.
        "__drug": F.coalesce(F.concat(F.lit("="), "gnrc_name"), F.lit("")), "cost": cost,
        "cost_per_claim": F.when(claims > 0, cost.cast("double") / claims.cast("double"))})
    medians = exact_medians(rows.where("cost_per_claim is not null"), "__drug", "cost_per_claim").withColumnRenamed("__drug", "__name")
    return (lookup(rows, medians, "__drug", "__name").drop("__drug").withColumn(
        "implausible", F.coalesce(F.col("cost_per_claim") > F.col("median") * factor, F.lit(False))))


def implausible_drug_costs(judged: DataFrame) -> DataFrame:
    """Each drug's cost with and without its implausible rows."""
    return judged.groupBy(F.col("gnrc_name").alias("generic_name")).agg(
        F.count("*").alias("drug_rows"), F.max("median").alias("median_cost_per_claim"),
        F.count_if("implausible").alias("implausible_rows"), F.sum("cost").cast(MONEY).alias("total_cost"),
        F.sum(F.when(~F.col("implausible"), F.col("cost"))).cast(MONEY).alias("plausible_cost"))
