from collections import Counter

from pyspark.sql import functions as F

from carestar.operators.joins import lookup, salted_join


def test_salted_join_equals_plain_join(spark):
    # One key holds most fact rows, NULL keys are common, and the dimension
    # repeats a key.
    fact = spark.range(0, 6000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise((F.col("id") % 50).cast("string")).alias("k"),
        F.col("id"))
    dim = spark.createDataFrame([("hot", 1), ("hot", 2), ("3", 3), ("4", 4), ("none", 5)],
                                "dk string, v int")
    for how in ("left", "inner"):
        want = Counter(tuple(r) for r in fact.join(dim, fact.k == dim.dk, how).drop("dk").collect())
        salted = salted_join(fact, dim, "k", "dk", how, hot_share=0.01, salt_buckets=8)
        assert Counter(tuple(r) for r in salted.select("k", "id", "v").collect()) == want
        small = lookup(fact, dim, "k", "dk", how)
        assert Counter(tuple(r) for r in small.select("k", "id", "v").collect()) == want
        big = lookup(fact, dim, "k", "dk", how, max_broadcast_rows=0, hot_share=0.01)
        assert Counter(tuple(r) for r in big.select("k", "id", "v").collect()) == want


def test_drug_mart_with_a_hot_prescriber_matches_either_join(spark, small_dir, monkeypatch):
    import os
    from carestar.operators import dims, joins, marts
    raw = spark.read.parquet(os.path.join(small_dir, "drug_data.parquet"))
    # Test input built here: a third of the rows are moved onto one prescriber.
    hot = raw.withColumn("prscrbr_npi", F.when(F.xxhash64(*raw.columns) % 3 == 0, F.lit("1999999999"))
                         .otherwise(F.col("prscrbr_npi")))
    dim = dims.initial_load(dims.extract_physicians(hot), dims.PHYSICIAN, "2026-07-01")
    broadcast = Counter(tuple(r) for r in marts.drug_analytics(hot, dim).collect())
    monkeypatch.setattr(joins, "bounded_broadcast", lambda df, *a, **k: None)
    salted = Counter(tuple(r) for r in marts.drug_analytics(hot, dim).collect())
    assert salted == broadcast
