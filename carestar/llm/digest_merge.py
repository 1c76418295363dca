"""Exact duplicates by merging sorted digest runs in a tree of exchanges."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import ceil, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carestar.llm.rows import byte_texts, keep_rows, numbered, stored

# Runs merged by one task in a round.
FAN_IN = 16
KEY = ("digest", "size", "check")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest, length and a second, independent hash of each normalised text."""
    for batch in batches:
        texts = [text.lower() for text in byte_texts(batch["text"])]
        yield pa.RecordBatch.from_arrays(
            [batch["row_id"], batch["id"], pa.array([sha256(t).digest() for t in texts], pa.binary()),
             pa.array([len(t) for t in texts], pa.int64()),
             pa.array([xxh64_intdigest(t) >> 1 for t in texts], pa.int64())],
            ["row_id", "id", *KEY])


def merge_runs(runs: DataFrame, sources: int, fan_in: int = FAN_IN) -> DataFrame:
    """Merge digest runs held at ``slot`` 0 to ``sources`` - 1 into one row a text.

    A slot number is read as digits, one a round, to a base of at most
    ``fan_in``. In each round a slot exchanges its run with the slots that differ in one digit: every entry
    moves to the slot whose digit is that of its digest, and the runs that meet
    there are merge-sorted into one, keeping the best row and the sum of the
    counts. After the last round each slot holds all entries of its share of
    the digests, and no task ever held more than such a share. Entries are one
    text only if digest, length and second hash agree.
    """
    rounds = max(1, ceil(log(max(sources, 2), fan_in) - 1e-9))
    base = ceil(max(sources, 2) ** (1 / rounds) - 1e-9)
    slots = base ** rounds
    target = F.pmod(F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("long"), F.lit(slots))
    for step in range(rounds):
        unit = base ** step

        def digit(slot, unit=unit):
            return F.floor(slot / unit) % base

        moved = runs.withColumn("slot", (F.col("slot") + (digit(target) - digit(F.col("slot"))) * unit).cast("int"))
        runs = (moved.repartition(slots, "slot").groupBy("slot", *KEY)
                .agg(F.max("best").alias("best"), F.sum("copies").alias("copies")))
    return runs.drop("slot")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     fan_in: int = FAN_IN) -> DataFrame:
    """Find texts that are equal after lower-casing A-Z.

    Returns per row ``row_id, id, digest`` (SHA-256), ``keep_id`` (id of the row
    that stays: the smallest or the largest), ``copies`` and ``kept``. ``docs``
    may be the result of ``numbered``; then ``row_id`` is that of its rows.

    A null text counts as empty. Null ids lose to any id. Of rows that repeat
    with the same id exactly one stays. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    if docs.columns == ["row", "row_id"]:
        texts = docs.select("row_id", F.col("row")[id_col].alias("id"), F.col("row")[text_col].alias("text"))
    else:
        texts = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).cast("long").alias("id"),
                            F.col(text_col).alias("text"))
    hashed = stored(texts.withColumn("id", F.col("id").cast("long")).mapInArrow(
        _digests, "row_id long, id long, digest binary, size long, check long"), "digests")
    sources = max(1, hashed.rdd.getNumPartitions())
    rank = F.col("id") if keep == "largest" else -F.col("id")
    # Each reading task first reduces its own rows: one run entry a text.
    runs = (hashed.withColumn("slot", F.spark_partition_id())
            .groupBy("slot", *KEY)
            .agg(F.max(F.struct(rank.alias("rank"), (-F.col("row_id")).alias("row"))).alias("best"),
                 F.count("*").alias("copies")))
    merged = merge_runs(runs, sources, fan_in)
    chosen = merged.select(*KEY, (F.col("best.rank") if keep == "largest" else -F.col("best.rank")).alias("keep_id"),
                           (-F.col("best.row")).alias("keep_row"), "copies")
    return (hashed.join(chosen, list(KEY))
            .select("row_id", "id", "digest", "keep_id", "copies", (F.col("row_id") == F.col("keep_row")).alias("kept")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "smallest") -> DataFrame:
    """Keep one row of each set of equal texts, with all its columns."""
    rows = numbered(docs)
    return keep_rows(rows, exact_duplicates(rows, id_col, text_col, keep).where("kept"))
