"""Secret scanning over every version of a set of files, with a blob ledger."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema


class Rule(NamedTuple):
    """A kind of secret; a new ``version`` makes every blob unseen for this rule."""

    kind: str
    version: int
    pattern: str
    flags: int = re.ASCII
    value_group: int = 0
    min_length: int = 0

    @property
    def tag(self) -> str:
        return f"{self.kind}:{self.version}"


# Assignments to telling names, cloud access keys, long hexadecimal strings,
# and two formats that are secret by design: private keys and forge tokens.
RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         re.ASCII | re.IGNORECASE, value_group=2, min_length=6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
LEDGER = ("blob binary, rules array<string>, "
          "findings array<struct<kind: string, version: int, start: long, end: long>>")


def find(text: str, rule: Rule) -> Iterator[tuple[int, int]]:
    """Spans of a rule's matches in code points, end exclusive."""
    for match in re.finditer(rule.pattern, text, rule.flags):
        if len(match[rule.value_group]) >= rule.min_length:
            yield match.span()


def _scan(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Apply to each blob the rules that it has not met."""
    for batch in batches:
        applied, findings = [], []
        for text, seen in zip(batch["text"].to_pylist(), batch["seen"].to_pylist()):
            new = [rule for rule in rules if rule.tag not in (seen or ())]
            applied.append([rule.tag for rule in new])
            findings.append([{"kind": rule.kind, "version": rule.version, "start": start, "end": end}
                             for rule in new for start, end in find(text, rule)])
        yield pa.RecordBatch.from_arrays(
            [batch["blob"], pa.array(applied, schema.field("rules").type),
             pa.array(findings, schema.field("findings").type)], schema=schema)


def open_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger in a folder, which is made on first use."""
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(folder)
    return spark.read.schema(LEDGER).parquet(folder)


def update_ledger(texts: DataFrame, ledger_folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the texts that are new to the ledger, or new to some rule, and record them.

    ``texts`` has ``blob`` and ``text``. Copies are reduced to one within each
    reading task before they are shuffled, so a blob is scanned once however
    many paths hold it. Every scanned blob leaves a row, also without findings.
    """
    ledger = open_ledger(texts.sparkSession, ledger_folder)
    seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    tags = F.array(*(F.lit(rule.tag) for rule in rules))
    unseen = (texts.groupBy("blob").agg(F.first("text").alias("text")).join(seen, "blob", "left")
              .where(F.col("seen").isNull() | (F.size(F.array_except(tags, "seen")) > 0)))
    schema = to_arrow_schema(ledger.schema)
    unseen.mapInArrow(partial(_scan, rules=rules, schema=schema), LEDGER).write.mode("append").parquet(ledger_folder)
    return texts.sparkSession.read.schema(LEDGER).parquet(ledger_folder)


def scan(versions: DataFrame, ledger_folder: str, text_col: str = "text",
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find secrets in every version of every file.

    Each row of ``versions`` is one version under one path. Its text is
    addressed by its SHA-256, scanned only if the ledger lacks that blob for
    one of the ``rules``, and the findings are joined back to all rows. Returns
    the other columns of ``versions`` as struct ``row``, ``blob`` and
    ``spans``: an array of ``start, place, end, kind`` in code points, ordered
    by start and then by the rules' order.

    A null text counts as empty and has no spans. Repeated rows get the same
    findings, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blob = F.unhex(F.sha2(text, 256))
    ledger = update_ledger(versions.select(blob.alias("blob"), text.alias("text")), ledger_folder, rules)
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    tags = [rule.tag for rule in rules]
    found = (ledger.select("blob", F.explode("findings").alias("found"))
             .where(F.concat_ws(":", "found.kind", "found.version").isin(tags))
             .groupBy("blob").agg(F.collect_set(F.struct(
                 "found.start", F.array_position(kinds, F.col("found.kind")).alias("place"), "found.end",
                 "found.kind")).alias("spans")))
    others = [name for name in versions.columns if name != text_col]
    rows = versions.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), blob.alias("blob"))
    return rows.join(found, "blob", "left").select(
        "row", "blob", F.array_sort(F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))).alias("spans"))
