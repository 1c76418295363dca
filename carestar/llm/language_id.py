"""Language identification: language family first, then one-versus-one SVMs."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
DIMENSIONS = 4096
# Families of common languages by ISO 639-1 code; any other code is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def features(text: str | None) -> np.ndarray | None:
    """Hashed counts of letters, letter pairs and letter triples; None without a letter.

    Case, digits and punctuation are ignored; what separates words counts as
    one blank. The vector has unit length, so long texts weigh as short ones.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return None
    run = np.where(letter, points, 32)
    run = np.r_[32, run[letter | np.r_[True, letter[:-1]]], 32].astype(np.uint32)
    triple = run[:-2] * np.uint32(0x9E3779B1) ^ run[1:-1] * np.uint32(0x85EBCA77) ^ run[2:] * np.uint32(0xC2B2AE3D)
    pair = run[:-1] * np.uint32(0x27D4EB2F) ^ run[1:] * np.uint32(0x165667B1)
    counts = np.zeros(DIMENSIONS, np.float32)
    for codes in (triple, pair, run * np.uint32(0x9E3779B1)):
        codes = (codes ^ codes >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
        counts += np.bincount(codes >> np.uint32(20), minlength=DIMENSIONS)
    counts = np.sqrt(counts)
    return counts / np.linalg.norm(counts)


def fit_svm(rows: np.ndarray, positive: np.ndarray, epochs: int = 20, penalty: float = 1e-4) -> np.ndarray:
    """A linear support vector machine by averaged subgradient steps; the bias comes last."""
    rows = np.c_[rows, np.ones(len(rows), np.float32)]
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())) * len(rows)
    weights, mean, step = np.zeros(rows.shape[1]), np.zeros(rows.shape[1]), 0
    order = np.random.default_rng(7)
    for epoch in range(epochs):
        for part in np.array_split(order.permutation(len(rows)), max(1, len(rows) // 32)):
            step += 1
            rate = 1 / (penalty * (step + 1000))
            wrong = part[sign[part] * (rows[part] @ weights) < 1]
            weights *= 1 - rate * penalty
            weights += rate / len(part) * ((sign * share)[wrong] @ rows[wrong])
            if epoch >= epochs // 2:
                mean += weights
    return mean / max(1e-9, np.linalg.norm(mean[:-1])) * np.sqrt(DIMENSIONS) / 4


@dataclass
class Duels:
    """One-versus-one machines between the members of one set of classes."""

    names: list[str]
    machines: list[tuple[int, int, np.ndarray]]

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Duels:
        names = sorted(set(labels))
        machines = []
        for i, j in combinations(range(len(names)), 2):
            chosen = (labels == names[i]) | (labels == names[j])
            machines.append((i, j, fit_svm(rows[chosen], labels[chosen] == names[i])))
        return cls(names, machines)

    def decide(self, row: np.ndarray) -> tuple[str, float]:
        """The class that wins its duels, and the mean certainty of those duels."""
        if not self.machines:
            return self.names[0], 1.0
        votes = np.zeros(len(self.names))
        for i, j, weights in self.machines:
            win = 1 / (1 + np.exp(-np.clip(row @ weights[:-1] + weights[-1], -30, 30)))
            votes[i] += win
            votes[j] += 1 - win
        best = int(votes.argmax())
        return self.names[best], float(votes[best] / (len(self.names) - 1))


@dataclass
class LanguageModel:
    """Machines between families, and between the languages of each family."""

    families: Duels
    languages: dict[str, Duels]

    def predict(self, text: str | None) -> tuple[str | None, float]:
        row = features(text)
        if row is None:
            return UNKNOWN, 0.0
        if not self.languages:
            return None, 0.0
        family, sure = self.families.decide(row)
        language, surer = self.languages[family].decide(row)
        return language, sure * surer


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [(lang, row.tobytes()) for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist())
                 if (row := features(text)) is not None]
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], kind)
                                          for i, kind in enumerate((pa.string(), pa.binary()))], ["lang", "vector"])


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = 2000) -> LanguageModel:
    """Train on labelled documents.

    The machines are fitted on about ``sample_rows`` documents, an equal number
    from each language as far as it has them; each is read whole. That bounds
    what reaches the driver whatever the size of the table. Rows without a
    language or a letter are left out. If none are left, nothing is learned.
    """
    texts = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(Duels([], []), {})
    each = max(1, sample_rows // len(sizes))
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, each / n))))
    sample = (texts.where(F.rand(7) < shares[F.col("lang")])
              .mapInArrow(_vectors, "lang string, vector binary").limit(2 * sample_rows).toArrow())
    labels = np.array(sample["lang"].to_pylist(), object)
    rows = np.frombuffer(b"".join(sample["vector"].to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    family = np.array([FAMILY_OF.get(code, code) for code in labels], object)
    return LanguageModel(Duels.fit(rows, family), {
        name: Duels.fit(rows[family == name], labels[family == name]) for name in sorted(set(family))})


def _predict(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [model.value.predict(text) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["row", "lang_pred", "score"])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text, from the text alone.

    Returns ``row`` (a struct of all columns of ``docs``), ``lang_pred`` and
    ``score`` from 0 to 1. A null text or one without a letter is ``und`` with
    score 0; other texts are null with score 0 if the model has learned nothing. Repeated rows are predicted each; an empty table gives no rows.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([rows.schema["row"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(partial(_predict, model=shared), schema)
