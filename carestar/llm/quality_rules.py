"""Rule-based text quality: a threshold table compiled into one projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.rows import bind

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"

# Function words that running text in each language can hardly avoid.
STOP_WORDS = {
    "en": ("a", "an", "and", "are", "as", "at", "be", "by", "for", "have", "in", "is", "it", "of", "on", "that",
           "the", "this", "to", "was", "with"),
    "fr": ("à", "au", "dans", "de", "des", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "par", "pas",
           "pour", "que", "qui", "sur", "un", "une"),
    "de": ("auf", "aus", "das", "dem", "den", "der", "des", "die", "ein", "eine", "er", "es", "für", "im", "in",
           "ist", "mit", "nicht", "sie", "und", "von", "zu"),
    "es": ("al", "como", "con", "de", "del", "el", "en", "es", "la", "las", "lo", "los", "no", "para", "por", "que",
           "se", "su", "un", "una", "y"),
}


class Threshold(NamedTuple):
    """A ratio of two counts that a good text keeps within bounds."""

    part: str
    whole: str
    least: float | None = None
    most: float | None = None


THRESHOLDS = (
    Threshold("word_chars", "n_words", least=2.5, most=12.0),
    Threshold("n_symbols", "n_words", most=0.1),
    Threshold("n_stop_words", "n_words", least=0.05),
    Threshold("n_dup_lines", "n_lines", most=0.3),
    Threshold("n_shouted", "n_words", most=0.3),
)


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more in the text."""
    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted; then each start covers up to three words.
        def starts(ordered: Column) -> Column:
            def same(window: Column, at: Column) -> Column:
                return F.coalesce(window["text"] == F.get(ordered, at)["text"], F.lit(False))
            return F.array_sort(F.transform(
                F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

        return bind(starts_of(windows, starts), lambda found: F.aggregate(
            F.transform(found, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(found, i + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    def starts_of(windows: Column, starts) -> Column:
        return bind(F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("text"), i.alias("at")))), starts)

    def windows_of(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda x, i: F.concat_ws(" ", x, F.get(w, i + 1), F.get(w, i + 2)))

    return bind(bind(words, windows_of), lambda windows: F.when(
        F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows)))


def measures(text: Column) -> dict[str, Column]:
    """Counts of a text that the rules compare."""
    words = F.filter(F.split(text, f"{SPACE}+"), lambda x: x != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    stop_words = sorted({word for group in STOP_WORDS.values() for word in group})
    return {
        "n_words": F.regexp_count(text, F.lit(f"{WORD}+")),
        "word_chars": F.length(text) - F.regexp_count(text, F.lit(SPACE)),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated_words(words),
        "n_stop_words": F.size(F.filter(words, lambda x: F.lower(x).isin(stop_words))),
        "n_shouted": F.regexp_count(text, F.lit(r"\p{Lu}{2,}!|!!+")),
    }


def compile_rules(thresholds: tuple[Threshold, ...]) -> Column:
    """One condition that holds if a text passes every threshold."""
    passed = F.lit(True)
    for rule in thresholds:
        part, whole = F.col(rule.part), F.col(rule.whole)
        if rule.least is not None:
            passed = passed & (part >= rule.least * whole)
        if rule.most is not None:
            passed = passed & (part <= rule.most * whole)
    return passed


def assess(docs: DataFrame, text_col: str = "text", thresholds: tuple[Threshold, ...] = THRESHOLDS,
           min_words: int = 50, max_repeated_share: float = 0.5) -> DataFrame:
    """Measure every whole text and decide whether to keep it.

    Returns ``row`` (a struct of all columns of ``docs``), the counts of
    ``measures``, ``base_failed`` (too few words, or too large a share of them
    in repeated three-word windows) and ``kept`` (not failed, and within every
    threshold). Only built-in functions are used, and nothing is shuffled.

    A null text has no words and fails. Rows are judged one by one, so repeated
    rows get equal verdicts, and an empty table gives no rows.
    """
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    counted = docs.select(F.struct("*").alias("row")).select(
        "row", *(count.cast("long").alias(name) for name, count in measures(text).items()))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated_share * F.col("n_words"))
    return counted.select("*", failed.alias("base_failed"), (~failed & compile_rules(thresholds)).alias("kept"))
