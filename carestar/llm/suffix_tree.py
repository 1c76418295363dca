"""A language model of words with contexts of varying length (probabilistic suffix tree)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from math import log, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from carestar.llm.rows import small_batches, stored, tokenise

# Shares of the tokens of a small corpus. A context, and every symbol in it, has at
# least the first; a successor that a context lists has at least the second with it. So there
# are at most 1/share contexts and 1/share successors for each length.
CONTEXT_SHARE = 1e-4
SUCCESSOR_SHARE = 1e-5
MAX_DEPTH = 3
# Beyond this many tokens the shares fall, and the tree grows, with this power of the corpus: 10,000
# times the text gives ten times the tree. It may still be sent to every task: with 10^13 tokens
# it has at most 6 million successors a length, about 100 MB.
SMALL_CORPUS = 1_000_000
GROWTH = 0.25
# The end of a text is a token too; no word is empty, so it is written so.
END = ""


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words, _, _ = tokenise(batch["text"])
        found = words.value_counts()
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([found.field("values"), pa.array([END])]),
             pa.concat_arrays([found.field("counts"), pa.array([batch.num_rows], pa.int64())])], ["word", "n"])


@dataclass
class Level:
    """Contexts of one length and their listed successors, as sorted codes."""

    contexts: np.ndarray
    back_off: np.ndarray  # log10 of the share of a context's mass that its suffix spreads
    pairs: np.ndarray
    gains: np.ndarray  # log10 of a successor's probability over that without context


@dataclass
class Model:
    """Word counts as a table, and the tree over the frequent words."""

    words: DataFrame = field(repr=False)
    tokens: int
    distinct: int
    symbols: list[str]
    counts: np.ndarray
    levels: list[Level]

    @property
    def tree(self) -> tuple[list[str], np.ndarray, list[Level]]:
        return self.symbols, self.counts, self.levels


def _find(sorted_codes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code is in a sorted array, and whether it is there at all."""
    if not len(sorted_codes):
        return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
    at = np.minimum(np.searchsorted(sorted_codes, codes), len(sorted_codes) - 1)
    return at, sorted_codes[at] == codes


def _symbols(texts: pa.Array, symbols: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Each token as its symbol's number (0 if the word is rare), its place in the text, and the rare words."""
    words, text, sizes = tokenise(texts)
    found = pc.index_in(words, value_set=symbols).fill_null(-1).to_numpy() + 1
    end = pc.index_in(pa.array([END]), value_set=symbols).fill_null(-1)[0].as_py() + 1
    starts = np.cumsum(sizes + 1) - (sizes + 1)
    tokens = np.full(len(found) + len(sizes), end, np.int64)
    tokens[np.arange(len(found)) + text] = found
    place = np.arange(len(tokens)) - np.repeat(starts, sizes + 1)
    rare = found == 0
    return tokens, place, words.filter(pa.array(rare)), text[rare], sizes


def _contexts(tokens: np.ndarray, place: np.ndarray, depth: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions preceded by ``depth`` frequent symbols of their text, and those symbols' code."""
    at = np.flatnonzero(place >= depth)
    code = np.zeros(len(at), np.int64)
    whole = np.ones(len(at), bool)
    for back in range(depth, 0, -1):
        symbol = tokens[at - back]
        whole &= symbol > 0
        code = code * base + symbol
    return at[whole], code[whole]


def _count_successors(batches: Iterator[pa.RecordBatch], symbols: pa.Array, depth: int,
                      contexts: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    base = len(symbols) + 1
    for batch in small_batches(batches):
        tokens, place, *_ = _symbols(batch["text"], symbols)
        at, code = _contexts(tokens, place, depth, base)
        if contexts is not None:
            known = _find(contexts, code)[1]
            at, code = at[known], code[known]
        pairs, counts = np.unique(code * base + tokens[at], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts, pa.int64())], ["pair", "n"])


def fit(docs: DataFrame, text_col: str = "text", max_depth: int = MAX_DEPTH, context_share: float = CONTEXT_SHARE,
        successor_share: float = SUCCESSOR_SHARE) -> Model:
    """Learn from all ``docs``: word counts, and contexts of one to ``max_depth`` words.

    Each pass counts the successors of the contexts of one length, grown from
    those one shorter that are frequent enough. A context is retained if its
    successors diverge from those of its suffix by more than the half log of
    the corpus size that each further successor costs to describe; the
    suffixes of a retained context stay with it. Shares are those of a small corpus.
    With very many frequent words contexts are one word shorter, so that their codes fit.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    words = stored(texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")),
                   "word-counts")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    growth = max(1.0, (total["n"] or 0) / SMALL_CORPUS) ** GROWTH
    context_share, successor_share = context_share / growth, successor_share / growth
    frequent = (words.where(F.col("n") >= context_share * total["n"]).orderBy(F.desc("n"), "word").toArrow())
    symbols = frequent["word"].combine_chunks().cast(pa.string())
    base = len(symbols) + 1
    max_depth = min(max_depth, int(63 / log2(base + 1)) - 1)
    model = Model(words, total["n"], total["v"], symbols.to_pylist(), frequent["n"].to_numpy().astype(np.int64), [])
    if not total["n"]:
        return model
    end = model.symbols.index(END) + 1 if END in model.symbols else 0
    rare = total["n"] - int(model.counts.sum())
    shorter = docs.sparkSession.createDataFrame(
        pa.table({"pair": pa.array(range(base), pa.int64()), "n": pa.array([rare, *model.counts.tolist()], pa.int64())}))
    grown, contexts, tested = None, [], []
    for depth in range(1, max_depth + 1):
        pairs = stored(texts.mapInArrow(
            partial(_count_successors, symbols=symbols, depth=depth, contexts=grown), "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")), "successors")
        context = F.floor(F.col("pair") / F.lit(base)).cast("long") if base ** (depth + 1) < 2 ** 52 else \
            F.expr(f"pair div {base}")
        tested.append(_divergence(pairs.withColumn("context", context), shorter, base, depth, total["n"]))
        contexts.append(pairs.withColumn("context", context))
        longer = (pairs.where((F.col("n") >= context_share * total["n"]) & ~(F.col("pair") % base).isin(0, end))
                  .select("pair").toArrow()["pair"].to_numpy())
        grown, shorter = np.sort(longer), pairs
        if not len(grown):
            break
    keep: set[int] = set()
    for depth in reversed(range(len(tested))):
        # A context's suffix lacks its first symbol.
        keep = {code % base ** (depth + 1) for code in keep} | {
            code for code, kept in zip(tested[depth]["context"].tolist(), tested[depth]["kept"].tolist()) if kept}
        chosen = np.isin(tested[depth]["context"], list(keep))
        tested[depth] = {name: values[chosen] for name, values in tested[depth].items()}
    for depth, (found, pairs) in enumerate(zip(tested, contexts)):
        listed = (pairs.where((F.col("n") >= successor_share * total["n"]) & (F.col("pair") % base != 0))
                  .select("pair", "context", "n").toArrow())
        model.levels.append(_level(model, found, {c: listed[c].to_numpy() for c in listed.column_names}, base))
    return model


def _divergence(pairs: DataFrame, shorter: DataFrame, base: int, depth: int, tokens: int) -> dict[str, np.ndarray]:
    """Occurrences and successors of each context, and whether it diverges from its suffix."""
    suffix_pair = F.col("pair") % F.lit(base ** depth)
    suffix = shorter.select(F.col("pair").alias("suffix_pair"), F.col("n").alias("suffix_n"),
                            F.expr(f"pair div {base}").alias("suffix"))
    totals = suffix.groupBy("suffix").agg(F.sum("suffix_n").alias("suffix_total"))
    own = pairs.groupBy("context").agg(F.sum("n").alias("total"), F.count("*").alias("successors"))
    gain = (pairs.withColumn("suffix_pair", suffix_pair).join(suffix, "suffix_pair").join(totals, "suffix")
            .groupBy("context").agg(F.sum(F.col("n") * F.log(F.col("n") * F.col("suffix_total") / F.col("suffix_n")))
                                    .alias("gain")))
    kept = F.col("gain") - F.col("total") * F.log("total") > F.col("successors") * log(tokens) / 2
    found = own.join(gain, "context").select("context", "total", "successors", kept.alias("kept")).toArrow()
    return {name: found[name].to_numpy() for name in found.column_names}


def _level(model: Model, found: dict, listed: dict, base: int) -> Level:
    """Smoothed probabilities of one context length.

    A context with n occurrences and t different successors gives its suffix
    t/(n+t) of its mass, and the mass of successors that it does not list.
    """
    order = np.argsort(found["context"])
    contexts, total, successors = (found[name][order] for name in ("context", "total", "successors"))
    at, known = _find(contexts, listed["context"])
    pairs, counts, at = listed["pair"][known], listed["n"][known], at[known]
    order = np.argsort(pairs)
    pairs, counts, at = pairs[order], counts[order], at[order]
    passed = total + successors - np.bincount(at, counts, len(contexts))
    symbol = pairs % base
    alone = (model.counts[symbol - 1] + 0.5) / (model.tokens + 0.5 * (model.distinct + 1))
    if model.levels:
        span = np.int64(base) ** len(model.levels)
        spread = _gain(model.levels, contexts[at] % span, symbol, base)
    else:
        spread = np.zeros(len(pairs))
    chance = (counts + passed[at] * alone * 10 ** spread) / (total + successors)[at]
    return Level(contexts, np.log10(passed / (total + successors)), pairs, np.log10(chance / alone))


def _gain(levels: list[Level], codes: np.ndarray, symbols: np.ndarray, base: int) -> np.ndarray:
    """What the longest retained suffix of each context adds to its successor's log10 probability."""
    gain, open_ = np.zeros(len(codes)), np.ones(len(codes), bool)
    for depth in reversed(range(len(levels))):
        level = levels[depth]
        code = codes % np.int64(base) ** (depth + 1)
        state, known = _find(level.contexts, code)
        pair, listed = _find(level.pairs, code * base + symbols)
        known &= open_
        listed &= known
        gain[listed] += level.gains[pair[listed]]
        passed = known & ~listed
        gain[passed] += level.back_off[state[passed]]
        open_ &= ~listed
    return gain


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """A row for each text with what the tree knows, and one for each rare word with the texts that hold it."""
    words, counts, levels = model.value
    symbols, base = pa.array(words, pa.string()), len(words) + 1
    weight = np.r_[0.0, np.log10(counts + 0.5)]
    for batch in small_batches(batches):
        tokens, place, rare, holders, sizes = _symbols(batch["text"], symbols)
        text = np.repeat(np.arange(len(sizes)), sizes + 1)
        code, reach = np.zeros(len(tokens), np.int64), np.ones(len(tokens), bool)
        for back in range(1, len(levels) + 1):
            # Rare words end a context: what lies before them has no say.
            before = np.r_[np.zeros(min(back, len(tokens)), np.int64), tokens[:-back]]
            reach &= (place >= back) & (before > 0)
            code += np.where(reach, before, 0) * np.int64(base) ** (back - 1)
        gain = np.bincount(text, _gain(levels, code, tokens, base), len(sizes))
        own = np.bincount(text, weight[tokens], len(sizes))
        known = np.bincount(text, tokens > 0, len(sizes)).astype(np.int64)
        index = rare.dictionary_encode()
        number = index.indices.to_numpy()
        order = np.argsort(number, kind="stable")
        ends = np.r_[0, np.cumsum(np.bincount(number, minlength=len(index.dictionary)))].astype(np.int32)
        ids = batch["row_id"].to_numpy()[holders[order]]
        # The end of a text is rare only where texts are very long.
        ends_rare = tokens[np.cumsum(sizes + 1) - 1] == 0 if len(sizes) else np.zeros(0, bool)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))
        rare_words = index.dictionary
        if ends_rare.any():
            rare_words = pa.concat_arrays([rare_words, pa.array([END])])
            lists = pa.concat_arrays([lists, pa.array([batch["row_id"].to_pylist()], lists.type)])
        n, m = len(sizes), len(rare_words)
        columns = [pa.concat_arrays([column, pa.nulls(m, column.type)]) for column in (
            batch["row_id"], batch["id"], pa.array(sizes + 1, pa.int64()), pa.array(known), pa.array(own), pa.array(gain))]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.concat_arrays([pa.nulls(n, pa.string()), rare_words]),
             pa.concat_arrays([pa.nulls(n, lists.type), lists])],
            ["row_id", "id", "n_tokens", "known", "own", "gain", "word", "holders"])


def score(docs: DataFrame, model: Model, id_col: str | Column = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every whole text.

    Returns ``id``, ``n_tokens``, ``n_known`` (tokens seen in learning),
    ``base_score`` (words alone) and ``score`` (words in their contexts).
    Tokens are lower-cased words and one end. Frequent words are scored where
    the text is read; each rare word travels once a batch, with the list of
    its texts, to meet its count.

    A null or empty text is its end alone. Repeated rows and null ids are
    scored each, and an empty table gives no rows.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"),
                        (F.col(id_col) if isinstance(id_col, str) else id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model.tree)
    schema = StructType([*(StructField(f.name, f.dataType) for f in texts.schema.fields[:2]), *(StructField(n, LongType()) for n in ("n_tokens", "known")),
                         *(StructField(n, DoubleType()) for n in ("own", "gain")),
                         StructField("word", StringType()), StructField("holders", ArrayType(LongType()))])
    scored = stored(texts.mapInArrow(partial(_score, model=shared), schema), "scores")
    weight = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    rare = (scored.where("word is not null").select("word", "holders").join(model.words, "word", "left")
            .select(F.explode("holders").alias("row_id"), weight.alias("weight"), F.col("n").isNotNull().alias("seen"))
            .groupBy("row_id").agg(F.sum("weight").alias("weight"), F.count_if("seen").alias("seen")))
    base = (F.col("own") + F.coalesce("weight", F.lit(0.0))
            - F.col("n_tokens") * float(np.log10(model.tokens + 0.5 * (model.distinct + 1))))
    return (scored.where("word is null").join(rare, "row_id", "left")
            .select("id", "n_tokens", (F.col("known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
                    base.alias("base_score"), (base + F.col("gain")).alias("score")))
