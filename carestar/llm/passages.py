"""Passages that repeat across documents, by collinear chaining of shared word seeds."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType
from xxhash import xxh64_intdigest

from carestar.llm.rows import small_batches, stored, tokenise, whole_groups

SEED_WORDS = 5
# Of so many seeds in a row, the one with the smallest hash is used; documents
# that share SEED_WORDS + WINDOW - 1 words in a row so share a used seed.
WINDOW = 8
# What a word of distance between two matches costs a chain, in matched words.
GAP_COST = 0.1
# Words on either side of a chain that are searched for the passage's edges.
MARGIN = 64
# A mismatch at an edge has to be outweighed by so many matches beyond it. The
# first reaches through many edits; the second keeps to what is surely alike, for
# where the first leads to a stretch that differs too much.
MISMATCHES = 2, 4
# Seeds that occur this often at most are matched with every document that has them.
FEW = 8


def minimisers(codes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest code in each run of ``window``, the first of equals."""
    if len(codes) <= window:
        return np.array([codes.argmin()]) if len(codes) else np.empty(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(codes, window)
    return np.unique(runs.argmin(1) + np.arange(len(runs)))


def _sketch(batches: Iterator[pa.RecordBatch], seed_words: int, window: int) -> Iterator[pa.RecordBatch]:
    """Each text's used seeds with their positions, and all its words as 16-bit codes."""
    factors = np.array([pow(0x9E3779B97F4A7C15, j + 1, 1 << 64) for j in range(seed_words)], np.uint64)
    for batch in small_batches(batches):
        words, _, sizes = tokenise(batch["text"])
        coded = words.dictionary_encode()
        hashes = np.fromiter(map(xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        hashes = hashes[coded.indices.to_numpy()] if len(words) else hashes
        ends = np.cumsum(sizes)
        seeds, places = [], []
        for start, end in zip((ends - sizes).tolist(), ends.tolist()):
            count = end - start - seed_words + 1
            codes = np.zeros(max(0, count), np.uint64)
            for j, factor in enumerate(factors):
                codes += hashes[start + j:start + j + len(codes)] * factor
            codes = (codes ^ codes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            chosen = minimisers(codes, window)
            seeds.append(codes[chosen].view(np.int64))
            places.append(chosen.astype(np.int32))
        offsets = pa.array(np.cumsum([0, *map(len, places)]), pa.int32())
        short = (hashes >> np.uint64(48)).astype("<u2").tobytes()
        cuts = [0, *(2 * ends).tolist()]
        yield pa.RecordBatch.from_arrays(
            [batch["row_id"], batch["id"], pa.array([short[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
             *(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (seeds, places))],
            ["row_id", "id", "words", "seeds", "places"])


def _long_keys(batches: Iterator[pa.RecordBatch], seed_words: int, window: int,
               min_words: int) -> Iterator[pa.RecordBatch]:
    """Keys of ``min_words`` words, and of half as many from each shared seed on.

    Made where all used seeds are shared: a passage that two documents share
    exactly has such seeds, save for up to ``window`` - 1 places at its edges.

    Two kinds of runs need no key. Those in ``copied`` stretches are equal to an
    earlier document, which has the same keys, so their first holder stays the
    same. Those whose seeds all occur here first (``foreign`` lists the others)
    have been met through these seeds by every later document.
    """
    for batch in small_batches(batches, 1_000_000):
        keys, rows, places, lengths = [], [], [], []
        for row, words, shared, foreign, copied in zip(
                batch["row_id"].to_pylist(), batch["words"].to_pylist(), batch["shared"], batch["foreign"], batch["copied"]):
            codes, shared = np.frombuffer(words, "<u2").astype(np.uint64) + np.uint64(1), np.sort(shared.values.to_numpy())
            foreign, copied = np.sort(foreign.values.to_numpy()), sorted((x["start"], x["end"]) for x in copied.as_py() or ())
            froms = np.array([x[0] for x in copied], np.int64)
            reached = np.maximum.accumulate(np.array([-1, *(x[1] for x in copied)], np.int64))
            breaks = np.flatnonzero(np.diff(shared) > window) + 1
            for part in np.split(shared, breaks):
                start = max(0, int(part[0]) - window + 1)
                end = min(len(codes), int(part[-1]) + seed_words + window - 1)
                for size, at in ((min_words, np.arange(start, end - min_words + 1)), (min_words // 2, part)):
                    at = at[at + size <= end]
                    at = at[reached[np.searchsorted(froms, at, "right")] < at + size]
                    # Runs this long have a used seed that does not depend on the words around them.
                    if size >= seed_words + window - 1:
                        at = at[np.searchsorted(foreign, at) < np.searchsorted(foreign, at + size - seed_words, "right")]
                    if size <= seed_words or not len(at):
                        continue
                    first = int(at[0])
                    found = _hashes(codes[first:int(at[-1]) + size], size)
                    keys.append(found[at - first].view(np.int64))
                    places.append(at.astype(np.int32))
                    rows.append(np.full(len(at), row))
                    lengths.append(np.full(len(at), size, np.int32))
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (keys, rows, places, lengths)],
                                             ["seed", "row_id", "place", "size"])


def _hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` codes, put together from runs of doubling length."""
    found, rest, done = np.zeros(len(codes) - size + 1, np.uint64), size, 0
    power, length = _mixed(codes), 1
    while rest:
        if rest & 1:
            found = _mixed(found * np.uint64(0x9E3779B97F4A7C15) + power[done:done + len(found)])
            done += length
        rest >>= 1
        if rest:
            power = _mixed(power[:-length] * np.uint64(0x9E3779B97F4A7C15) + power[length:])
            length *= 2
    return found


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ codes >> np.uint64(32)


def chains(at: list[int], other: list[int], weights: int | list[int], gap_cost: float = GAP_COST,
           lengths: list[int] | None = None) -> list[list[int]]:
    """Best collinear chains of matches, each a list of match numbers.

    Matches are sorted by ``at``; each reaches as far as its length, if given.
    A match extends the best chain that ends before it in both documents; a
    Fenwick tree over the ends in the other document finds it. The gap cost is
    linear, so it can be stored with a chain's end and settled at its next
    match. A match belongs to one chain.
    """
    lengths = lengths or [0] * len(at)
    weights = weights if isinstance(weights, list) else [weights] * len(at)
    ranks = sorted({there + length for there, length in zip(other, lengths)})
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ranks) + 1)
    scores, before = [], []
    waiting: list[tuple[int, int]] = []
    for i, (here, there) in enumerate(zip(at, other)):
        # Matches that reach this far must not be extended by it.
        while waiting and waiting[0][0] < here:
            end, j = heappop(waiting)
            other_end = other[j] + lengths[j]
            node = bisect_left(ranks, other_end) + 1
            entry = (scores[j] + gap_cost * (end + other_end), j)
            while node < len(tree):
                tree[node] = max(tree[node], entry)
                node += node & -node
        node = bisect_left(ranks, there)
        best = (float("-inf"), -1)
        while node:
            best = max(best, tree[node])
            node -= node & -node
        reached = best[0] - gap_cost * (here + there)
        scores.append(weights[i] + max(0.0, reached))
        before.append(best[1] if reached > 0 else -1)
        heappush(waiting, (here + lengths[i], i))
    found, used = [], [False] * len(at)
    for end in sorted(range(len(at)), key=scores.__getitem__, reverse=True):
        chain = []
        while end >= 0 and not used[end]:
            used[end] = True
            chain.append(end)
            end = before[end]
        if chain:
            found.append(chain[::-1])
    return found


def _runs(columns: list[np.ndarray], seed_words: int, window: int) -> list[np.ndarray]:
    """Matches at one distance and at most ``window`` words apart, joined: row, other, start in each, length."""
    row, other, place, other_place, size = columns
    order = np.lexsort((place, place - other_place, other, row))
    row, other, place, other_place, size = (x[order].astype(np.int64) for x in columns)
    shift, end = place - other_place, place + size - seed_words
    change = np.r_[True, (np.diff(row) != 0) | (np.diff(other) != 0) | (np.diff(shift) != 0)]
    # Ends of one distance are kept above those of the distances before it.
    base = np.cumsum(change) * (int(end.max()) + window + 1)
    reached = np.maximum.accumulate(end + base)
    change[1:] |= (place + base)[1:] > reached[:-1] + window
    first = np.flatnonzero(change)
    found = [row[first], other[first], place[first], other_place[first], np.maximum.reduceat(end, first) - place[first]]
    order = np.lexsort((found[3], found[2], found[1], found[0]))
    return [x[order] for x in found]


def _chain(batches: Iterator[pa.RecordBatch], seed_words: int, window: int) -> Iterator[pa.RecordBatch]:
    """Chains of each document's matches with every other document."""
    for batch in whole_groups(batches, "row_id"):
        if not batch.num_rows:
            continue
        row, other, *runs = _runs([batch[c].to_numpy() for c in ("row_id", "other", "place", "other_place", "size")],
                                  seed_words, window)
        cuts = [0, *(np.flatnonzero((np.diff(row) != 0) | (np.diff(other) != 0)) + 1).tolist(), len(row)]
        found: list[tuple] = []
        for a, b in zip(cuts, cuts[1:]):
            at, there, lengths = (x[a:b].tolist() for x in runs)
            linked = [[0]] if b - a == 1 else chains(at, there, [seed_words + x for x in lengths], lengths=lengths)
            found.extend((row[a], other[a], [at[i] for i in chain], [there[i] for i in chain], [lengths[i] for i in chain])
                         for chain in linked)
        ints = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*found), (pa.int64(), pa.int64(), ints, ints, ints))],
            ["row_id", "other", "places", "other_places", "lengths"])


def _edge(a: np.ndarray, b: np.ndarray, mismatch: int) -> tuple[int, int]:
    """How far two texts agree from their start, mismatches outweighed, and the matches there."""
    size = min(len(a), len(b))
    same = a[:size] == b[:size]
    gain = np.cumsum(np.where(same, 1, -mismatch))
    if not size or gain.max() <= 0:
        return 0, 0
    reach = int(gain.argmax()) + 1
    return reach, int(same[:reach].sum())


def _between(a: np.ndarray, b: np.ndarray) -> int:
    """Matches of two stretches aligned with one gap, where the longer has surplus words."""
    size = min(len(a), len(b))
    if not size:
        return 0
    if len(a) == len(b):
        return int(np.count_nonzero(a == b))
    left = np.r_[0, np.cumsum(a[:size] == b[:size])]
    right = np.r_[0, np.cumsum(a[::-1][:size] == b[::-1][:size])]
    return int((left + right[::-1]).max())


def _stretches(a: np.ndarray, b: np.ndarray, places: list[int], other_places: list[int]) -> list[int]:
    """Equal words from each match of a chain to the next one."""
    return [_between(a[i:next_i], b[j:next_j])
            for i, j, next_i, next_j in zip(places, other_places, places[1:], other_places[1:])]


def align(a: np.ndarray, b: np.ndarray, places: list[int], other_places: list[int],
          equal: int | None = None, mismatch: int = MISMATCHES[-1],
          edges: dict | None = None) -> tuple[int, int, int, int, int]:
    """Align two texts along a chain: start and end in each, and the number of equal words.

    ``equal`` is the number of equal words from the first match to the last, if
    known; ``edges`` keeps what was found beyond a match for the next call.
    """
    i, j, k, m = places[0], other_places[0], places[-1], other_places[-1]
    if equal is None:
        equal = sum(_stretches(a, b, places, other_places))
    edges = {} if edges is None else edges
    left, right = (i, j, mismatch, "before"), (k, m, mismatch, "after")
    if left not in edges:
        edges[left] = _edge(a[max(0, i - MARGIN):i][::-1], b[max(0, j - MARGIN):j][::-1], mismatch)
    if right not in edges:
        edges[right] = _edge(a[k:k + MARGIN], b[m:m + MARGIN], mismatch)
    (before, matches), (after, more) = edges[left], edges[right]
    return i - before, k + after, j - before, m + after, matches + equal + more


def alike(a: np.ndarray, b: np.ndarray, places: list[int], other_places: list[int], similarity: float,
          min_words: int) -> list[tuple[int, int]]:
    """Where the first text is like the second along a chain, as starts and ends.

    The chain is cut where the words between two matches differ too much, and
    each part stands for itself. Neighbouring parts also count together where
    they make a passage of ``min_words`` only with the words between them. A
    like passage of twice that length always has a shorter one in it, so no
    longer ones are tried.
    """
    equal = np.array(_stretches(a, b, places, other_places), np.int64)
    sizes = np.maximum(np.diff(places), np.diff(other_places))
    cuts = np.flatnonzero(equal < similarity * sizes) + 1
    total = np.r_[0, np.cumsum(equal)].tolist()
    firsts, lasts = [0, *cuts.tolist()], [*(cuts - 1).tolist(), len(places) - 1]
    found, edges = [], {}
    for part, first in enumerate(firsts):
        for last in (lasts[n] for n in range(part, len(lasts))):
            alone = last == lasts[part]
            if places[last] - places[first] >= 2 * min_words and not alone:
                break
            for mismatch in MISMATCHES:
                start, end, other_start, other_end, matches = align(
                    a, b, [places[first], places[last]], [other_places[first], other_places[last]],
                    total[last] - total[first], mismatch, edges)
                if matches >= similarity * max(end - start, other_end - other_start):
                    if alone or end - start >= min_words:
                        found.append((start, end))
                    break
    return found


def _points(a: np.ndarray, b: np.ndarray, places: list[int], other_places: list[int], lengths: list[int],
            window: int) -> tuple[list[int], list[int]]:
    """Pairs of places along a chain: its matches' ends, and every ``window`` words where a match has other words in it."""
    at, there = [], []
    for i, j, length in zip(places, other_places, lengths):
        steps = [0]
        if length:
            starts = np.arange(0, length, window)
            differ = np.r_[True, np.add.reduceat(a[i:i + length] != b[j:j + length], starts) > 0, True]
            steps = np.r_[starts, length][differ[1:] | differ[:-1]].tolist()
        at += [i + x for x in steps]
        there += [j + x for x in steps]
    return at, there


def _copied(a: np.ndarray, b: np.ndarray, places: list[int], other_places: list[int], lengths: list[int],
            min_words: int) -> Iterator[tuple[int, int]]:
    """Stretches of at least ``min_words`` words around matches that are equal word for word."""
    for i, j, length in zip(places, other_places, lengths):
        left, right = min(i, j, MARGIN), min(len(a) - i, len(b) - j, length + MARGIN)
        breaks = np.r_[-1, np.flatnonzero(a[i - left:i + right] != b[j - left:j + right]), left + right]
        for k in np.flatnonzero(np.diff(breaks) > min_words).tolist():
            yield i - left + int(breaks[k]) + 1, i - left + int(breaks[k + 1])


def _side(x: np.ndarray, y: np.ndarray, at: np.ndarray, other: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """Which of the next ``MARGIN`` words from each pair of places on are equal; none beyond ``room``."""
    steps = np.arange(MARGIN)
    return (steps < room[:, None]) & (x.take(at[:, None] + step * steps, mode="clip")
                                      == y.take(other[:, None] + step * steps, mode="clip"))


def _reaches(same: np.ndarray, mismatch: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``_edge`` finds, for each row of ``same``."""
    gain = np.cumsum(np.where(same, 1, -mismatch), axis=1, dtype=np.int32)
    best = gain.max(1)
    reach = np.where(best > 0, gain.argmax(1) + 1, 0)
    return reach, np.where(best > 0, (best + mismatch * reach) // (1 + mismatch), 0)


def _align_runs(a: list[bytes], b: list[bytes], at: np.ndarray, other: np.ndarray, length: np.ndarray,
                similarity: float) -> tuple[np.ndarray, ...]:
    """Align many pairs of texts at once, each along a single match.

    Returns whether each match is equal word for word (the rest holds for these
    only), the like stretch around it, which is empty if there is none, and the
    stretch that is equal word for word.
    """
    x, y = (np.frombuffer(b"".join(texts), "<u2") for texts in (a, b))
    size, other_size = (np.fromiter(map(len, texts), np.int64, len(texts)) // 2 for texts in (a, b))
    from_, other_from = np.cumsum(size) - size + at, np.cumsum(other_size) - other_size + other
    match = np.repeat(np.arange(len(at)), length)
    step = np.arange(len(match)) - np.repeat(np.cumsum(length) - length, length)
    differ = x[from_[match] + step] != y[other_from[match] + step]
    equal = np.bincount(match[differ], minlength=len(at)) == 0
    before = _side(x, y, from_ - 1, other_from - 1, np.minimum(at, other), -1)
    after = _side(x, y, from_ + length, other_from + length, np.minimum(size - at, other_size - other) - length, 1)
    start, end = at.copy(), at.copy()
    for mismatch in MISMATCHES:
        (left, matches), (right, more) = _reaches(before, mismatch), _reaches(after, mismatch)
        like = (start == end) & (matches + length + more >= similarity * (left + length + right))
        start, end = np.where(like, at - left, start), np.where(like, at + length + right, end)
    left, right = (np.where(same.all(1), MARGIN, same.argmin(1)) for same in (before, after))
    return equal, start, end, at - left, at + length + right


def _align(batches: Iterator[pa.RecordBatch], similarity: float, seed_words: int, window: int,
           min_words: int) -> Iterator[pa.RecordBatch]:
    """Like stretches of two documents, and those among them that are ``copied`` word for word."""
    names = ["row_id", "other", "start", "end", "copied"]
    for batch in small_batches(batches):
        single = pc.equal(pc.list_value_length(batch["places"]), 1)
        runs = batch.filter(single)
        several = [batch.filter(pc.invert(single))]
        if runs.num_rows:
            from_, other_from = (runs[c].to_numpy().astype(np.int64) for c in ("from", "other_from"))
            at, other, length = (pc.list_element(runs[c], 0).to_numpy().astype(np.int64)
                                 for c in ("places", "other_places", "lengths"))
            equal, *edges = _align_runs(runs["a"].to_pylist(), runs["b"].to_pylist(), at - from_, other - other_from,
                                        length, similarity)
            several.append(runs.filter(pa.array(~equal)))
            for start, end, least, copied in ((*edges[:2], seed_words, False), (*edges[2:], min_words // 2, True)):
                kept = equal & (end - start >= least)
                yield pa.RecordBatch.from_arrays(
                    [*(runs[c].filter(pa.array(kept)) for c in names[:2]), pa.array((from_ + start)[kept]),
                     pa.array((from_ + end)[kept]), pa.array(np.full(int(kept.sum()), copied))], names)
        found = []
        for row, other, places, other_places, lengths, from_, other_from, a, b in (
                row for part in several for row in zip(*(c.to_pylist() for c in part.columns))):
            a, b = np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2")
            places, other_places = [p - from_ for p in places], [p - other_from for p in other_places]
            found.extend((row, other, from_ + start, from_ + end, False) for start, end in alike(
                a, b, *_points(a, b, places, other_places, lengths, window), similarity, min_words) if end - start >= seed_words)
            found.extend((row, other, from_ + start, from_ + end, True)
                         for start, end in _copied(a, b, places, other_places, lengths, min_words // 2))
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*found), [pa.int64()] * 4 + [pa.bool_()])], names)


def _pieces(matches: DataFrame, sketches: DataFrame, similarity: float, seed_words: int, window: int,
            min_words: int) -> DataFrame:
    """Chain the matches of each pair of documents and align the chains."""
    chained = stored(matches.select("row_id", "other", "place", "other_place", "size")
                     .repartition("row_id").sortWithinPartitions("row_id")
                     .mapInArrow(partial(_chain, seed_words=seed_words, window=window),
                                 "row_id long, other long, places array<int>, other_places array<int>, lengths array<int>"), "chains")

    def stretch(places: str) -> list:
        start = F.greatest(F.get(places, F.lit(0)) - MARGIN, F.lit(0))
        end = F.element_at(places, -1) + F.element_at("lengths", -1) + seed_words + MARGIN
        return [start, F.substring("words", 2 * start + 1, 2 * (end - start))]

    words = sketches.select(F.col("row_id").alias("of"), "words")
    from_, part = stretch("places")
    own = chained.join(words, F.col("row_id") == F.col("of")).select(chained["*"], from_.alias("from"), part.alias("a"))
    from_, part = stretch("other_places")
    both = own.join(words, F.col("other") == F.col("of")).select(
        "row_id", "other", "places", "other_places", "lengths", "from", from_.alias("other_from"), "a", part.alias("b"))
    return stored(both.mapInArrow(
        partial(_align, similarity=similarity, seed_words=seed_words, window=window, min_words=min_words),
        "row_id long, other long, start long, end long, copied boolean"), "pieces")


def _first_places(keys: DataFrame) -> DataFrame:
    """The first document of each key that several have, and its place there."""
    # Stored, so that both sides of the next join are plain tables: Spark then splits a very common key.
    return stored(keys.groupBy("seed").agg(F.min("row_id").alias("other"), F.max("row_id").alias("last"),
                                           F.min_by("place", "row_id").alias("other_place"), F.count("*").alias("holders"))
                  .where("other < last").drop("last"), "first-places")


def _pairs(held: DataFrame) -> DataFrame:
    """Places of each key in a document and in every earlier one but the first, for keys with at most ``FEW`` places."""
    at = (held.where(F.col("holders").between(3, FEW)).groupBy("seed")
          .agg(F.min("other").alias("first"), F.collect_list(F.struct("row_id", "place")).alias("all"))
          .select("first", "all", F.explode("all").alias("at")))
    earlier = F.filter("all", lambda x: (x["row_id"] < F.col("at.row_id")) & (x["row_id"] > F.col("first")))
    return at.select("at", F.explode(earlier).alias("to")).select(
        "at.row_id", "at.place", F.col("to.row_id").alias("other"), F.col("to.place").alias("other_place"))


def _line_runs(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    """Keys of the common lines that follow each other in a document, at most ``reach`` words apart.

    A line is named by the first document that has it, which edits in the line
    leave as it is. Lines that are near each other there too count as one, as they
    are matched with that document already. Each run of neighbouring lines has a key, and so has each
    pair of lines, as there may be others between them in one document only.
    """
    factor = np.uint64(0x9E3779B97F4A7C15)
    for batch in whole_groups(batches, "row_id"):
        row, place, other, other_place = (batch[c].to_numpy().astype(np.int64) for c in ("row_id", "place", "other", "other_place"))
        change = (np.diff(row) != 0) | (np.diff(other) != 0) | (np.abs(np.diff(place - other_place)) > reach)
        first, last = np.flatnonzero(np.r_[True, change][:len(row)]), np.flatnonzero(np.r_[change, True][:len(row)])
        row, start, end, line = row[first], place[first], place[last], _mixed(other[first].astype(np.uint64) + np.uint64(1))
        run = line
        for step in range(1, len(line)):
            near = (row[step:] == row[:-step]) & (start[step:] - end[:-step] <= reach)
            if not near.any():
                break
            run = _mixed(run[:len(near)] * factor + line[step:])
            pair = _mixed(line[:-step] * factor + line[step:])
            for keys in (run, pair)[:step]:
                yield pa.RecordBatch.from_arrays([pa.array(keys[near].view(np.int64)), pa.array(row[:-step][near])], ["seed", "row_id"])


def _further_places(shared: DataFrame, sketches: DataFrame, min_words: int) -> DataFrame:
    """Matches of shared seeds with other documents than the first that has them.

    Seeds with few places are matched with all documents. Common ones are
    matched where two documents have the same common lines near each other: with all
    such documents if they are few, else with the first that has the same run of
    lines. Copies of a whole text are left out, as the first one stands for them.
    """
    originals = sketches.groupBy(F.xxhash64("words"), F.length("words")).agg(F.min("row_id").alias("row_id")).select("row_id")
    held = stored(shared.where("holders > 2").join(originals, "row_id", "left_semi"), "held-seeds")
    common = held.where(F.col("holders") > FEW)
    lines = stored(common.select("row_id", "place", "other", "other_place").repartition("row_id")
                   .sortWithinPartitions("row_id", "place")
                   .mapInArrow(partial(_line_runs, reach=2 * min_words), "seed long, row_id long")
                   .distinct().withColumn("place", F.lit(0)), "line-runs")
    met = lines.join(_first_places(lines), "seed")
    pairs = stored(met.where("row_id <> other").select("row_id", "other")
                   .union(_pairs(met).select("row_id", "other")).distinct(), "line-pairs")
    there = common.groupBy(F.col("row_id").alias("to"), "seed").agg(F.min("place").alias("other_place"))
    both = (common.select("row_id", "seed", "place", F.col("other").alias("first")).join(pairs, "row_id").where("other <> first")
            .join(there.withColumnRenamed("to", "other"), ["other", "seed"]))
    columns = ["row_id", "place", "other", "other_place"]
    return _pairs(held).select(columns).union(both.select(columns))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                      similarity: float = 0.8, seed_words: int = SEED_WORDS, window: int = WINDOW) -> DataFrame:
    """Find passages of at least ``min_words`` words that occur in an earlier document too.

    Returns one row per passage: ``id``, ``start`` and ``end`` (word numbers, end
    exclusive) and ``sources``, the ids of the documents that hold it or parts
    of it. Words are split at ASCII white space, regardless of the case of A-Z.

    Seeds that only one document has are dropped. Those with few places are matched
    with all documents that have them. Common ones are matched with their first
    document, so a line in n documents gives n - 1 matches a seed and not their
    pairs, and with documents that have further common lines beside it too. Where all
    seeds are shared, runs of ``min_words`` words and of half as many are matched
    with their first document, so that an exact passage is found even if each of
    its seeds has an earlier holder. An edited passage can still be missed where two
    documents share only one common line of it, or lines that many others have too.
    A passage has ``min_words`` words in common with a single document. Matches are chained for each pair, each chain
    is aligned word by word and cut where the texts differ, and each part must be
    equal in the share ``similarity``.

    Null and short texts have no passages. Repeated rows and copies are repeats
    of their first row; null ids stay null, and are left out of ``sources``. An
    empty table gives no rows.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("id"),
                        F.col(text_col).alias("text"))
    schema = StructType([*(StructField(f.name, f.dataType) for f in texts.schema.fields[:2]),
                         StructField("words", BinaryType()), StructField("seeds", ArrayType(LongType())),
                         StructField("places", ArrayType(IntegerType()))])
    sketches = stored(texts.mapInArrow(partial(_sketch, seed_words=seed_words, window=window), schema), "sketches")
    seeds = (sketches.select("row_id", F.explode(F.arrays_zip("seeds", "places")).alias("at"))
             .select("row_id", F.col("at.seeds").alias("seed"), F.col("at.places").alias("place")))
    seeds = seeds.withColumn("size", F.lit(seed_words))
    shared = stored(seeds.join(_first_places(seeds), "seed"), "shared-seeds")
    find = partial(_pieces, sketches=sketches, similarity=similarity, seed_words=seed_words, window=window, min_words=min_words)
    columns = ["row_id", "place", "size", "other", "other_place"]
    further = _further_places(shared, sketches, min_words).withColumn("size", F.lit(seed_words))
    by_seeds = find(shared.where("row_id <> other").select(columns).unionByName(further))
    copied = by_seeds.where("copied").groupBy("row_id").agg(F.collect_set(F.struct("start", "end")).alias("copied"))
    foreign = (F.col("row_id") != F.col("other")) | (F.col("place") != F.col("other_place"))
    places = shared.groupBy("row_id").agg(F.collect_list("place").alias("shared"),
                                          F.collect_list(F.when(foreign, F.col("place"))).alias("foreign"))
    long = stored(sketches.select("row_id", "words").join(places.where(F.size("foreign") > 0), "row_id")
                  .join(copied, "row_id", "left").mapInArrow(
        partial(_long_keys, seed_words=seed_words, window=window, min_words=min_words),
        "seed long, row_id long, place int, size int"), "long-keys")
    met = stored(long.join(_first_places(long), "seed").where("row_id <> other").select(columns), "long-matches")
    # What these pairs share besides belongs to the same chains.
    besides = shared.select(columns).join(met.select("row_id", "other").distinct(), ["row_id", "other"], "left_semi")
    pieces = by_seeds.unionByName(find(met.unionByName(besides))).where("not copied").drop("copied")
    order = Window.partitionBy("row_id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # Only what a single document confirms is a passage; shorter pieces just name further sources.
    passages = (pieces.where(F.col("end") - F.col("start") >= min_words)
                .withColumn("new", (F.coalesce(reached, F.lit(-1)) < F.col("start")).cast("int"))
                .withColumn("passage", F.sum("new").over(order))
                .groupBy("row_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    ids = sketches.select(F.col("row_id").alias("of"), "id")
    parts = pieces.select(F.col("row_id").alias("in"), "other", F.col("start").alias("from"), F.col("end").alias("to"))
    return (passages.join(parts, (F.col("row_id") == F.col("in")) & (F.col("from") < F.col("end")) & (F.col("start") < F.col("to")))
            .join(ids.select("of", F.col("id").alias("source")), F.col("other") == F.col("of")).drop("of")
            .groupBy("row_id", "start", "end").agg(F.array_sort(F.collect_set("source")).alias("sources"))
            .join(ids, F.col("row_id") == F.col("of")).select("id", "start", "end", "sources"))
