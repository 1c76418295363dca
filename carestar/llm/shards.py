"""Shards of near-equal size: a minimax partition of ordered groups into contiguous runs."""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.ranking import ranked
from carestar.llm.rows import stored

# Steps into which the uncertain part of the running size is divided each time:
# about half the group ends that the driver may hold, whatever their number.
STEPS = 1 << 14


class Ends:
    """What is known of the ends of groups on the line of running sizes.

    ``at`` rises from 0 to the total; ``hidden[i]`` says that further ends may lie
    between ``at[i - 1]`` and ``at[i]``.
    """

    def __init__(self, total: int):
        self.at = np.array([0, total])
        self.hidden = np.array([False, True])

    def reach(self, start: int, capacity: int, hopeful: bool) -> int:
        """Where a shard from ``start`` on ends, which takes groups up to the capacity.

        A group above the capacity gets a shard of its own. Where ends are
        hidden this is a bound, from above if ``hopeful``, else from below.
        """
        limit = start + capacity
        if limit >= self.at[-1]:
            return int(self.at[-1])
        first, last = np.searchsorted(self.at, [start, limit], "right")
        filled = int(self.at[last - 1])
        if hopeful:
            alone = self.at[first] - self.at[first - 1] > capacity
            return max(limit if self.hidden[last] else filled, int(self.at[first]) if alone else 0)
        if filled > start:
            return filled
        return start if self.hidden[first] else int(self.at[first])

    def cuts(self, capacity: int, shards: int, hopeful: bool) -> list[int]:
        """Ends of the shards, filled one after the other."""
        ends = [0]
        for _ in range(shards):
            ends.append(self.reach(ends[-1], capacity, hopeful))
        return ends[1:]

    def capacity(self, shards: int, hopeful: bool) -> int:
        """The smallest capacity at which the shards take everything."""
        low, high = 1, int(self.at[-1])
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, shards, hopeful)[-1] == self.at[-1]:
                high = middle
            else:
                low = middle + 1
        return low

    def unsure(self, earliest: list[int], latest: list[int]) -> list[tuple[int, int]]:
        """Stretches with hidden ends in which a cut may lie, joined where they meet."""
        stretches = []
        for low, high in zip(earliest, latest):
            first, last = np.searchsorted(self.at, [low, high], "right")
            for gap in range(first, min(last + 1, len(self.at))):
                if self.hidden[gap]:
                    stretches.append((int(self.at[gap - 1]), int(self.at[gap])))
        joined = []
        for low, high in sorted(set(stretches)):
            if joined and joined[-1][1] == low:
                joined[-1] = (joined[-1][0], high)
            else:
                joined.append((low, high))
        return joined

    def learn(self, stretches: list[tuple[int, int]], found: list[tuple[int, int, int]]) -> None:
        """Take up the first and last end and the number of ends of each step of some stretches."""
        kept = np.ones(len(self.at), bool)
        for low, high in stretches:
            kept &= (self.at <= low) | (self.at >= high)
            self.hidden[self.at == high] = False
        more = [(first, False) for first, _, _ in found] + [(last, n > 2) for first, last, n in found if last > first]
        at = np.concatenate([self.at[kept], np.array([end for end, _ in more], np.int64)])
        hidden = np.concatenate([self.hidden[kept], np.array([flag for _, flag in more], bool)])
        order = np.argsort(at)
        self.at, self.hidden = at[order], hidden[order]


def _look(groups: DataFrame, stretches: list[tuple[int, int]], steps: int) -> list[tuple[int, int, int]]:
    """Summarise the ends of groups inside some stretches by steps of equal width."""
    width = max(1, sum(high - low for low, high in stretches) // steps)
    end = F.col("before") + F.col("size")
    inside = [(end > low) & (end < high) for low, high in stretches]
    stretch = F.coalesce(*(F.when(test, F.lit(i)) for i, test in enumerate(inside)))
    found = (groups.where(reduce(or_, inside)).groupBy(stretch, F.floor(end / width))
             .agg(F.min(end), F.max(end), F.count("*")).collect())
    return [tuple(row)[2:] for row in found]


def minimax_cuts(groups: DataFrame, total: int, shards: int, steps: int = STEPS) -> list[int]:
    """Running sizes at which to cut ordered groups, so that the largest shard is smallest.

    ``groups`` has ``before``, the size of all earlier groups, and ``size``, at
    least 1. The smallest feasible capacity is found by binary search, each capacity being
    checked greedily. The search runs on a summary of the group ends and bounds the
    answer from both sides; only where the bounds leave room for a cut are the
    ends looked up more finely, until both sides agree. The result is exact.
    """
    ends = Ends(total)
    while True:
        low, high = ends.capacity(shards, True), ends.capacity(shards, False)
        earliest, latest = ends.cuts(low, shards, False), ends.cuts(high, shards, True)
        if low == high and earliest == latest:
            return earliest
        stretches = ends.unsure([0, *earliest], [0, *latest])
        ends.learn(stretches, _look(groups, stretches, steps))


def shard(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", steps: int = STEPS) -> DataFrame:
    """Deal documents into ``shards`` runs of near-equal size; equal texts stay together.

    Returns per row ``id``; ``size``, the bytes of the text plus one; ``crc32`` of the
    text; ``shard`` from 0 on; and ``slot``, its place there, from 0 without gaps, by id.
    Texts follow their smallest id, so a shard holds neighbours. Sets of
    equal texts that exceed an equal share come first, each in a shard of its own.

    A null text counts as empty. Null ids come first. Rows that repeat with the same id
    each get a slot. An empty table gives an empty result; with few
    different texts, shards may stay empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                              (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("crc32")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("digest").agg(F.min("id").alias("first"), F.sum("size").alias("size"))
    groups = groups.withColumn("usual", F.col("size") * shards <= total).withColumn("all", F.lit("all"))
    groups = stored(ranked(groups, "all", ["usual", "first", "digest"], weight="size"), "groups")
    cuts = minimax_cuts(groups, total, shards, steps)[:-1] if total else []
    number = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda cut: cut <= F.col("before")))
    placed = rows.join(groups.select("digest", number.alias("shard")), "digest")
    return ranked(placed, "shard", ["id", "digest"]).select("id", "size", "crc32", "shard", F.col("position").alias("slot"))
