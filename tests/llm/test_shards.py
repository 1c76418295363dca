"""Shards against all partitions of small inputs and a plain greedy search."""

import random
from collections import defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from carestar.llm import shards
from tests.llm.texts import EMPTY, SCHEMA, documents


def plain_cuts(sizes, count):
    """The smallest capacity at which greedy filling needs at most ``count`` shards, and its cuts."""
    for capacity in range(1, sum(sizes) + 1):
        ends, filled, end = [], 0, 0
        for size in sizes:
            if filled and filled + size > capacity:
                ends.append(end)
                filled = 0
            filled, end = filled + size, end + size
        ends.append(end)
        if len(ends) <= count:
            return ends + [end] * (count - len(ends))


class Groups:
    """Answers like a table of groups, without Spark."""

    def __init__(self, sizes):
        self.ends = [sum(sizes[:i + 1]) for i in range(len(sizes))]

    def look(self, stretches, steps):
        width, found = max(1, sum(h - l for l, h in stretches) // steps), defaultdict(list)
        for end in self.ends:
            for i, (low, high) in enumerate(stretches):
                if low < end < high:
                    found[i, end // width].append(end)
        return [(min(ends), max(ends), len(ends)) for ends in found.values()]


@pytest.mark.parametrize("steps", [2, 7, 1000])
def test_cuts_are_those_of_a_plain_search(monkeypatch, steps):
    monkeypatch.setattr(shards, "_look", Groups.look)
    rng = random.Random(steps)
    for _ in range(150):
        sizes = [rng.choice([1, 1, 2, 3, 9, rng.randint(1, 60)]) for _ in range(rng.randint(1, 40))]
        count = rng.randint(1, 8)
        assert shards.minimax_cuts(Groups(sizes), sum(sizes), count, steps) == plain_cuts(sizes, count), (sizes, count)


def check(rows, found, count):
    assert sorted((r.id is not None, r.id) for r in found) == sorted((r[0] is not None, r[0]) for r in rows)
    filled = defaultdict(list)
    for row in found:
        filled[row.shard].append(row)
    for kept in filled.values():
        kept.sort(key=lambda r: r.slot)
        assert [r.slot for r in kept] == list(range(len(kept)))
        ids = [(r.id is not None, r.id or 0) for r in kept]
        assert ids == sorted(ids)
    assert set(filled) <= set(range(count))
    return {number: sum(r.size for r in kept) for number, kept in filled.items()}


def test_equal_texts_stay_together_and_sizes_are_near_equal(spark):
    rows = [(i, "copy" * 500 if i % 3 == 0 else f"{i} " * (1 + i % 40)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = shards.shard(docs, 5, steps=50).collect()
    assert all(r.size == len(rows[r.id][1]) + 1 and r.crc32 == crc32(rows[r.id][1].encode()) for r in found)
    sizes = check(rows, found, 5)
    home = {r.shard for r in found if r.id % 3 == 0}
    assert len(home) == 1
    others = [size for number, size in sizes.items() if number not in home]
    assert len(others) == 4 and max(others) - min(others) < 1000


def test_odd_rows(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).withColumn("size", F.lit("x")).withColumn("shard", F.lit("x"))
    found = shards.shard(docs, 4).collect()
    check(documents(), found, 4)
    assert {(r.size, r.crc32) for r in found if r.id in (8, 9)} == {(1, 0)}
    assert len({r.shard for r in found if r.id in (8, 9)}) == 1


def test_an_empty_table_and_one_row(spark):
    assert shards.shard(spark.createDataFrame(EMPTY, SCHEMA), 4).collect() == []
    assert [(r.shard, r.slot) for r in shards.shard(spark.createDataFrame([(1, "a", 0, "")], SCHEMA), 4).collect()] == [(0, 0)]
