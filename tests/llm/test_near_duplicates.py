import random

import pytest
from xxhash import xxh64_intdigest

from carestar.llm import simhash
from carestar.llm.components import components
from tests.llm.texts import EMPTY, SCHEMA, documents, prose


def plain_fingerprint(text, size=4):
    words = [w for w in (text or "").translate({c: c + 32 for c in range(65, 91)}).translate(
        dict.fromkeys([9, 10, 11, 12, 13], " ")).split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance=4):
    """Smallest member reachable over links, by comparing all pairs."""
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_and_groups_match_a_comparison_of_all_pairs(spark):
    rows = documents()
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    prints = {(r[0], r[1]): plain_fingerprint(r[1]) for r in rows}
    assert sorted((r["id"] is None, r["id"] or 0, r["print"] % 2**64) for r in found) == \
        sorted((i is None, i or 0, p) for (i, t), p in [((r[0], r[1]), prints[r[0], r[1]]) for r in rows])
    groups = plain_groups(set(prints.values()))
    smallest = {}
    for (doc_id, _), p in prints.items():
        if doc_id is not None:
            smallest[groups[p]] = min(doc_id, smallest.get(groups[p], doc_id))
    assert all(r["group_id"] == smallest.get(groups[r["print"] % 2**64]) for r in found)
    assert sum(r["first"] for r in found) == len(set(groups.values()))


@pytest.mark.parametrize("bucket_limit", [50_000, 3])
def test_crowded_buckets_lose_no_link(spark, bucket_limit):
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(4)]
    prints = {seed ^ sum(1 << b for b in rng.sample(range(64), rng.choice((0, 2, 3, 4, 6)))) for seed in seeds
              for _ in range(12)} | {rng.getrandbits(64) for _ in range(20)}
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    links = simhash.close_links(spark.createDataFrame(signed, "print long"), 4, bucket_limit)
    roots = {r["node"] % 2**64: r["root"] % 2**64 for r in components(links).collect()}
    expected = plain_groups(prints)
    found = {p: roots.get(p, p) for p in prints}
    assert {frozenset(q for q in prints if found[q] == found[p]) for p in prints} == \
        {frozenset(q for q in prints if expected[q] == expected[p]) for p in prints}


def test_block_masks_leave_one_untouched_by_any_four_bits():
    rng = random.Random(1)
    for size in (10, 10**6, 10**10):
        masks = [m % 2**64 for m in simhash.block_masks(4, size)]
        for _ in range(300):
            flips = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(not flips & m for m in masks)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components(edges).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {101: 100}


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, prose(1, 200)), (1, prose(1, 200) + " end"), (2, prose(9, 200))],
                                 "doc_id long, text string")
    assert sorted(r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()) == [1, 2]


def test_empty_table(spark):
    empty = spark.createDataFrame(EMPTY, SCHEMA)
    assert simhash.near_duplicates(empty).collect() == []
    assert simhash.drop_near_duplicates(empty).columns == empty.columns
