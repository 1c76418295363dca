import random

import numpy as np
import pytest

from carestar.llm import passages
from tests.llm.texts import EMPTY, SCHEMA, documents, prose


def plain_chain_score(at, other, weight, cost):
    best = []
    for i in range(len(at)):
        best.append(weight + max([0.0, *(best[j] - cost * (at[i] - at[j] + other[i] - other[j])
                                         for j in range(i) if at[j] < at[i] and other[j] < other[i])]))
    return max(best)


def test_chains_score_as_by_comparing_all_pairs():
    rng = random.Random(5)
    for _ in range(200):
        matches = sorted((rng.randrange(60), rng.randrange(60)) for _ in range(rng.randint(1, 25)))
        at, other = map(list, zip(*matches))
        found = passages.chains(at, other, 5, 0.1)
        assert sorted(i for chain in found for i in chain) == list(range(len(at)))
        scores = []
        for chain in found:
            assert all(at[i] < at[j] and other[i] < other[j] for i, j in zip(chain, chain[1:]))
            scores.append(5 * len(chain) - 0.1 * (at[chain[-1]] - at[chain[0]] + other[chain[-1]] - other[chain[0]]))
        assert max(scores) == pytest.approx(plain_chain_score(at, other, 5, 0.1))


def test_alignment_counts_equal_words_over_a_gap():
    a = np.arange(40)
    b = np.r_[100, a[3:20], 200, 201, a[20:35], 300]
    assert passages.align(a, b, [5, 25], [3, 25]) == (3, 35, 1, 35, 32)


def test_many_single_matches_align_as_one_by_one():
    rng, cases = np.random.default_rng(3), []
    for _ in range(300):
        a = rng.integers(0, 500, rng.integers(5, 200)).astype("<u2")
        b = np.where(rng.random(len(a)) < rng.choice([0, 0.1, 0.3]), 999, a).astype("<u2")[rng.integers(0, 3):]
        cut, length = len(a) - len(b), int(rng.integers(0, 20))
        at = int(rng.integers(cut, len(a)))
        length = min(length, len(a) - at)
        cases.append((a, b, at, at - cut, length))
    a, b, at, other, length = zip(*cases)
    equal, start, end, first, last = passages._align_runs(
        [x.tobytes() for x in a], [x.tobytes() for x in b], np.array(at), np.array(other), np.array(length), 0.8)
    assert 50 < equal.sum() < 300
    for n, (x, y, i, j, size) in enumerate(cases):
        assert equal[n] == np.array_equal(x[i:i + size], y[j:j + size])
        if equal[n]:
            expected = passages.alike(x, y, [i, i + size], [j, j + size], 0.8, 50)
            assert [(start[n], end[n])] == (expected or [(i, i)])
            assert np.array_equal(x[first[n]:last[n]], y[first[n] - i + j:last[n] - i + j])


def test_planted_passages_are_found_and_clean_texts_are_not(spark):
    shared, edited = prose(100, 60).split(), prose(101, 80).split()
    changed = edited.copy()
    changed[30], changed[55] = "other", "words here"
    half = prose(102, 60).split()
    rows = [(1, prose(1, 150), shared, prose(2, 90)), (2, prose(3, 40), shared, prose(4, 200)),
            (3, prose(5, 300), edited, ""), (4, "", changed, prose(6, 33)), (5, prose(7, 400), [], ""),
            # Document 6 has only half of what 7 and 8 share.
            (6, prose(8, 50), half[:26], prose(9, 50)), (7, prose(10, 70), half, prose(11, 20)),
            (8, prose(12, 10), half, ""), (9, prose(13, 100), prose(100, 60).split()[:30], prose(14, 100))]
    docs = spark.createDataFrame([(i, " ".join([a, *b, c]).upper() if i == 2 else " ".join([a, *b, c]))
                                  for i, a, b, c in rows], "doc_id long, text string").coalesce(1)
    found = {r["id"]: r for r in passages.repeated_passages(docs).collect()}
    assert {i: r["sources"] for i, r in found.items()} == {2: [1], 4: [3], 8: [6, 7]}
    assert (found[2]["start"], found[2]["end"]) == (40, 100)
    assert (found[4]["start"], found[4]["end"]) == (0, 81)
    assert (found[8]["start"], found[8]["end"]) == (10, 70)


def test_shared_passages_are_found_with_other_words_between_them(spark):
    rows, expected = [], {}
    for n, (size, apart) in enumerate([(60, 40), (350, 300), (60, 100), (30, 10)]):
        first, last = prose(200 + n, size), prose(300 + n, size)
        rows += [(2 * n, f"{first} {prose(400 + n, apart)} {last}"), (2 * n + 1, f"{first} {prose(500 + n, apart)} {last}")]
        # Two short passages are only long enough together.
        expected[2 * n + 1] = [(0, size), (size + apart, 2 * size + apart)] if size > 50 else [(0, 2 * size + apart)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    got = {i: sorted((r["start"], r["end"]) for r in found if r["id"] == i) for i in {r["id"] for r in found}}
    assert got.keys() == expected.keys()
    for i, spans in expected.items():
        # Chance matches may move an edge by a few words.
        assert np.allclose(got[i], spans, rtol=0, atol=3)


def test_a_passage_of_common_lines_needs_one_document_that_has_it_whole(spark):
    lines = [prose(600 + n, 20) for n in range(3)]
    whole = " new ".join(lines)
    rows = [(n, f"{prose(610 + n, 50)} {line} {prose(620 + n, 50)}") for n, line in enumerate(lines)]
    # Document 3 only has the common lines next to each other; 4 and 5 share them with the words that join them.
    rows += [(3, f"{prose(630, 30)} {' '.join(lines[::-1])} {prose(631, 30)}"),
             (4, f"{prose(632, 40)} {whole} {prose(633, 30)}"), (5, f"{prose(634, 25)} {whole} {prose(635, 30)}")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert [(r["id"], r["start"], r["end"]) for r in found] == [(5, 25, 87)]
    assert 4 in found[0]["sources"]


def test_exact_passages_are_found_whatever_their_seeds_first_holders(spark):
    rng = random.Random(8)
    lines = [prose(700 + n, 24) for n in range(30)]
    rows = [(n, f"{prose(740 + n, 40)} {line}") for n, line in enumerate(lines)]
    for n in range(40):
        words = " ".join(rng.sample(lines, 4)).split()
        start = rng.randrange(len(words) - 50)
        rows += [(100 + 2 * n + i, " ".join([prose(800 + 2 * n + i, 30), *words[start:start + 50], prose(900 + 2 * n + i, 30)]))
                 for i in range(2)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    whole = {r["id"] for r in found if r["start"] <= 30 and r["end"] >= 80}
    assert whole >= {101 + 2 * n for n in range(40)}


@pytest.mark.parametrize("holders", [1, 20])
def test_edited_passages_are_found_whatever_their_seeds_first_holders(spark, holders):
    rng = random.Random(10)
    lines = [prose(5000 + n, 24) for n in range(30)]
    rows = [(n, f"{prose(5100 + n, 40)} {lines[n % 30]}") for n in range(30 * holders)]
    for n in range(40):
        words = " ".join(rng.sample(lines, 3)).split()
        changed = words.copy()
        # Made up for the test: no 50 words, and no 25 either, are left unchanged.
        for i in range(17, 72, 18):
            changed[i] = f"edited{n}"
        rows += [(1000 + 2 * n + i, " ".join([prose(6000 + 2 * n + i, 30), *part, prose(7000 + 2 * n + i, 30)]))
                 for i, part in enumerate((words, changed))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    whole = {r["id"] for r in found if r["start"] <= 32 and r["end"] >= 100 and r["id"] - 1 in r["sources"]}
    assert whole >= {1001 + 2 * n for n in range(40)}


def test_edited_passages_are_found(spark):
    rng, rows = random.Random(9), []
    for n in range(160):
        words = prose(2000 + n, 60 if n < 40 else rng.randint(60, 100)).split()
        changed = words.copy()
        # Every 15th word, or 5, 10 and 15 of 100 anywhere.
        for i in range(7, 60, 15) if n < 40 else rng.sample(range(len(words)), len(words) * (5, 10, 15)[n % 3] // 100):
            changed[i] = f"edited{i}"
        rows += [(2 * n + i, " ".join([prose(3000 + 2 * n + i, 80), *part, prose(4000 + 2 * n + i, 80)]))
                 for i, part in enumerate((words, changed))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert all(r["id"] % 2 and r["sources"] == [r["id"] - 1] for r in found)
    ids = {r["id"] for r in found}
    assert ids >= {2 * n + 1 for n in range(40)}
    assert len(ids) >= 0.95 * 160


def test_odd_rows(spark):
    found = passages.repeated_passages(spark.createDataFrame(documents(), SCHEMA).coalesce(1)).collect()
    # Documents 1 to 4 and one without an id copy document 0; document 5 comes three times.
    assert sorted((r["id"] is None, r["id"] or 0, r["sources"]) for r in found) == [
        (False, 1, [0]), (False, 2, [0]), (False, 3, [0]), (False, 4, [0]), (False, 5, [5]), (False, 5, [5]),
        (True, 0, [0])]
    assert passages.repeated_passages(spark.createDataFrame(EMPTY, SCHEMA)).collect() == []
