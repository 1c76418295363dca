import random
import re
from collections import Counter
from math import isclose, log10

import numpy as np
import pytest

from carestar.llm import suffix_tree
from tests.llm.texts import EMPTY, SCHEMA, documents


def plain_tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), ""]


def grammar(seed, size=400):
    """Texts in which two words decide the next one."""
    rng = random.Random(seed)
    follows = {("a", "b"): "c", ("c", "b"): "a"}
    rows = []
    for i in range(size):
        words = ["a", "b"]
        while len(words) < 30:
            words.append(follows.get(tuple(words[-2:])) or rng.choice("abcd"))
        rows.append((i, " ".join(words) + f" rare{rng.randrange(300)}"))
    return rows


@pytest.mark.parametrize("share", [1e-4, 0.02])
def test_base_scores_match_a_counter(spark, share):
    rows = documents()
    train = [r for r in rows if r[0] is not None and r[0] % 2]
    counts = Counter(t for r in train for t in plain_tokens(r[1]))
    model = suffix_tree.fit(spark.createDataFrame(train, SCHEMA), context_share=share, max_depth=2)
    total = sum(counts.values())
    assert (model.tokens, model.distinct) == (total, len(counts))
    found = suffix_tree.score(spark.createDataFrame(rows, SCHEMA), model).collect()
    expected = []
    for r in rows:
        tokens = plain_tokens(r[1])
        expected.append((str(r[0]), len(tokens), sum(counts[t] > 0 for t in tokens),
                         sum(log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)))
    got = [(str(r["id"]), r["n_tokens"], r["n_known"], r["base_score"]) for r in found]
    for a, b in zip(sorted(got), sorted(expected), strict=True):
        assert a[:3] == b[:3] and isclose(a[3], b[3], abs_tol=1e-6)


def test_contexts_that_matter_are_kept_and_predict(spark):
    docs = spark.createDataFrame(grammar(1), "doc_id long, text string")
    model = suffix_tree.fit(docs, context_share=0.001, successor_share=0.0001)
    base = len(model.symbols) + 1
    a, b = (model.symbols.index(word) + 1 for word in "ab")
    assert a * base + b in model.levels[1].contexts
    held = spark.createDataFrame(grammar(2, 50), "doc_id long, text string")
    scores = suffix_tree.score(held, model).collect()
    # "a b" opens each text and decides the third word, which alone gains about 0.6.
    assert sum(r["score"] - r["base_score"] for r in scores) > 50 * 1.0


def test_probabilities_after_each_context_sum_to_one(spark):
    model = suffix_tree.fit(spark.createDataFrame(grammar(1), "doc_id long, text string"), context_share=0.001,
                            successor_share=0.003)
    base = len(model.symbols) + 1
    alone = (model.counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1))
    alone = np.r_[1 - alone.sum(), alone]
    assert sum(len(level.contexts) for level in model.levels) > 4
    for level in model.levels:
        for context in level.contexts:
            gain = suffix_tree._gain(model.levels, np.full(base, context), np.arange(base), base)
            assert isclose((alone * 10 ** gain).sum(), 1, abs_tol=1e-9)


def test_empty_tables(spark):
    empty = spark.createDataFrame(EMPTY, SCHEMA)
    model = suffix_tree.fit(empty)
    assert suffix_tree.score(empty, model).collect() == []
    assert [r["score"] for r in suffix_tree.score(spark.createDataFrame([(1, None, 0, "")], SCHEMA), model).collect()] == [0.0]
