from collections import defaultdict
from hashlib import sha256

import pytest

from carestar.llm import digest_merge
from tests.llm.texts import EMPTY, SCHEMA, documents


def normal(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize(("keep", "fan_in"), [("largest", 16), ("smallest", 2)])
def test_groups_match_a_dictionary_of_texts(spark, keep, fan_in):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = digest_merge.exact_duplicates(docs, keep=keep, fan_in=fan_in).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[sha256(normal(text).encode()).digest()].append(doc_id)
    assert len(found) == len(rows)
    kept = defaultdict(int)
    for r in found:
        ids = groups[bytes(r["digest"])]
        known = [i for i in ids if i is not None]
        assert r["copies"] == len(ids)
        assert r["keep_id"] == ((max if keep == "largest" else min)(known) if known else None)
        assert not r["kept"] or r["id"] == r["keep_id"]
        kept[bytes(r["digest"])] += r["kept"]
    assert set(kept.values()) == {1}


def test_one_whole_row_of_each_text_stays(spark):
    rows = documents()
    kept = digest_merge.drop_exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {normal(r["text"]) for r in kept} == {normal(r[1]) for r in rows}
    assert len(kept) == len({normal(r[1]) for r in rows})
    assert all(tuple(r) in rows for r in kept)


def test_empty_table(spark):
    assert digest_merge.exact_duplicates(spark.createDataFrame(EMPTY, SCHEMA)).collect() == []
