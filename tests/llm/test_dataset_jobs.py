"""The manifest, shard and alignment jobs over whole tables, with the columns that they publish."""

import os
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from carestar.llm import queries
from tests.llm.test_alignment import plain
from tests.llm.test_manifest import digest, plain_manifest


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def test_manifest(spark, folder, docs):
    def leaf(row, text):
        values = (row.doc_id, row.source, row.lang, row.n_chars, text)
        return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))

    rows = []
    for row in docs:
        lowered = row.text and "".join(c.lower() if "A" <= c <= "Z" else c for c in row.text)
        tampered = row.doc_id is not None and crc32(str(row.doc_id).encode()) % 5 == 0
        rows.append((row.source, row.doc_id, leaf(row, row.text), leaf(row, lowered) if tampered else None))
    assert Counter(map(tuple, queries.dataset_manifest(spark, folder).collect())) == Counter(row[1:] for row in plain_manifest(rows))


def test_shards(spark, folder, docs):
    texts = {row.doc_id: (row.text or "").encode() for row in docs}
    found, sizes, homes = queries.sharded_documents(spark, folder).collect(), Counter(), defaultdict(set)
    for row in found:
        text = texts[row.doc_id]
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(text) + 1, crc32(text), "bytes", None)
        sizes[row.shard] += row.size
        homes[text].add(row.shard)
    assert Counter(row.doc_id for row in found) == Counter(row.doc_id for row in docs)
    assert all(len(shards) == 1 for shards in homes.values())
    groups = Counter()
    for row in docs:
        groups[row.text or ""] += len((row.text or "").encode()) + 1
    assert max(sizes.values()) <= max(max(groups.values()), sum(sizes.values()) / 16 + max(groups.values()))


def test_alignment(spark, folder, docs):
    # Comparing all token pairs is slow, so only the counts of tokens and groups of short texts are recomputed.
    found = {row.doc_id: row for row in queries.aligned_tokens(spark, folder).collect()}
    assert len(found) == len({row.doc_id for row in docs})
    short = [(row.doc_id, row.text) for row in docs if row.text is None or len(row.text) < 600]
    for doc_id, n_a, n_b, n_groups, n_links, _, _, groups in plain(short):
        row = found[doc_id]
        assert tuple(row[1:5]) == (n_a, n_b, n_groups, n_links)
        assert row.groups_sha256 == (groups and sha256(groups.encode()).hexdigest())
