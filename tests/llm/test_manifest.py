"""Merkle manifests against trees built plainly in Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from carestar.llm import merkle
from tests.llm.texts import EMPTY, SCHEMA, documents


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root of a list of digests and the siblings of each, level by level."""
    proofs, spans, row = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(row) > 1:
        for i in range(len(row)):
            run = i - i % 16
            for leaf in spans[i]:
                proofs[leaf].append((i - run, row[run:i] + row[i + 1:run + 16]))
        row = [digest(*row[i:i + 16]) for i in range(0, len(row), 16)]
        spans = [[leaf for span in spans[i:i + 16] for leaf in span] for i in range(0, len(spans), 16)]
    return row[0], proofs


def plain_manifest(rows):
    """Rows of part, id, leaf and claim, each with what its check must give."""
    parts = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        parts.setdefault(row[0], []).append(row)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {name: plain_tree([row[2] for row in parts[name]]) for name in names}
    root, upper = plain_tree([trees[name][0] for name in names])
    expected = []
    for name, above in zip(names, upper):
        for (part, key, leaf, claim), path in zip(parts[name], trees[name][1]):
            folded = claim or leaf
            for slot, others in path + above:
                folded = digest(*others[:slot], folded, *others[slot:])
            proof = digest(*(d for _, others in path + above for d in others))
            expected.append((part, key, leaf, trees[name][0], root, proof, folded, folded == root))
    return expected


def key(row):
    return tuple((value is not None, value) for value in row)


@pytest.mark.parametrize("sizes", [{"one": 1}, {"b": 17, "a": 256, None: 3, "": 257, "é": 1}, {"large": 4097, "small": 2},
                                   {f"p{i}": 1 + i % 2 for i in range(40)}])
def test_every_proof_is_that_of_a_plain_tree(spark, sizes):
    rows = [(part, i * 3, digest(str(part), str(i)), digest("changed") if i % 7 == 2 else None)
            for part, size in sizes.items() for i in range(size)]
    found = merkle.verify(merkle.build(spark.createDataFrame(rows, "part string, id long, leaf string, claim string").repartition(5)))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_manifest(rows), key=key)


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_addresses_fill_a_block_without_gaps(levels):
    for leaves in {1, 2, 15, 16, 17, 255, 256, 257, 4095, 4096} & set(range(1, 16 ** (levels - 1) + 1)):
        found = [merkle.address(levels, leaves, h, i) for h in range(levels) for i in range(-(-leaves // 16 ** h))]
        assert sorted(found) == list(range(merkle.size(levels, leaves)))


def test_upper_half_comes_first_and_each_lower_subtree_stays_together():
    assert merkle.address(4, 4096, 3, 0) == 0
    assert [merkle.address(4, 4096, 2, i) for i in (0, 15)] == [1, 16]
    assert [merkle.address(4, 4096, 1, i) for i in (0, 1)] == [17, 34]
    assert [merkle.address(4, 4096, 0, i) for i in (0, 15, 16)] == [18, 33, 35]


def test_odd_rows_and_clashing_names(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).withColumn("part", F.lit(1)).withColumn("root", F.lit(2))
    rows = docs.select(F.col("blob").alias("part"), F.col("doc_id").alias("id"),
                       merkle.record_digest("doc_id", "blob", "text").alias("leaf"))
    def written(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    expected = [(blob, i, digest(written(i), written(blob), written(text)), None) for i, text, _, blob in documents()]
    assert sorted(map(tuple, merkle.verify(merkle.build(rows)).collect()), key=key) == sorted(plain_manifest(expected), key=key)


def test_an_empty_table_has_no_root(spark):
    manifest = merkle.build(spark.createDataFrame(EMPTY, "part string, id long, leaf string"))
    assert manifest.root() is None
    assert merkle.verify(manifest).collect() == []
