"""A Merkle manifest of a dataset, stored in blocks of van Emde Boas layout.

Every row is a leaf. The leaves of a part of the dataset, such as a source, form
a tree in which each run of 16 nodes becomes the digest of their digests; the
roots of the parts form one more tree. A tree is stored as a tree of blocks:
aligned subtrees of at most four levels, whose nodes lie in one binary value. Within a
block the upper half of the levels comes first and then each subtree of the
lower half, split again in the same way, so a node lies close to those that a proof
needs with it, whatever the size of a page. The address of a node follows from its level and
index alone. The roots of blocks are the leaves of the blocks above.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.ranking import ranked
from carestar.llm.rows import stored

ARITY = 16
# Levels of nodes in a block, its root included, and so its leaves.
LEVELS = 4
LEAVES = ARITY ** (LEVELS - 1)
WIDTH = 32

PATH = "array<struct<slot: int, others: binary>>"
WAY = f"part string, position long, id {{id}}, leaf binary, subroot binary, above {PATH}"
BLOCK = "part string, total long, block long, members array<struct<id: {id}, leaf: binary, claim: binary>>, leaves int, nodes binary, root binary"


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 in hexadecimal of a record.

    Each value is written as its length in UTF-8 bytes, a colon and its text, a
    null as ``-``, so different records never read alike.
    """
    def written(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


def combine(run: bytes) -> bytes:
    """The node above a run of digests, which are hashed as hexadecimal text."""
    return sha256(run.hex().encode()).digest()


def _above(leaves: int, height: int) -> int:
    """Nodes at a height above so many leaves."""
    return -(-leaves // ARITY ** height)


def size(levels: int, leaves: int) -> int:
    return sum(_above(leaves, height) for height in range(levels))


def address(levels: int, leaves: int, height: int, index: int) -> int:
    """Place of a node in a subtree of so many levels and leaves.

    ``height`` counts from the leaves, ``index`` from the left. Only the last
    subtree of a level may be incomplete, so the sizes of all before it are known.
    """
    if levels == 1:
        return 0
    low = (levels + 1) // 2
    upper = _above(leaves, low)
    if height >= low:
        return address(levels - low, upper, height - low, index)
    full, inside = ARITY ** (low - 1), ARITY ** (low - 1 - height)
    tree = index // inside
    return (size(levels - low, upper) + tree * size(low, full)
            + address(low, min(full, leaves - tree * full), height, index % inside))


@lru_cache(maxsize=256)
def layout(levels: int, leaves: int) -> list[list[int]]:
    """Addresses of all nodes of a block, a list for each height."""
    return [[address(levels, leaves, height, index) * WIDTH for index in range(_above(leaves, height))]
            for height in range(levels)]


def block_levels(total: int) -> int:
    """Levels of the blocks over ``total`` nodes: all, or up to their one root."""
    levels = 1
    while levels < LEVELS and total > 1:
        total, levels = _above(total, 1), levels + 1
    return levels


def build_block(leaves: list[bytes], levels: int) -> bytes:
    """Compute the nodes of a block and store them at their addresses."""
    nodes = bytearray(size(levels, len(leaves)) * WIDTH)
    row = leaves
    for height, places in enumerate(layout(levels, len(leaves))):
        if height:
            row = [combine(b"".join(row[i:i + ARITY])) for i in range(0, len(row), ARITY)]
        for place, node in zip(places, row):
            nodes[place:place + WIDTH] = node
    return bytes(nodes)


def siblings(nodes: bytes, levels: int, leaves: int, height: int, run: int) -> list[bytes]:
    """The nodes of one run, found by their addresses."""
    return [nodes[p:p + WIDTH] for p in layout(levels, leaves)[height][run * ARITY:(run + 1) * ARITY]]


def _paths(nodes: bytes, levels: int, leaves: int) -> Iterator[list[tuple[int, bytes]]]:
    """For each leaf of a block: its slot in each run up to the root, and the run's other nodes."""
    @lru_cache(maxsize=None)
    def step(height: int, index: int) -> tuple[int, bytes]:
        slot = index % ARITY
        run = siblings(nodes, levels, leaves, height, index // ARITY)
        return slot, b"".join(run[:slot] + run[slot + 1:])

    for leaf in range(leaves):
        yield [step(height, leaf // ARITY ** height) for height in range(levels - 1)]


def fold(digest: bytes, path: list[tuple[int, bytes]]) -> bytes:
    """Recompute a root from a leaf and the siblings on its way."""
    for slot, others in path:
        digest = combine(others[:slot * WIDTH] + digest + others[slot * WIDTH:])
    return digest


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = []
        for members, total in zip(batch["members"], batch["total"].to_pylist()):
            leaves = members.values.field("leaf").to_pylist()
            levels = block_levels(total)
            nodes = build_block(leaves, levels)
            top = layout(levels, len(leaves))[-1][0]
            blocks.append((len(leaves), nodes, nodes[top:top + WIDTH]))
        leaves, nodes, roots = zip(*blocks) if blocks else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(leaves, pa.int32()), pa.array(nodes, pa.binary()), pa.array(roots, pa.binary())],
            [*batch.schema.names, "leaves", "nodes", "root"])


def _blocks(entries: DataFrame) -> DataFrame:
    """Blocks over ``part, total, position, id, leaf, claim``; at most 4,096 leaves each."""
    member = F.struct("position", "id", "leaf", "claim")
    grouped = (entries.groupBy("part", "total", F.floor(F.col("position") / LEAVES).alias("block"))
               .agg(F.array_sort(F.collect_list(member)).alias("members"))
               .withColumn("members", F.transform("members", lambda m: F.struct(m["id"], m["leaf"], m["claim"]))))
    schema = BLOCK.format(id=entries.schema["id"].dataType.simpleString())
    return stored(grouped.mapInArrow(_build, schema), "blocks")


def _forest(entries: DataFrame) -> list[DataFrame]:
    """Layers of blocks over the ordered leaves of each part, lowest first."""
    layers = [_blocks(entries)]
    largest = layers[0].agg(F.max("total")).first()[0] or 0
    while largest > LEAVES:
        below = layers[-1].where(F.col("total") > LEAVES)
        layers.append(_blocks(below.select(
            "part", F.ceil(F.col("total") / LEAVES).alias("total"), F.col("block").alias("position"),
            F.lit(None).cast("long").alias("id"), F.col("root").alias("leaf"), F.lit(None).cast("binary").alias("claim"))))
        largest = -(-largest // LEAVES)
    return layers


def _roots(layers: list[DataFrame]) -> DataFrame:
    """The root of each part, from the layer in which one block was left."""
    found = [layer.where(F.col("total") <= LEAVES).select("part", "root") for layer in layers]
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole


@dataclass
class Manifest:
    """Stored blocks of the trees of all parts, and of the tree over their roots."""

    parts: list[DataFrame]
    top: list[DataFrame]

    def root(self) -> str | None:
        """The digest of the whole dataset; None if it has no rows."""
        found = self.top[-1].select("root").first()
        return found and found[0].hex()


def build(rows: DataFrame) -> Manifest:
    """Build the manifest of rows given as ``part, id, leaf`` and, if wanted, ``claim``.

    ``part`` is text and names the tree of a row, ``leaf`` is its digest in
    hexadecimal; ``claim`` is a digest to be checked against it later. The leaves
    of a part follow its ids, nulls first; rows with equal ids follow their digests. Parts follow the
    bytes of their names, null first. An empty table gives a manifest without a root.
    """
    claim = F.unhex("claim") if "claim" in rows.columns else F.lit(None).cast("binary")
    entries = rows.select(F.coalesce(F.concat(F.lit("="), "part"), F.lit("")).alias("part"), "id",
                          F.unhex("leaf").alias("leaf"), claim.alias("claim"))
    parts = _forest(ranked(entries, "part", ["id", "leaf"]))
    roots = _roots(parts).select(F.lit("").alias("part"), F.col("part").alias("id"), F.col("root").alias("leaf"),
                                 F.lit(None).cast("binary").alias("claim"))
    return Manifest(parts, _forest(ranked(roots, "part", ["id"])))


def _lead_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way from every leaf of upper blocks to the root of the dataset."""
    for batch in batches:
        for row in batch.to_pylist():
            above = [(s["slot"], s["others"]) for s in row["above"]]
            paths = _paths(row["nodes"], block_levels(row["total"]), row["leaves"])
            out = [{"part": row["part"], "position": row["block"] * LEAVES + i, "id": member["id"],
                    "leaf": member["leaf"], "subroot": row["subroot"],
                    "above": [{"slot": s, "others": o} for s, o in path + above]}
                   for i, (member, path) in enumerate(zip(row["members"], paths))]
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("part", pa.string()), ("position", pa.int64()), ("id", batch.schema.field("members").type.value_type.field("id").type),
                ("leaf", pa.binary()), ("subroot", pa.binary()),
                ("above", batch.schema.field("above").type)]))


def _ways(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Give the lowest blocks their way up; ``above`` has that of each part's root."""
    top = None
    for number, layer in reversed(list(enumerate(layers))):
        known = layer.where(F.col("total") <= LEAVES).join(above, "part")
        if top is not None:
            known = known.unionByName(layer.where(F.col("total") > LEAVES).join(top, ["part", "block"]))
        if number == 0:
            return known
        top = (known.mapInArrow(_lead_on, WAY.format(id="long"))
               .select("part", F.col("position").alias("block"), "subroot", "above"))


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"]
        found = []
        rest = zip(*(batch[name].to_pylist() for name in ("nodes", "leaves", "total", "above")))
        for row, (nodes, leaves, total, above) in enumerate(rest):
            above = [(s["slot"], s["others"]) for s in above]
            written = b"".join(others for _, others in above).hex()
            values = members[row].values
            # Honest leaves of a block meet in its root, from where they share one way.
            onward = lru_cache(maxsize=8)(lambda digest, way=above: fold(digest, way).hex())
            for leaf, claim, path in zip(values.field("leaf").to_pylist(), values.field("claim").to_pylist(),
                                         _paths(nodes, block_levels(total), leaves)):
                proof = b"".join(others for _, others in path).hex() + written
                found.append((row, leaf.hex(), sha256(proof.encode()).hexdigest(), onward(fold(claim or leaf, path))))
        rows, leaves, proofs, folded = zip(*found) if found else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [*(batch[name].take(pa.array(rows, pa.int64())) for name in ("part", "subroot")), members.flatten().field("id"), pa.array(leaves, pa.string()),
             pa.array(proofs, pa.string()), pa.array(folded, pa.string())], ["part", "subroot", "id", "leaf", "proof", "folded"])


def verify(manifest: Manifest) -> DataFrame:
    """Check the claim of every row, or its own leaf, against the root of the dataset.

    Returns ``part, id, leaf``; ``subroot`` and ``root``, those of the part and
    of the dataset; ``proof``, the SHA-256 of all siblings on the way up, written in order;
    ``folded``, the root that follows from the claim and these siblings; and
    ``verified``, whether it is the right one.
    """
    start = manifest.top[0].sparkSession.range(1).select(
        F.lit("").alias("part"), F.lit(None).cast("binary").alias("subroot"), F.array().cast(PATH).alias("above"))
    ways = _ways(manifest.top, start).mapInArrow(_lead_on, WAY.format(id="string"))
    blocks = _ways(manifest.parts, stored(ways.select(F.col("id").alias("part"), F.col("leaf").alias("subroot"), "above"), "ways"))
    kind = manifest.parts[0].schema["members"].dataType.elementType["id"].dataType.simpleString()
    proven = blocks.mapInArrow(_prove, f"part string, subroot binary, id {kind}, leaf string, proof string, folded string")
    root = F.lit(manifest.root())
    return proven.select(F.when(F.col("part") != "", F.expr("substring(part, 2)")).alias("part"), "id", "leaf",
                         F.lower(F.hex("subroot")).alias("subroot"), root.alias("root"), "proof", "folded",
                         (F.col("folded") == root).alias("verified"))
