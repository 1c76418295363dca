"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from carestar.llm.components import components
from carestar.llm.rows import byte_texts, keep_rows, numbered, stored

BITS = 64
# Largest bucket whose members are compared with each other in one task.
BUCKET_LIMIT = 50_000


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """SimHash of a text: a bit is set if over half the shingle hashes set it.

    Words are split at ASCII white space after lower-casing A-Z; a text of
    fewer words than a shingle is one shingle, and one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1:]
    first = (ends - lengths)[:len(last)]
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(last), 16_384):
        spans = zip(first[at:at + 16_384].tolist(), last[at:at + 16_384].tolist())
        hashes = np.fromiter(map(xxh64_intdigest, [joined[i:j] for i, j in spans], repeat(42)), np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * set_bits > len(last), bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in byte_texts(batch["text"])),
                             np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch["row_id"], batch["id"], pa.array(prints.view(np.int64))],
                                         ["row_id", "id", "print"])


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def block_masks(distance: int, prints: int) -> list[int]:
    """Bit masks of which at least one is free of any ``distance`` differing bits.

    The bits are cut into more blocks than bits may differ, and each mask
    joins as many blocks as must then be equal. More blocks give wider masks,
    hence fewer chance matches among more fingerprints, at more rows each.
    Every choice finds every close pair.
    """
    def matches(blocks: int) -> float:
        masks = comb(blocks, distance)
        return masks + prints * masks / 2 ** (BITS * (blocks - distance) / blocks)

    blocks = min(range(distance + 1, distance + 6), key=matches)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(parts, blocks - distance)]


def _spanning(prints: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect a bucket's fingerprints as all their close pairs do."""
    rest = prints
    while rest.size > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and rest.size:
            near = np.bitwise_count(rest ^ reached.pop()) <= distance
            if near.any():
                found = rest[near]
                yield root, found
                reached.extend(found)
                rest = rest[~near]


def _bucket_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of a stream sorted by bucket."""
    none = np.empty(0, np.int64)

    def links(table: np.ndarray, key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, (table[1:] != table[:-1]) | (key[1:] != key[:-1])])
        sizes = np.diff(np.r_[starts, len(key)])
        pairs = starts[sizes == 2]
        close = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance]
        a, b = [prints[close]], [prints[close + 1]]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            for root, found in _spanning(prints[start:start + size], distance):
                a.append(np.full(len(found), root))
                b.append(found)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    table, key, prints = none, none, none.view(np.uint64)
    for batch in batches:
        table = np.r_[table, batch["table"].to_numpy()]
        key = np.r_[key, batch["key"].to_numpy()]
        prints = np.r_[prints, batch["print"].to_numpy().view(np.uint64)]
        if not len(key):
            continue
        open_from = int(np.flatnonzero((table != table[-1]) | (key != key[-1]))[-1:].sum() + 1) \
            if (table[0], key[0]) != (table[-1], key[-1]) else 0
        if open_from:
            yield links(table[:open_from], key[:open_from], prints[:open_from])
            table, key, prints = table[open_from:], key[open_from:], prints[open_from:]
    if len(key):
        yield links(table, key, prints)


def _ball(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """All values within ``radius`` bits of each fingerprint."""
    flips = np.array([sum(1 << bit for bit in bits) for r in range(radius + 1)
                      for bits in combinations(range(BITS), r)], np.uint64)
    for batch in batches:
        prints = batch["print"].to_numpy().view(np.uint64)
        for at in range(0, len(prints), 256):
            part = prints[at:at + 256]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part, len(flips)).view(np.int64)),
                 pa.array((part[:, None] ^ flips).ravel().view(np.int64))], ["print", "centre"])


def close_links(prints: DataFrame, distance: int = 4, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints as all close pairs would.

    Fingerprints that share a mask's bits meet in a bucket, where the Hamming
    distance decides. A bucket gives fewer links than it has members, never
    its pairs. Members of a bucket above ``bucket_limit`` are linked without
    comparing them: two fingerprints differ in at most ``distance`` bits
    exactly if some value lies within half that distance of both, so each is
    joined to the smallest one that shares such a value. That needs an even
    distance.
    """
    if distance % 2:
        raise ValueError("the distance must be even")
    masks = block_masks(distance, prints.count())
    keyed = prints.select("print", F.explode(F.array(*(
        F.struct(F.lit(i).cast("long").alias("table"), F.col("print").bitwiseAND(F.lit(mask)).alias("key"))
        for i, mask in enumerate(masks)))).alias("at")).select("at.table", "at.key", "print")
    crowded = stored(keyed.groupBy("table", "key").count().where(F.col("count") > bucket_limit), "crowded")
    some_crowded = not crowded.isEmpty()
    if some_crowded:
        hot = keyed.join(crowded, ["table", "key"], "left_semi").select("print").distinct()
        keyed = keyed.join(crowded, ["table", "key"], "left_anti")
    links = (keyed.repartition("table", "key").sortWithinPartitions("table", "key")
             .mapInArrow(partial(_bucket_links, distance=distance), "a long, b long"))
    if some_crowded:
        near = hot.mapInArrow(partial(_ball, radius=distance // 2), "print long, centre long")
        shared = (near.groupBy("centre").agg(F.min("print").alias("low"), F.max("print").alias("high"))
                  .where("low < high"))
        links = links.unionByName(near.join(shared, "centre").where("print <> low")
                                  .select(F.col("print").alias("a"), F.col("low").alias("b")))
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    distance: int = 4, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` bits.

    Returns per row ``row_id, id, print`` (the fingerprint as a signed long),
    ``group_id`` (smallest id that links reach) and ``first`` (whether the row
    is its group's first, by id and then by row). ``docs`` may be the result of
    ``numbered``; then ``row_id`` is that of its rows.

    A null text counts as empty; texts without words share fingerprint 0 and
    are linked like any others. Null ids rank last, so ``group_id`` is null
    only in groups without an id. Repeated rows stay, in one group. Equal
    fingerprints are reduced to one row before any comparison.
    """
    if docs.columns == ["row", "row_id"]:
        texts = docs.select("row_id", F.col("row")[id_col].alias("id"), F.col("row")[text_col].alias("text"))
    else:
        texts = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("id"),
                            F.col(text_col).alias("text"))
    schema = StructType([*texts.schema.fields[:2], StructField("print", LongType())])
    prints = stored(texts.mapInArrow(partial(_fingerprints, shingle_words=shingle_words), schema), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(
        F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row_id")).alias("leader")), "distinct")
    roots = components(close_links(distinct.select("print"), distance, bucket_limit))
    labelled = (distinct.join(roots, distinct["print"] == roots["node"], "left")
                .select("print", "leader", F.coalesce("root", "print").alias("root")))
    leaders = labelled.groupBy("root").agg(F.min("leader").alias("leader"))
    groups = labelled.select("print", "root").join(leaders, "root").select("print", "leader")
    return (prints.join(groups, "print")
            .select("row_id", "id", "print", F.col("leader.id").alias("group_id"),
                    (F.col("row_id") == F.col("leader.row_id")).alias("first")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                         distance: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns."""
    rows = numbered(docs)
    groups = near_duplicates(rows, id_col, text_col, shingle_words, distance)
    return keep_rows(rows, groups.where("first"))
