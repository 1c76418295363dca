"""Alignment of the tokens of two tokenizers, window by window between shared ends.

Both tokenizers encode whole texts. Where a token of each ends at the same byte and
both next ones start with a space, the text is cut into windows, mostly words. The
same windows recur again and again, so each is aligned once in some megabytes of text and
remembered under its token ids.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from carestar.llm.rows import byte_texts, small_batches, stored
from carestar.llm.tokens import load_encoding

SPACE = "▁"  # how sentence pieces write a space
# Text that is aligned, and later scored, at once.
CHUNK_BYTES = 2_000_000

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
CHUNK = ("chunk long, ids array<{id}>, " + "".join(f"{name} array<long>, " for name in COUNTS)
         + "groups array<string>, pairs array<struct<a: int, b: int, docs: long>>, "
           "windows binary, firsts array<int>, links binary, widths binary")


class Aligner:
    """The two vocabularies. Codes number the ids of both, doubled; odd ones end a side of a group."""

    def __init__(self, byte_level: str, pieces: str):
        self.a, self.b = load_encoding(byte_level), SentencePieceProcessor(model_file=pieces)
        a_bytes = [b""] * self.a.n_vocab
        for token in self.a.token_byte_values():
            a_bytes[self.a.encode_single_token(token)] = token
        texts = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes.fromhex(text[3:-1]) if self.b.is_byte(i) else text.replace(SPACE, " ").encode()
                        for i, text in enumerate(texts)]
        self.length, self.spaced = [], []
        for side in (a_bytes, self.b_bytes):
            self.length.append(np.array([len(token) for token in side]))
            self.spaced.append(np.array([token[:1] == b" " for token in side]))
        self.written = [f"{i}{mark}" for side, last in ((a_bytes, "|"), (self.b_bytes, ";"))
                        for i in range(len(side)) for mark in (",", last)]

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of each text by both tokenizers; none where their bytes are not the text's."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            whole = f" {text}"
            a = self.a.encode_ordinary(whole) if text else []
            same = self.a.decode_bytes(a) == whole.encode() == b"".join(map(self.b_bytes.__getitem__, b))
            yield (a, b) if same else ([], [])


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def _packed(values: np.ndarray) -> bytes:
    """Small numbers byte by byte, all lowest ones first, so that storage compresses the empty rest."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of stretches of ``values`` between successive ``firsts``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[firsts])


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _stretches(firsts: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """All places of stretches that start at ``firsts``, one after the other."""
    return np.arange(widths.sum()) + np.repeat(firsts - np.cumsum(widths) + widths, widths)


def _align_chunk(aligner: Aligner, texts: list[str], keep_groups: bool) -> dict:
    """Align some texts; tokens of all of them lie on one line of bytes."""
    encoded = list(aligner.encode(texts))
    amounts = [np.array([len(pair[side]) for pair in encoded], np.int64) for side in (0, 1)]
    ids = [np.fromiter(chain.from_iterable(pair[side] for pair in encoded), np.int64) for side in (0, 1)]
    del encoded
    ends = [np.cumsum(length[i]) for length, i in zip(aligner.length, ids)]
    starts = [end - length[i] for end, length, i in zip(ends, aligner.length, ids)]
    shared = [np.isin(end, other, assume_unique=True, kind="sort") for end, other in (ends, ends[::-1])]
    # Tokens in order of their groups, in each group first those of one side, then of the other.
    group = [np.cumsum(last) - last for last in shared]
    upto = [np.concatenate([[0], np.flatnonzero(last) + 1]) for last in shared]
    codes = np.empty(len(ids[0]) + len(ids[1]), np.uint32)
    codes[np.arange(len(ids[0])) + upto[1][group[0]]] = ids[0] * 2 + shared[0]
    codes[np.arange(len(ids[1])) + upto[0][group[1] + 1]] = (ids[1] + len(aligner.length[0])) * 2 + shared[1]

    # Every text starts with a space, so none shares a window with the next.
    cuts = np.intersect1d(*(start[spaced[i]] for start, spaced, i in zip(starts, aligner.spaced, ids)), assume_unique=True)
    at = [np.append(np.searchsorted(start, cuts), len(start)) for start in starts]
    firsts = np.searchsorted(at[0][:-1], np.concatenate([[0], np.cumsum(amounts[0])]))
    known = defaultdict(count().__next__)
    line, bounds = codes.tobytes(), ((at[0] + at[1]) * codes.itemsize).tolist()
    windows = np.fromiter((known[line[i:j]] for i, j in pairwise(bounds)), np.int64, len(cuts))

    # Each different window is aligned where it comes first.
    example = np.full(len(known), len(cuts))
    np.minimum.at(example, windows, np.arange(len(cuts)))
    tokens = at[0][example + 1] - at[0][example]
    token = _stretches(at[0][example], tokens)
    low, high = np.searchsorted(ends[1], starts[0][token], "right"), np.searchsorted(starts[1], ends[0][token])
    pairs = np.repeat(ids[0][token], high - low) << 32 | ids[1][_stretches(low, high - low)]
    distinct, links = np.unique(pairs, return_inverse=True)
    of_tokens = np.concatenate([[0], np.cumsum(tokens)])
    widths = _sums(high - low, of_tokens)
    written = ["".join(map(aligner.written.__getitem__, np.frombuffer(key, np.uint32).tolist())) for key in known]
    groups = ["".join(map(written.__getitem__, windows[i:j].tolist()))[:-1] for i, j in pairwise(firsts)]
    return {
        "n_a": amounts[0], "n_b": amounts[1], "n_groups": _sums(_sums(shared[0][token], of_tokens)[windows], firsts),
        "n_links": _sums(widths[windows], firsts),
        "groups": groups if keep_groups else [text and sha256(text.encode()).hexdigest() for text in groups],
        "pairs": (distinct, _holders(windows, firsts, links, widths, len(distinct))),
        "windows": _packed(windows), "firsts": firsts, "links": _packed(links), "widths": _packed(widths)}


def _holders(windows: np.ndarray, firsts: np.ndarray, links: np.ndarray, widths: np.ndarray, pairs: int) -> np.ndarray:
    """How many texts hold each pair."""
    held = _distinct(np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)) << 32 | windows)
    text, window = held >> 32, held & 0xFFFFFFFF
    place = _stretches((np.cumsum(widths) - widths)[window], widths[window])
    return np.bincount(_distinct(np.repeat(text, widths[window]) << 32 | links[place]) & 0xFFFFFFFF, minlength=pairs)


def chunks(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text",
           keep_groups: bool = False, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Align all documents; a row of the stored result holds those of about ``chunk_bytes`` of text.

    ``groups`` has the aligned groups of each document, or their SHA-256. Tokens of
    the byte-level tokenizer come first, then ``|`` and those of the other.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        chunk = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches, chunk_bytes):
            found = _align_chunk(aligner, [text.decode() for text in byte_texts(batch["text"])], keep_groups)
            codes, holders = found.pop("pairs")
            listed = pa.StructArray.from_arrays([pa.array(codes >> 32, pa.int32()), pa.array(codes & 0xFFFFFFFF, pa.int32()),
                                                 pa.array(holders, pa.int64())], ["a", "b", "docs"])

            def whole(values: pa.Array) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

            ids = batch["id"]
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([chunk], pa.int64()), "ids": whole(ids),
                **{name: whole(pa.array(found[name], pa.int64())) for name in COUNTS},
                "groups": whole(pa.array(found["groups"], pa.string())), "pairs": whole(listed),
                "windows": pa.array([found["windows"]]), "firsts": whole(pa.array(found["firsts"], pa.int32())),
                "links": pa.array([found["links"]]), "widths": pa.array([found["widths"]])})
            chunk += 1

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return stored(texts.mapInArrow(align, CHUNK.format(id=texts.schema["id"].dataType.simpleString())), "aligned",
                  large_rows=True)


def _occurrences(aligned: DataFrame) -> DataFrame:
    return aligned.select("chunk", F.posexplode("pairs").alias("place", "pair")).select("chunk", "place", "pair.*")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Every pair of linked ids ``a, b``: the number of ``docs`` with it, and whether none is more frequent for ``a``."""
    counted = _occurrences(aligned).groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    # An id meets at most the other vocabulary.
    return counted.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            weights, firsts = one["weights"].flatten(), one["firsts"].flatten().to_numpy()
            windows, links, widths = (_unpacked(one[name][0].as_py()) for name in ("windows", "links", "widths"))
            ends = np.concatenate([[0], np.cumsum(widths)])
            sums = []
            for name in ("best", "docs"):
                weight = np.zeros(len(weights), np.int64)
                weight[weights.field("place").to_numpy()] = weights.field(name).cast(pa.int64()).to_numpy()
                window = _sums(weight[links], ends)
                sums.append(pa.array(_sums(window[windows], firsts), pa.int64()))
            yield pa.RecordBatch.from_arrays([one["ids"].flatten(), *(one[name].flatten() for name in COUNTS), *sums,
                                              one["groups"].flatten()], ["id", *COUNTS, "n_best", "count_sum", "groups"])


def align(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text",
          keep_groups: bool = False, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Align the tokens of two tokenizers in every document.

    ``byte_level`` is a byte-level BPE file, whose tokenizer reads a space and then
    the text, ``pieces`` a sentence-piece model, which adds that space by itself.
    Returns per row ``id``; the numbers of tokens ``n_a`` and ``n_b``, of groups between shared ends
    ``n_groups``, and of overlapping tokens ``n_links``; ``n_best``, links that no other link of
    their first id exceeds in documents; ``count_sum``, the documents of each link, added up; and ``groups``.

    Texts that are null or empty, or that a tokenizer does not give back byte
    for byte, have no tokens: zeros and empty ``groups``. Repeated rows count
    as documents of their own. An empty table gives an empty result.
    """
    aligned = chunks(docs, byte_level, pieces, id_col, text_col, keep_groups, chunk_bytes)
    weights = (_occurrences(aligned).drop("docs").join(pair_counts(aligned), ["a", "b"])
               .groupBy("chunk").agg(F.collect_list(F.struct("place", "docs", "best")).alias("weights")))
    rows = aligned.drop("pairs").join(weights, "chunk", "left").withColumn(
        "weights", F.coalesce("weights", F.array().cast("array<struct<place: int, docs: bigint, best: boolean>>")))
    kind = aligned.schema["ids"].dataType.elementType.simpleString()
    return rows.mapInArrow(_score, f"id {kind}, " + "".join(f"{name} long, " for name in COUNTS)
                           + "n_best long, count_sum long, groups string")
