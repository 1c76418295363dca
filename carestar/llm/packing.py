"""Harmonic packing of tokenised documents into fixed-length sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from carestar.llm.tokens import load_encoding

# A document's rest up to this share of a sequence is not cut any further.
SMALLEST_CUT = 1 / 16
COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


class HarmonicBins:
    """Open bins of one worker, one for each class of piece lengths.

    Class i holds pieces of more than 1/(i+1) and at most 1/i of the capacity,
    and each of its bins takes exactly i pieces. A document is cut into pieces
    that fill their share exactly, so that only its last small piece leaves a
    gap. Pieces wait here until their bin is full; that is less than one
    sequence for each class.
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.sequence = first_sequence
        self.open: dict[int, list] = defaultdict(list)

    def cut(self, length: int) -> Iterator[int]:
        while length:
            parts = -(-self.capacity // length)
            piece = length if length <= self.capacity * SMALLEST_CUT else self.capacity // parts
            yield piece
            length -= piece

    def close(self, pieces: list) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, ids, total, self.sequence, offset
            offset += len(ids)
        self.sequence += 1

    def add(self, doc, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        for length in self.cut(len(ids)):
            kind = self.capacity // length
            pieces = self.open[kind]
            pieces.append((doc, start, ids[start:start + length], len(ids)))
            start += length
            if len(pieces) == kind:
                yield from self.close(self.open.pop(kind))

    def finish(self) -> Iterator[tuple]:
        """Chain the pieces of unfilled bins, so that one sequence a worker stays open."""
        chain, room = [], self.capacity
        for kind in sorted(self.open):
            for doc, start, ids, total in self.open[kind]:
                while len(ids):
                    chain.append((doc, start, ids[:room], total))
                    start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                    if not room:
                        yield from self.close(chain)
                        chain, room = [], self.capacity
        if chain:
            yield from self.close(chain)


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int,
          with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(tokenizer)
    bins = HarmonicBins(capacity, TaskContext.get().partitionId() << 33)

    def out(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        doc, start, ids, total, sequence, offset = zip(*pieces)
        lengths = [len(x) for x in ids]
        columns = [pa.array(doc, id_type), start, lengths, [crc32(x) for x in ids], total, sequence, offset]
        if with_ids:
            ends = pa.array(np.cumsum([0, *lengths]), pa.int32())
            columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32))))
        return pa.RecordBatch.from_arrays(
            [x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for x in columns],
            [*COLUMNS, "ids"][:len(columns)])

    ready: list[tuple] = []
    for batch in batches:
        for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
            ids = encoding.encode_to_numpy(text or "", allowed_special="all")
            ready.extend(bins.add(doc, np.append(ids, end_id).astype("<u4")))
            if len(ready) >= 5_000:
                yield out(ready, batch["id"].type)
                ready = []
        id_type = batch["id"].type
    ready.extend(bins.finish())
    if ready:
        yield out(ready, id_type)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, id_col: str = "doc_id",
         text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity``.

    ``tokenizer`` is the path of a byte-level BPE file. Each document gets
    ``end_id`` as its last token. Returns one row per piece: ``doc_id``,
    ``start`` (the document's tokens before it), ``length``, ``ids_crc32`` (of
    the ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence and, unless ``with_ids`` is off, the ``ids``.

    Workers fill bins independently and number their sequences apart; there is
    no shuffle. Each worker leaves at most one sequence short beside gaps of a
    few tokens. A null or empty text is its end token alone, a null id stays
    null, repeated rows are packed each, and an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([StructField("doc_id", texts.schema["id"].dataType),
                         *(StructField(name, LongType()) for name in COLUMNS[1:]),
                         *[StructField("ids", ArrayType(IntegerType()))] * with_ids])
    return texts.mapInArrow(partial(_pack, tokenizer=tokenizer, capacity=capacity, end_id=end_id, with_ids=with_ids),
                            schema)
