"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.session import new_run_root


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; a null text counts as empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of a batch in order, each one's text number, and words per text."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string()).fill_null("")))
    words, text = pieces.flatten(), pc.list_parent_indices(pieces)
    filled = pc.greater(pc.binary_length(words), 0)
    text = text.filter(filled).to_numpy()
    return words.filter(filled), text, np.bincount(text, minlength=len(texts))


def small_batches(batches: Iterator[pa.RecordBatch], size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts of about ``size`` bytes, to bound what a task holds while it works on one."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for start in range(0, max(1, batch.num_rows), rows):
            yield batch.slice(start, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Recut a stream sorted by ``key`` so that no group spans two batches."""
    open_ = None
    for batch in batches:
        if open_ is not None:
            batch = pa.concat_batches([open_, batch])
        if batch.num_rows:
            keys = batch[key].to_numpy()
            start = int(np.searchsorted(keys, keys[-1]))
            if start:
                yield batch.slice(0, start)
            open_ = batch.slice(start)
    if open_ is not None:
        yield open_


# Parquet looks at sizes only every 100 rows. Where a row has megabytes, that is too late for both writer and reader.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 1,
              "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def stored(frame: DataFrame, label: str, large_rows: bool = False) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    What follows then reads files that survive a lost executor, and values
    that could differ between two evaluations are fixed. With ``large_rows`` only
    a few rows are held at a time, however many a task writes or reads.
    """
    folder = new_run_root(frame.sparkSession, label)
    frame.write.options(**(LARGE_ROWS if large_rows else {})).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def numbered(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as a struct ``row`` with a stable ``row_id``.

    The struct keeps all columns, whatever their names, out of the way of the
    operators' own. The rows are stored once, so ids hold for repeated rows
    and null keys too.
    """
    return stored(docs.select(F.struct("*").alias("row"),
                              F.monotonically_increasing_id().alias("row_id")), "rows")


def keep_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``numbered`` whose ``row_id`` is in ``kept``, as they came."""
    return rows.join(kept.select("row_id"), "row_id", "left_semi").select("row.*")


def bind(value: Column, use) -> Column:
    """Evaluate ``value`` once and let ``use`` refer to it any number of times."""
    return F.transform(F.array(value), use)[0]
