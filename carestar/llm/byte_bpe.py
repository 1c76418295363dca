"""Byte-level BPE in SQL: words are merged and decoded by DuckDB inside each task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from carestar.llm.rows import small_batches
from carestar.llm.tokens import SPLIT_PATTERN, read_ranks

# A token is a row with its word, byte position, byte length and id. Each turn
# joins neighbours, looks their pair up in the merge table and contracts the
# leftmost pair of lowest rank in every word; words without one are done.
# At the start, all pairs of bytes are contracted that are sure to be: those
# below the rank of every merge that could take one of the two bytes away.
MERGE_WORDS = """
WITH RECURSIVE paired AS (
  SELECT word, pos, s.id, merged, by_left, by_right
  FROM (SELECT *, lead(id) OVER (PARTITION BY word ORDER BY pos) AS next_id FROM symbols) s
  LEFT JOIN byte_pairs ON left_id = s.id AND right_id = next_id),
sure AS (
  SELECT word, pos, id, merged,
         coalesce(merged < coalesce(lag(by_left) OVER word_order, 2147483647)
                  AND merged < coalesce(lead(by_right) OVER word_order, 2147483647), false) AS joined
  FROM paired WINDOW word_order AS (PARTITION BY word ORDER BY pos)),
started AS (
  SELECT *, lag(joined, 1, false) OVER (PARTITION BY word ORDER BY pos) AS absorbed FROM sure),
tokens(word, pos, len, id, live) AS (
  SELECT word, pos, CASE WHEN joined THEN 2 ELSE 1 END, CASE WHEN joined THEN merged ELSE id END, true
  FROM started WHERE NOT absorbed
  UNION ALL
  SELECT * FROM (
    WITH pairs AS (
      SELECT a.word, a.pos, a.len, a.id, b.len AS next_len, merges.merged
      FROM tokens a
      LEFT JOIN tokens b ON b.word = a.word AND b.pos = a.pos + a.len
      LEFT JOIN merges ON merges.left_id = a.id AND merges.right_id = b.id
      WHERE a.live),
    best AS (
      SELECT word, min(merged::BIGINT * 1048576 + pos) % 1048576 AS pos,
             arg_min(len, merged::BIGINT * 1048576 + pos) AS len
      FROM pairs GROUP BY word)
    SELECT p.word, p.pos, CASE WHEN p.pos = best.pos THEN p.len + p.next_len ELSE p.len END,
           CASE WHEN p.pos = best.pos THEN p.merged ELSE p.id END, best.pos IS NOT NULL
    FROM pairs p JOIN best ON p.word = best.word
    WHERE best.pos IS NULL OR p.pos <> best.pos + best.len)
)
SELECT word, list(id) AS ids FROM (SELECT word, id FROM tokens WHERE NOT live ORDER BY word, pos)
GROUP BY word ORDER BY word
"""

# The same for very long words, where one pair a turn would take too many
# turns: all pairs of the lowest rank are contracted at once, from the left and
# without overlap. No pair of a lower rank can arise in between, as a
# vocabulary's tokens rank above their parts.
MERGE_LONG_WORDS = """
WITH RECURSIVE tokens(turn, word, pos, id) AS (
  SELECT 0, word, pos, id FROM symbols
  UNION ALL
  SELECT * FROM (
    WITH pairs AS (
      SELECT *, lead(id) OVER word_order AS next_id, row_number() OVER word_order AS place
      FROM tokens WINDOW word_order AS (PARTITION BY word ORDER BY pos)),
    ranked AS (
      SELECT pairs.*, merged, min(merged) OVER (PARTITION BY word) AS lowest
      FROM pairs LEFT JOIN merges ON left_id = id AND right_id = next_id),
    runs AS (
      SELECT *, place - max(CASE WHEN merged IS DISTINCT FROM lowest THEN place ELSE 0 END)
                        OVER (PARTITION BY word ORDER BY place ROWS UNBOUNDED PRECEDING) AS run
      FROM ranked WHERE lowest IS NOT NULL),
    chosen AS (
      SELECT *, run % 2 = 1 AS joined, lag(run % 2 = 1, 1, false) OVER (PARTITION BY word ORDER BY place) AS absorbed
      FROM runs)
    SELECT turn + 1, word, pos, CASE WHEN joined THEN merged ELSE id END FROM chosen WHERE NOT absorbed)
)
SELECT word, list(id ORDER BY pos) AS ids
FROM (SELECT *, max(turn) OVER (PARTITION BY word) AS last FROM tokens)
WHERE turn = last GROUP BY word ORDER BY word
"""

# Pieces are stored with one character a byte, so that text functions apply.
DECODE = """
SELECT doc, string_agg(piece, '') AS text
FROM (SELECT doc, piece FROM ids JOIN vocabulary USING (id) ORDER BY pos)
GROUP BY doc ORDER BY doc
"""

LONG_WORD = 48
WORDS_A_QUERY = 25_000
CACHED_WORDS = 500_000
BATCH_BYTES = 3_000_000


def cut_at_spaces(texts: pa.Array) -> pa.ListArray:
    """Pieces of each text whose words can be split apart from each other's.

    A blank between two characters that are no white space always starts a
    word, whatever stands before it. Not all such blanks are found, as matches
    don't overlap; a piece then just holds a few words.
    """
    # A character that none of the texts has marks the cuts.
    mark = next(char for char in map(chr, range(0xE000, 0x10FFFE))
                if not pc.any(pc.match_substring(texts, char)).as_py())
    filled = r"([^\s\v\p{Z}\x{1c}-\x{1f}\x{85}])"
    return pc.split_pattern(pc.replace_substring_regex(texts, f"{filled} {filled}", rf"\1{mark} \2"), mark)


def byte_pairs(ranks: dict[bytes, int]) -> np.ndarray:
    """Pairs of bytes that stand next to each other in a token, with the rank of their own merge.

    ``by_left`` is the lowest rank at which the second byte joins a token that ends
    with the first, ``by_right`` that at which the first joins one that starts with the second.
    """
    never = np.iinfo(np.int32).max
    lowest: dict[bytes, list[int]] = {}
    for token, rank in ranks.items():
        for pair, rest, side in ((token[-2:], token[:-1], 1), (token[:2], token[1:], 2)):
            if len(token) > 1 and rest in ranks:
                found = lowest.setdefault(pair, [ranks.get(pair, never), never, never])
                found[side] = min(found[side], rank)
    return np.array([(ranks[pair[:1]], ranks[pair[1:]], *found) for pair, found in lowest.items()], np.int32).reshape(-1, 5).T


class WordMerger:
    """The merge table and vocabulary of a rank file in an in-memory DuckDB."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        pairs = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.met_again: set[str] = set()
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.load("merges", np.array(pairs, np.int32).reshape(-1, 3).T, ["left_id", "right_id", "merged"])
        self.load("byte_pairs", byte_pairs(ranks), ["left_id", "right_id", "merged", "by_left", "by_right"])
        self.load("vocabulary", [np.array(list(ranks.values()), np.int32), [t.decode("latin-1") for t in ranks]],
                  ["id", "piece"])

    def load(self, table: str, columns: Iterable, names: list[str]) -> None:
        rows = pa.table([pa.array(c) for c in columns], names)
        self.database.register("rows", rows)
        self.database.execute(f"CREATE OR REPLACE TABLE {table} AS SELECT * FROM rows")
        self.database.unregister("rows")

    def merge(self, words: list[str], query: str) -> None:
        """Add the ids of new words to ``known``, as little-endian 32-bit numbers."""
        for at in range(0, len(words), WORDS_A_QUERY):
            part = words[at:at + WORDS_A_QUERY]
            data = [word.encode("utf-8", "surrogatepass") for word in part]
            lengths = np.fromiter(map(len, data), np.int64, len(data))
            symbols = self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
            positions = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            self.load("symbols", [np.repeat(np.arange(len(part), dtype=np.int32), lengths), positions.astype(np.int32),
                                  symbols], ["word", "pos", "id"])
            ids = self.database.sql(query).to_arrow_table()["ids"].combine_chunks()
            packed = ids.values.to_numpy().astype("<u4").tobytes()
            ends = (4 * ids.offsets.to_numpy()).tolist()
            self.known.update((w, packed[a:b]) for w, a, b in zip(part, ends, ends[1:]))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text. Every distinct word is merged once."""
        if len(self.known) > CACHED_WORDS:
            # Most words occur once; only those that came back are worth their room.
            self.known = {word: self.known[word] for word in self.met_again}
            self.met_again = set()
        known = self.known
        cuts = cut_at_spaces(texts)
        pieces = cuts.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        # There may be many known words, so they are looked up one by one and never gone through.
        words, new = {}, set()
        for piece in distinct:
            if piece in known:
                self.met_again.add(piece)
            elif len(found := self.split(piece)) == 1:
                new.add(piece)
            else:
                words[piece] = found
        for word in set().union(*words.values()):
            (self.met_again if word in known else new).add(word)
        self.merge([w for w in new if len(w) <= LONG_WORD], MERGE_WORDS)
        self.merge([w for w in new if len(w) > LONG_WORD], MERGE_LONG_WORDS)
        known.update((piece, b"".join([known[word] for word in found])) for piece, found in words.items())
        ids = pa.array([known[piece] for piece in distinct], pa.large_binary()).take(pieces.indices)
        for piece in new.union(words):
            if len(piece) > LONG_WORD:
                del known[piece]
        # A text's pieces follow each other, so its ids are one stretch of the same buffer.
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[cuts.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), data]).cast(pa.binary())

    def decode(self, encoded: pa.Array) -> pa.Array:
        """The bytes that each sequence of ids stands for."""
        encoded = encoded.to_pylist()
        lengths = [len(ids) // 4 for ids in encoded]
        ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
        self.load("ids", [np.repeat(np.arange(len(encoded), dtype=np.int32), lengths),
                          np.arange(len(ids), dtype=np.int64), ids], ["doc", "pos", "id"])
        found = self.database.sql(DECODE).to_arrow_table()
        texts = dict(zip(found["doc"].to_pylist(), found["text"].to_pylist()))
        return pa.array([texts.get(doc, "").encode("latin-1") for doc in range(len(encoded))], pa.binary())


@lru_cache(maxsize=1)
def merger(path: str) -> WordMerger:
    """One merger for all tasks of a worker process, which share its words."""
    return WordMerger(path)


def _apply(batches: Iterator[pa.RecordBatch], ranks: str, action: str) -> Iterator[pa.RecordBatch]:
    apply = getattr(merger(ranks), action)
    for batch in small_batches(batches, BATCH_BYTES):
        values = batch["value"].fill_null("" if action == "encode" else b"")
        yield pa.RecordBatch.from_arrays([batch["row"], apply(values)], ["row", "value"])


def _mapped(docs: DataFrame, column: str, result: str, ranks: str, action: str) -> DataFrame:
    others = [name for name in docs.columns if name not in (column, result)]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(column).alias("value"))
    schema = StructType([rows.schema["row"], StructField("value", BinaryType())])
    return (rows.mapInArrow(partial(_apply, ranks=ranks, action=action), schema)
            .select(*(F.col("row")[name].alias(name) for name in others), F.col("value").alias(result)))


def encode(docs: DataFrame, ranks: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Encode every whole text by the ranks of a ``.tiktoken`` file.

    The text column gives way to ``ids_col``: the token ids as little-endian
    unsigned 32-bit numbers in one binary value. Strings of special tokens are
    ordinary text. A null text counts as empty, which has no ids; repeated rows
    are encoded each, and an empty table gives no rows.
    """
    return _mapped(docs, text_col, ids_col, ranks, "encode")


def decode(docs: DataFrame, ranks: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Turn ids as ``encode`` writes them back into the bytes of the text.

    The ids column gives way to ``bytes_col``. Null ids count as none.
    """
    return _mapped(docs, ids_col, bytes_col, ranks, "decode")
