"""Token alignment against a comparison of all token pairs."""

import gc
import os
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carestar.llm import alignment
from carestar.llm.rows import stored
from carestar.llm.tokens import _printable_bytes
from tests.llm.texts import EMPTY, SCHEMA, documents

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["The cat's tokenisation of   spaces\tand\nlines, isn't it?", "internationalisation 12345,67 naïve café", "é漢字 \U0001F600ab",
         "<|endoftext|> and <s> are plain here", "has a ▁ of its own", " leading and trailing ", "aaaaaaaa aaaaaaaa a", "x"]


def spans(ids, pieces):
    end = 0
    for i, piece in zip(ids, pieces):
        yield i, end, end + len(piece)
        end += len(piece)


def plain(rows):
    """Counts and groups of each row, by comparing every pair of tokens."""
    a_side, b_side, to_byte = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1]), _printable_bytes()
    a_side.encode_special_tokens = True
    aligned = []
    for key, text in rows:
        whole = f" {text}".encode()
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text or "")
        a_bytes = [bytes(to_byte[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:-1], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(b_side.id_to_piece, b))]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            a, b = [], []
        a, b = list(spans(a, a_bytes)), list(spans(b, b_bytes))
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b))
                  for low, high in zip([0, *ends], ends)]
        links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        aligned.append((key, len(a), len(b), groups, links))
    docs = Counter(pair for *_, links in aligned for pair in set(links))
    best = defaultdict(int)
    for (i, _), n in docs.items():
        best[i] = max(best[i], n)
    return [(key, n_a, n_b, len(groups), len(links), sum(docs[p] == best[p[0]] for p in links), sum(docs[p] for p in links), ";".join(groups))
            for key, n_a, n_b, groups, links in aligned]


def key(row):
    return tuple((value is not None, value) for value in row)


@pytest.mark.parametrize("bound", [40, 4_000_000])
def test_counts_and_groups_are_those_of_all_pairs(spark, monkeypatch, bound):
    rows = [(i, text) for i, text in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = alignment.align(docs, *FILES, keep_groups=True, chunk_bytes=bound)
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows))


def test_odd_rows_and_digests(spark):
    rows = [row for row in documents() if row[1] is None or len(row[1]) < 2000]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("chunk", F.lit("x")).withColumn("pairs", F.lit("x"))
    expected = [(*row[:-1], row[-1] and sha256(row[-1].encode()).hexdigest()) for row in plain([row[:2] for row in rows])]
    assert sorted(map(tuple, alignment.align(docs, *FILES).collect()), key=key) == sorted(expected, key=key)


def test_long_texts(spark):
    docs = spark.createDataFrame([row for row in documents() if row[1] and len(row[1]) > 20_000], SCHEMA)
    rows = alignment.align(docs, *FILES).collect()
    assert len(rows) == docs.count() and all(r.n_groups and r.n_links >= max(r.n_a, r.n_b) for r in rows)


def test_aligned_texts_leave_nothing_behind():
    aligner = alignment._aligner(*FILES)
    gc.collect()
    gc.disable()
    try:
        alignment._align_chunk(aligner, TEXTS, False)
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_an_empty_table(spark):
    assert alignment.align(spark.createDataFrame(EMPTY, SCHEMA), *FILES).collect() == []


def test_large_rows_are_stored_a_few_at_a_time(spark):
    # Digests, as sizes are those of compressed pages.
    rows = spark.range(0, 60, 1, 1).select(F.expr("array_join(transform(sequence(1, 15000), i -> sha2(id || '-' || i, 256)), '')").alias("text"))
    [path] = stored(rows, "large", large_rows=True).inputFiles()
    file = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert file.num_rows == 60
    assert all(file.row_group(i).total_byte_size < 40_000_000 for i in range(file.num_row_groups))
