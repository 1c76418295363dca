import os
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carestar.llm import byte_bpe, packing, tokens
from tests.llm.texts import EMPTY, SCHEMA, documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
JSON = os.path.join(FOLDER, "byte_bpe_50k.json")
TEXT = st.text(st.one_of(st.sampled_from(" \n\t\r\0'sdABé1漢  \x1c\x85aaaa"), st.characters(codec="utf-8")))


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("reference", pat_str=tokens.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks=tokens.read_ranks(RANKS))


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(TEXT, min_size=1, max_size=20))
def test_merging_in_sql_equals_the_library(reference, texts):
    merger = byte_bpe.merger(RANKS)
    encoded = merger.encode(pa.array(texts, pa.string()))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()] == [reference.encode_ordinary(t) for t in texts]
    assert merger.decode(encoded).to_pylist() == [t.encode() for t in texts]


@pytest.mark.parametrize("word", ["a" * 3001, "ab" * 900, "=" * 4000, " " * 5000 + "x", "vielleichtdochnicht" * 40])
def test_very_long_words(reference, word):
    ids = np.frombuffer(byte_bpe.merger(RANKS).encode(pa.array([word]))[0].as_py(), "<u4").tolist()
    assert ids == reference.encode_ordinary(word)


def test_known_words_are_looked_up_not_gone_through(reference):
    class Known(dict):
        def keys(self):
            raise AssertionError("all known words were read")

    merger = byte_bpe.WordMerger(RANKS)
    merger.known = Known()
    for text in ["some words, some more", "some words are known"]:
        assert np.frombuffer(merger.encode(pa.array([text]))[0].as_py(), "<u4").tolist() == reference.encode_ordinary(text)


def test_encoding_and_decoding_rows(spark, reference):
    rows = documents()
    encoded = byte_bpe.encode(spark.createDataFrame(rows, SCHEMA), RANKS)
    assert encoded.columns == ["doc_id", "row_id", "blob", "ids"]
    decoded = byte_bpe.decode(encoded.withColumn("kept", encoded["ids"]), RANKS).collect()
    assert sorted(bytes(r["decoded"]) for r in decoded) == sorted((r[1] or "").encode() for r in rows)
    for r in decoded:
        assert np.frombuffer(bytes(r["kept"]), "<u4").tolist() == reference.encode_ordinary(bytes(r["decoded"]).decode())
    assert byte_bpe.encode(spark.createDataFrame(EMPTY, SCHEMA), RANKS).collect() == []


def test_json_vocabulary_gives_the_ids_of_its_own_library():
    library = Tokenizer.from_file(JSON)
    texts = [r[1] or "" for r in documents()] + ["a <|endoftext|> b", "don't  stop\n\n now"]
    encoding = tokens.load_encoding(JSON)
    assert [encoding.encode(t, allowed_special="all") for t in texts] == \
        [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_packing_places_each_token_once(spark):
    rows = [(i, r[1]) for i, r in enumerate(documents() * 5)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2), JSON).collect()
    encoding = tokens.load_encoding(JSON)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
        assert p["length"] == len(p["ids"]) > 0
        assert p["ids_crc32"] == crc32(np.array(p["ids"], "<u4").tobytes())
    for doc_id, text in rows:
        found = sorted(by_doc[doc_id], key=lambda p: p["start"])
        ids = [i for p in found for i in p["ids"]]
        assert ids == [*encoding.encode(text or "", allowed_special="all"), 0]
        assert [p["start"] for p in found] == [sum(q["length"] for q in found[:k]) for k in range(len(found))]
        assert {p["doc_tokens"] for p in found} == {len(ids)}
    for sequence in by_sequence.values():
        end = 0
        for p in sorted(sequence, key=lambda p: p["offset"]):
            assert p["offset"] == end
            end += p["length"]
        assert end <= 1024
    used = sum(p["length"] for p in pieces)
    assert used > 0.97 * 1024 * (len(by_sequence) - 2)


def test_packing_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame(EMPTY, SCHEMA), JSON).collect() == []
