import re

import pytest

from carestar.llm import language_id, pseudonyms, quality_rules, secrets
from tests.llm.texts import EMPTY, SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {w for w in windows if windows.count(w) > 1} if len(words) < 2000 else set()
    covered = {i + k for i, w in enumerate(windows) if w in repeated for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def test_quality_counts_match_plain_python(spark):
    more = ["a b c a b c a b c", "x y z\nx y z\n\n x y z", "a a a a a", "# $ a|b <c>\n#", "a b c d a b c", "\n\n", "a b"]
    rows = documents() + [(100 + i, text, 0, "") for i, text in enumerate(more)]
    found = quality_rules.assess(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for r in found:
        expected = plain_counts(r["row"]["text"] or "")
        assert {name: r[name] for name in expected} == expected
        assert r["base_failed"] == (expected["n_words"] < 50 or 2 * expected["n_repeat_words"] > expected["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_running_text_is_kept_and_junk_is_not(spark):
    good = ("The river runs to the sea, and in winter it is cold enough that the ferry stays in the harbour. "
            "Anna wrote to her brother about this, for he had asked how people on the island get their bread. "
            "A small plane lands on the beach at noon with flour, letters and the doctor, who is always late. "
            "By evening the lamps are lit and nobody misses the boat.")
    texts = [good,
             "| ".join(f"cell{i} $ {i} %" for i in range(60)), "WORD!! " * 3 + " ".join(f"LOUD{i}!!" for i in range(80))]
    rows = [(i, text, 0, "") for i, text in enumerate(texts)]
    kept = {r["row"]["doc_id"]: r["kept"] for r in quality_rules.assess(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {0: True, 1: False, 2: False}


# The credentials below are made up for this test.
@pytest.mark.parametrize(("text", "spans"), [
    ("password = 'abc-123456' x", ["assign:0:22"]), ("token=token:abcdefgh", []), ("é API_KEY: secret1", ["assign:2:18"]),
    ("AKIA" + "A1" * 8, ["access:0:20"]), ("AKIA" + "A1" * 7, []), ("secret=" + "0a" * 12, ["assign:0:31", "hex:7:31"]),
    ("f" * 23, []), ("paſſword=abcdefgh", []), ("ghp_" + "Z" * 36, ["forge_token:0:40"])])
def test_secret_spans(text, spans):
    found = [(start, end, i, rule.kind) for i, rule in enumerate(secrets.RULES) for start, end in secrets.find(text, rule)]
    assert [f"{kind}:{start}:{end}" for start, end, i, kind in sorted(found, key=lambda x: (x[0], x[2]))] == spans


def test_ledger_scans_only_what_is_new(spark, tmp_path):
    # Made-up credentials.
    rows = documents() + [(50, "x password=abcdef1 y", 0, "p"), (51, "x password=abcdef1 y", 0, "q")]
    ledger = str(tmp_path / "ledger")
    first = secrets.scan(spark.createDataFrame(rows, SCHEMA), ledger).collect()
    assert len(first) == len(rows)
    assert {r["row"]["doc_id"] for r in first if r["spans"]} == {50, 51}
    entries = spark.read.parquet(ledger).count()
    assert entries == len({r[1] or "" for r in rows})
    secrets.scan(spark.createDataFrame(rows, SCHEMA), ledger).collect()
    assert spark.read.parquet(ledger).count() == entries
    newer = tuple(r._replace(version=2, min_length=3) if r.kind == "assign" else r for r in secrets.RULES)
    again = secrets.scan(spark.createDataFrame([*rows, (52, "token: abc", 0, "")], SCHEMA), ledger, rules=newer).collect()
    assert {r["row"]["doc_id"]: len(r["spans"]) for r in again if r["spans"]} == {50: 1, 51: 1, 52: 1}
    added = spark.read.parquet(ledger).where("size(rules) = 1")
    assert added.count() == entries and added.where("rules[0] <> 'assign:2'").isEmpty()


# Addresses and numbers below are made up for this test.
PERSONAL = [
    (1, "card 4491382641088554 or 4491-3826-4108-8554, not 4491382641088555; a.b.42@mail.example.org"),
    (2, "A.B.42@mail.example.org 10.20.30.40 +1 (504) 555-5272 born 1980-05-17, 5/17/1980 17.05.1980"),
    (3, "version 2.0 of 12:30, 1980-13-45 and 123456"), (4, None), (5, ""), (6, "4491382641088554 (504) 555-5272")]


def test_pseudonyms_keep_format_and_links(spark):
    docs = spark.createDataFrame(PERSONAL, "doc_id long, text string")
    new = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(docs, "key").collect()}
    shape = re.compile(r"^card (\d{16}) or (\d{4}-\d{4}-\d{4}-\d{4}), not 4491382641088555; (user-\w+@example.com)$")
    card, dashed, email = shape.match(new[1]).groups()
    assert card != "4491382641088554" and dashed.replace("-", "") == card
    digits = [int(c) for c in reversed(card)]
    assert sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    parts = re.match(r"^(\S+) (\d+\.\d+\.\d+\.\d+) \+1 \(\d{3}\) \d{3}-\d{4} born (\d{4})-(\d\d)-(\d\d), "
                     r"(\d\d)/(\d\d)/(\d{4}) (\d\d)\.(\d\d)\.(\d{4})$", new[2]).groups()
    assert parts[0] == email and parts[2:5] == (parts[7], parts[5], parts[6]) == (parts[10], parts[9], parts[8])
    assert new[3] == PERSONAL[2][1] and new[4] is None and new[5] == ""
    assert new[6].startswith(card)


def test_permutation_has_no_collisions(spark):
    from pyspark.sql import functions as F
    digits = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert digits.select(pseudonyms.permute_digits(F.col("d"), "k", "t").alias("p")).distinct().where("length(p) = 3").count() == 1000


def test_pseudonyms_of_odd_rows_keep_the_columns(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    assert sorted(map(str, pseudonyms.pseudonymise(docs, "k").collect())) == sorted(map(str, docs.collect()))
    assert pseudonyms.pseudonymise(spark.createDataFrame(EMPTY, SCHEMA), "k").collect() == []


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.fit(docs.where("doc_id % 4 <> 2"))
    held = language_id.identify(docs.where("doc_id % 4 = 2"), model)
    right = held.where("row.lang = lang_pred").count() / held.count()
    assert right > 0.97
    assert held.where("score < 0 or score > 1").isEmpty()
    odd = language_id.identify(spark.createDataFrame(documents(), SCHEMA), model).collect()
    assert len(odd) == len(documents())
    for r in odd:
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["row"]["text"] or ""))
    assert language_id.identify(spark.createDataFrame(EMPTY, SCHEMA), model).collect() == []


def test_documents_without_any_label(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None)], "doc_id int, text string, lang string")
    for labelled in (docs, docs.limit(0)):
        found = language_id.identify(docs, language_id.fit(labelled)).collect()
        assert {r["row"]["doc_id"]: (r["lang_pred"], r["score"]) for r in found} == {
            1: (None, 0.0), 2: ("und", 0.0), 3: ("und", 0.0)}
