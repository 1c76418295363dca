"""The whole pipeline over odd rows, one stage at a time."""

import corpus_pipeline
from tests.llm.texts import documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_id int, blob string"


def test_stages_keep_the_columns_and_every_clean_text(spark, tmp_path):
    rows = [(i, text, "en" if text and text.isascii() else None, "web", len(text or ""), n, b) for i, text, n, b in documents()]
    for number, part in enumerate((rows, [])):
        spark.createDataFrame(part, SCHEMA).write.parquet(f"{tmp_path}/{number}/documents.parquet")
        docs = spark.read.parquet(f"{tmp_path}/{number}/documents.parquet")
        columns, kept = docs.columns, []
        for step, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}/{step}")
            docs = spark.read.parquet(f"{tmp_path}/{number}/{step}")
            if step < len(corpus_pipeline.STAGES) - 1:
                assert docs.columns == columns
                kept.append([r["text"] for r in docs.select("text").collect()])
        if not part:
            assert kept == [[]] * 4 and docs.isEmpty()
            continue
        lettered = [r[1] for r in rows if r[1] and any(c.isalpha() for c in r[1])]
        assert sorted(kept[0]) == sorted(lettered)
        # Lower-casing is that of A-Z alone.
        folded = {text.encode().lower() for text in lettered}
        assert sorted(t.encode().lower() for t in kept[1]) == sorted(folded)
        assert set(kept[2]) <= set(kept[1]) and len(kept[3]) == len(kept[2])
        assert docs.select("doc_id", "sequence_id").distinct().count() >= len(kept[3]) - 1
        assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()
