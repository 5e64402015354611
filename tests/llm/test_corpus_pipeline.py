"""The stages of the corpus pipeline, one after another. All texts are made up."""
from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from quarry.llm import tables


def made_up_text(language: str, seed: int, n: int = 80) -> str:
    return " ".join(f"{language}{x}{language[::-1]}" for x in np.random.default_rng(seed).integers(100, 900, n))


def test_stages_keep_what_they_should(spark, tmp_path):
    own = (1, 2.5, "x", None)
    rows = [(i, made_up_text(lang, i), lang, source, *own) for i, lang, source in ((i, ("kilo", "sefa")[i % 2], ("a", None)[i % 5 == 0]) for i in range(40))]
    passage = made_up_text("kilo", 999, 40)
    rows += [(50, rows[3][1], "sefa", "a", *own), (50, made_up_text("sefa", 77), "sefa", "a", *own), (51, None, "kilo", "a", *own), (52, "", None, "a", *own),
             (53, f"{made_up_text('kilo', 78)} {passage} {made_up_text('kilo', 79)}", "kilo", "a", *own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copy int, rate double, place string, rate_source long")
    data = str(tmp_path)
    docs.write.parquet(f"{data}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{data}/benchmark.parquet")

    results = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = tables.written(stage(spark, docs, data), "stage")
        assert docs.columns[4:] == ["copy", "rate", "place", "rate_source"]
        results[name] = docs.collect()
    ids = {name: sorted(r.doc_id for r in found) for name, found in results.items()}
    assert ids["language"] == [*range(40), 50, 50, 53]
    assert ids["near duplicates"] == [*range(40), 50, 53]
    assert [r.text for r in results["near duplicates"] if r.doc_id == 50] == [made_up_text("sefa", 77)]
    assert ids["benchmark leaks"] == [*range(40), 50]
    assert results["source mix"] and set(results["source mix"]) <= set(results["benchmark leaks"])
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder, so no token files are written")
    written = corpus_pipeline.STAGES[4][1](spark, docs, data).collect()
    assert sorted(r.doc_id for r in written) == ids["source mix"]


def test_stages_get_long_texts_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    texts = spark.range(0, 400, 1, 1).selectExpr("id AS doc_id", "repeat('made up ', 10000) AS text", "'x' AS lang", "'y' AS source")
    corpus_pipeline.mix_sources(spark, texts, "")
    assert max(r.size for r in texts.mapInArrow(sizes, "size long").collect()) < 8 << 20
