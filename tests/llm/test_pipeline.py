from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import documents, prose

SHARED = "this long line stands at the end of many of the documents here"


def _tables(spark, folder: str, texts: list[str | None]) -> str:
    docs = documents(spark, texts).select("doc_id", "text", "lang", "source", F.length("text").alias("n_chars"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(500, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect(spark, scratch_dir):
    own = [f"{prose(i, 120)}\n{SHARED}" for i in range(8)]
    copy = own[3].replace(SHARED, "another end of the text")
    texts = [*own, copy, f"{prose(500, 40)} {prose(9, 100)}", "too short", None, ""]
    folder = _tables(spark, scratch_dir, texts)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).persist()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {x.doc_id: x for x in docs.collect()}
    assert set(kept["quality"]) == set(range(10))
    assert {i for i, x in kept["lines"].items() if SHARED in x.text} == {7}
    assert all(x.n_chars == len(x.text) for x in kept["lines"].values())
    assert set(kept["near_duplicates"]) == set(range(10)) - {8}
    assert set(kept["decontamination"]) == set(range(8))
    assert {x.doc_id for x in corpus_pipeline.run(spark, folder).collect()} == set(range(8))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_nothing_to_keep(spark, scratch_dir, texts):
    assert corpus_pipeline.run(spark, _tables(spark, scratch_dir, texts)).count() == 0
