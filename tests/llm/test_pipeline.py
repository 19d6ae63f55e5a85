"""The whole corpus pipeline over the small stored tables."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_keep_columns_and_drop_repeats(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, folder).cache()
        assert docs.columns == columns, name
        assert 0.5 * before < docs.count() <= before
        assert docs.where("text is not null and n_chars != length(text)").count() == 0 or name == "toxicity"
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_a_repeated_line_outlives_its_last_near_duplicate(spark):
    line = "this long line stands in every one of the documents and must be kept in one of them"
    rows = [(k, f"{prose(k % 7, 400)}.\n{line}") for k in range(8)]  # the last is a copy of the first
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for step in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates):
        docs = step(spark, docs, "").cache()
    left = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(left) == [1, 2, 3, 4, 5, 6, 7] and [k for k, text in left.items() if line in text] == [7]
