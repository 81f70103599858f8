"""The corpus pipeline over a whole small table."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_what_they_should(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    columns, folder = docs.columns, corpus_pipeline.session.run_folder(spark, "pipeline-test")
    sizes = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf_small).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        sizes.append(docs.count())
        assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > sizes[4] == sizes[5] > 0
