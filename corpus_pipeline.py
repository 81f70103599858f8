"""From raw documents to token shards: quality, near copies, benchmark
passages, mixture, training order.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater import session
from tidewater.llm import decontaminate, jaccard_join, mixing, quality, token_shards
from tidewater.llm.queries import VOCABULARY


def drop_bad_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    session.configure(spark)
    return quality.good_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each class of similar ones."""
    session.configure(spark)
    return jaccard_join.one_per_class(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    session.configure(spark)
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target weights."""
    session.configure(spark)
    return mixing.sample_mixture(docs)


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token shards; one row per document with its place."""
    session.configure(spark)
    return token_shards.materialised(docs, f"{session.run_folder(spark, 'token-shards')}/shards",
                                     os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality classifier", drop_bad_texts),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing to target weights", draw_mixture),
    ("token shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from ``<sf_dir>/documents.parquet``; the result of
    each is kept as Parquet in the shared folder."""
    session.configure(spark)
    folder = session.run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
