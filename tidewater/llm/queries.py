"""The operators of this package applied to whole tables.

Every function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import session
from tidewater.llm import (decontaminate, exact_dedup, fill_in_middle, jaccard_join, language, licences, mixing,
                           personal_data, quality, simhash, token_shards, warc)

#: The vocabulary file used where none is given, in the folder ``TOKENIZER_DIR``.
VOCABULARY = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    session.configure(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict spans,
    and all selected spans."""
    return personal_data.personal_data(_table(spark, sf_dir, "documents"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items of which a document holds a passage, and whether it is
    free of them."""
    docs, items = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark")
    return decontaminate.contaminated(docs, items).withColumn("kept", F.size("items") == 0)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of links of every document in the similarity join."""
    return jaccard_join.similar_texts(_table(spark, sf_dir, "documents")) \
                       .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def corpus_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document and every web page."""
    return language.languages_of_corpus(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "pages"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that a document is good text, and whether it stays."""
    return quality.scored(_table(spark, sf_dir, "documents"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group, size of the group and the row that stays for every document."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents"))


def training_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards and return where each one lies."""
    docs = _table(spark, sf_dir, "documents")
    return token_shards.materialised(docs, f"{session.run_folder(spark, 'token-shards')}/shards",
                                     os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampling probability of every document, and whether it is drawn."""
    return mixing.sampling(_table(spark, sf_dir, "documents"))


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to WARC archives and describe the records read back:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    folder = f"{session.run_folder(spark, 'archives')}/warc"
    warc.write_archives(_table(spark, sf_dir, "pages"), folder, "2024-03-01T00:00:00Z")
    return warc.read_archives(spark, folder).where("record_type <> 'gap'").select(
        warc.page_key("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_key("refers_to").alias("refers_to"))


def licence_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases, labels and reuse grade of every document."""
    return licences.scan_licences(_table(spark, sf_dir, "documents"))


def fill_in_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill-in-the-middle example of every document, as cuts and digests of the
    example and of the text restored from it."""
    made = fill_in_middle.examples(_table(spark, sf_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256"))


def fingerprint_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it is in."""
    return simhash.near_copies(_table(spark, sf_dir, "documents"))
