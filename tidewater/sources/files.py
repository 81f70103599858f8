"""File sources: columnar scans across schema versions and text ingest that
keeps malformed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def scan_columnar(spark: SparkSession, path: str, fmt: str = "parquet",
                  merge_schema: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet or ORC files written under several schema versions as one
    table: columns missing from older files read as NULL.  Only additive,
    nullable changes are expected; a changed type fails the scan."""
    df = spark.read.format(fmt).option("mergeSchema", str(merge_schema).lower()).load(path)
    return df.select(*columns) if columns else df


def ingest_json_lines(spark: SparkSession, path: str, schema: T.StructType,
                      corrupt_col: str = "corrupt_record",
                      timestamp_format: str = ISO_TIMESTAMP) -> DataFrame:
    """Parse JSON-lines text with a declared schema (no inference).

    A line that is not one JSON object of the declared types is kept: its
    ``corrupt_col`` holds the raw line and every typed column is NULL (Spark
    would otherwise keep the fields it could parse, read a number as text and
    make several rows of an array).  Valid lines have ``corrupt_col`` NULL;
    empty lines are skipped.
    """
    full = T.StructType(schema.fields + [T.StructField(corrupt_col, T.StringType(), True)])
    lines = spark.read.text(path).where(F.trim("value") != "") \
        .select("value", F.try_parse_json("value").alias("_any"))
    kind = lambda part: F.coalesce(F.schema_of_variant(part), F.lit("VOID"))
    ok = kind(F.col("_any")).startswith("OBJECT")
    for field in schema.fields:
        if isinstance(field.dataType, T.StringType):
            ok &= kind(F.try_variant_get("_any", f"$.{field.name}", "variant")).isin("STRING", "VOID")
    parsed = lines.select("value", ok.alias("_ok"), F.from_json("value", full, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt_col,
        "timestampFormat": timestamp_format}).alias("_row"))
    good = F.col("_ok") & F.col(f"_row.{corrupt_col}").isNull()
    return parsed.select(*[F.when(good, F.col(f"_row.{f.name}")).alias(f.name) for f in schema.fields],
                         F.when(~good, F.col("value")).alias(corrupt_col))
