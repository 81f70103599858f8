"""Operations jobs: service log summaries and lineage impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import session
from tidewater.operators.graph import roots_from, shortest_distances
from tidewater.sources.tables import read_table

# Line shapes of the cluster services' log files.
_TS = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
START_LINE = rf"^({_TS}): Starting .+$"
LOG_LINE = rf"^({_TS}),\d{{3}} ([A-Za-z]+)(\s|$)"
SESSION_PREFIX = "Session ID = "
NOTICE_PREFIX = "SLF4J:"


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``kind`` (start, session, notice, log, stack, other), ``line_day``
    (date of a start or log line) and ``level`` (of a log line)."""
    l_ = F.col(line)
    is_start = l_.rlike(START_LINE)
    is_log = l_.rlike(LOG_LINE)
    kind = (F.when(is_start, "start")
             .when(l_.startswith(SESSION_PREFIX), "session")
             .when(l_.startswith(NOTICE_PREFIX), "notice")
             .when(is_log, "log")
             .when(l_.startswith("\t"), "stack")
             .otherwise("other"))
    # A line may name a day that does not exist, such as 30 February.
    day = F.when(kind.isin("start", "log"), F.substring(l_, 1, 10).try_cast("date"))
    level = F.when(kind == "log", F.regexp_extract(l_, LOG_LINE, 2))
    return lines.withColumn("kind", kind).withColumn("line_day", day).withColumn("level", level)


def summarize_service_logs(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """Per (service, day): files, lines and line counts by kind.  A file's day
    is the date of its first start line in ``order``, else of its first log line."""
    c = classify_lines(lines)
    k = F.col("kind")
    per_file = c.groupBy("file_name", "service").agg(
        F.count("*").alias("n_lines"),
        F.count_if(k == "start").alias("n_starts"),
        F.count_if(k == "session").alias("n_sessions"),
        F.count_if(k == "notice").alias("n_notices"),
        F.count_if((k == "log") & (F.col("level") == "ERROR")).alias("n_errors"),
        F.count_if(k == "other").alias("n_other"),
        F.min_by(F.when(k == "start", F.col("line_day")),
                 F.when(k == "start", F.col(order))).alias("_start_day"),
        F.min_by(F.when(k == "log", F.col("line_day")),
                 F.when(k == "log", F.col(order))).alias("_log_day"))
    day = F.coalesce("_start_day", "_log_day")
    return per_file.groupBy("service", day.alias("day")).agg(
        F.count("*").alias("n_files"),
        *[F.sum(n).cast("bigint").alias(n) for n in
          ["n_lines", "n_starts", "n_sessions", "n_notices", "n_errors", "n_other"]])


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path/service=<s>/file_name=<f>/`` as
    ``service, file_name, line, position``.

    Large files are read in several tasks.  ``position`` puts a file's lines in
    order: first by where a task began to read, then by the order in which it read.
    """
    return spark.read.schema("line string, service string, file_name string") \
                .option("lineSep", "\n").text(path).select(
        "service", "file_name", "line",
        F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
         .alias("position"))


def service_log_summary(spark: SparkSession, path: str) -> DataFrame:
    """Summary of the service log files under ``path``."""
    session.configure(spark)
    return summarize_service_logs(read_log_files(spark, path), "position")


def lineage_impact(spark: SparkSession, base: str, roots: list[str] | None = None,
                   root_prefix: str = "ods_") -> DataFrame:
    """Every table downstream of each root with its shortest edge distance."""
    session.configure(spark)
    edges = read_table(spark, base, "table_lineage").select("src_table", "dst_table")
    r = roots_from(edges, "src_table", prefix=root_prefix, names=roots)
    d = shortest_distances(edges, r, "src_table", "dst_table")
    return d.select("root", F.col("node").alias("table_name"), F.col("distance").cast("int"))
