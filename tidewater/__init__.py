"""tidewater: a Spark-native retail data warehouse.

Raw (ODS) tracking, order, payment and member extracts are cleaned into facts
and dimensions (DWD, DIM), summarised (DWS) and served (ADS) as DataFrame and
Spark SQL jobs.  Latency-sensitive metrics are kept as mergeable partial state:
a batch view over history before a cutoff, a Structured Streaming view from the
cutoff on, and a serving merge of the two.

Sub-packages:

* ``sources``    readers and writers: Parquet tables, text ingest, catalog
                 tables, partition overwrite and compaction, JDBC.
* ``functions``  column expressions shared by every job (name cleaning,
                 event time validation, money rounding, JSON fields).
* ``operators``  reusable DataFrame operators (latest version per key, type-2
                 history, as-of and interval joins, rollups, sketches, graph
                 reachability, calendars).
* ``plans``      the warehouse jobs, one function per published dataset.
* ``streaming``  Structured Streaming jobs and the helpers that run them.
"""

__all__ = ["session"]
