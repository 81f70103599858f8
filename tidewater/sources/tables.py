"""Declared schemas of the raw (ODS) inputs and a reader for them.

Text and stream sources never infer a schema; they use these declarations.
Columnar reads are checked against them so a producer changing a type is
caught at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Sum of decimal(18,2): Spark widens a decimal sum by ten digits.
MONEY_SUM = T.DecimalType(28, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRACK_LOGS = _schema(
    ("log_id", T.StringType()), ("event_time", T.TimestampType()),
    ("arrival_time", T.TimestampType()), ("member_id", T.LongType()),
    ("device_id", T.StringType()), ("event_name", T.StringType()),
    ("page_url", T.StringType()), ("sku_id", T.LongType()),
    ("event_value", T.DoubleType()), ("props", T.StringType()),
    ("platform", T.StringType()), ("app_version", T.StringType()),
    ("client_ip", T.StringType()), ("dt", T.StringType()),
)

TRADE_ORDERS = _schema(
    ("order_id", T.LongType()), ("order_no", T.StringType()),
    ("member_id", T.LongType()), ("shop_id", T.LongType()),
    ("area_code", T.IntegerType()), ("order_status", T.StringType()),
    ("total_amount", MONEY), ("discount_amount", MONEY),
    ("freight_amount", MONEY), ("pay_amount", MONEY),
    ("created_at", T.TimestampType()), ("paid_at", T.TimestampType()),
    ("updated_at", T.TimestampType()), ("remark", T.StringType()),
    ("extract_dt", T.StringType()),
)

ORDER_DETAILS = _schema(
    ("detail_id", T.LongType()), ("order_id", T.LongType()),
    ("line_no", T.IntegerType()), ("sku_id", T.LongType()),
    ("quantity", T.IntegerType()), ("unit_price", MONEY),
    ("discount_amount", MONEY), ("line_amount", MONEY),
    ("created_at", T.TimestampType()),
)

PAY_FLOWS = _schema(
    ("pay_id", T.LongType()), ("order_id", T.LongType()),
    ("member_id", T.LongType()), ("pay_channel", T.StringType()),
    ("pay_amount", MONEY), ("pay_status", T.StringType()),
    ("created_at", T.TimestampType()), ("callback_time", T.TimestampType()),
)

MEMBER_PROFILES = _schema(
    ("member_id", T.LongType()), ("nickname", T.StringType()),
    ("gender", T.StringType()), ("birthday", T.DateType()),
    ("mobile_masked", T.StringType()), ("area_code", T.IntegerType()),
    ("member_level", T.StringType()), ("register_channel", T.StringType()),
    ("register_time", T.TimestampType()), ("updated_at", T.TimestampType()),
)

MEMBER_CHANGES = _schema(
    ("binlog_offset", T.LongType()), ("member_id", T.LongType()),
    ("op", T.StringType()), ("change_time", T.TimestampType()),
    ("member_level", T.StringType()), ("area_code", T.IntegerType()),
    ("nickname", T.StringType()),
)

SKU_CATALOG = _schema(
    ("sku_id", T.LongType()), ("spu_id", T.LongType()),
    ("sku_name", T.StringType()), ("category_path", T.StringType()),
    ("brand", T.StringType()), ("list_price", MONEY),
    ("sku_status", T.StringType()), ("created_at", T.TimestampType()),
)

SKU_CHANGES = _schema(
    ("binlog_offset", T.LongType()), ("sku_id", T.LongType()),
    ("op", T.StringType()), ("change_time", T.TimestampType()),
    ("list_price", MONEY), ("sku_status", T.StringType()),
)

AREA_CODES = _schema(
    ("area_code", T.IntegerType()), ("area_name", T.StringType()),
    ("parent_code", T.IntegerType()), ("area_level", T.ByteType()),
)

SERVICE_LOGS = _schema(
    ("file_name", T.StringType()), ("host", T.StringType()),
    ("service", T.StringType()), ("line_no", T.LongType()),
    ("line", T.StringType()),
)

TABLE_LINEAGE = _schema(
    ("src_table", T.StringType()), ("dst_table", T.StringType()),
    ("job_name", T.StringType()), ("updated_at", T.TimestampType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "track_logs": TRACK_LOGS,
    "trade_orders": TRADE_ORDERS,
    "order_details": ORDER_DETAILS,
    "pay_flows": PAY_FLOWS,
    "member_profiles": MEMBER_PROFILES,
    "member_changes": MEMBER_CHANGES,
    "sku_catalog": SKU_CATALOG,
    "sku_changes": SKU_CHANGES,
    "area_codes": AREA_CODES,
    "service_logs": SERVICE_LOGS,
    "table_lineage": TABLE_LINEAGE,
}


def table_path(base: str, name: str) -> str:
    """Location of raw table ``name`` inside the landing folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` from the landing folder ``base`` as Parquet.

    Declared tables are read with their declared schema, so column pruning and
    filter pushdown reach the Parquet scan and a drifted type fails fast.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))
