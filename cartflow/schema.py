"""Schemas of the raw inputs, the typed event table and the six daily serving tables.

Keys are text everywhere, dates included: an event date is an opaque label copied from the line,
never parsed, so odd spellings such as ``2026/07/04`` stay distinct keys.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field order of one raw event line: eleven comma-separated fields, no header, no quoting.
EVENT_FIELDS = (
    "rowkey",
    "username",
    "age",
    "sex",
    "goods_id",
    "price",
    "store_id",
    "behavior",
    "phone",
    "email",
    "event_date",
)
FIELD_COUNT = len(EVENT_FIELDS)

# The five behaviours the dashboard knows, in its display order.
KNOWN_BEHAVIORS = ("pv", "buy", "cart", "fav", "scan")

PRICE_TYPE = T.DecimalType(18, 2)
MONEY_SUM_TYPE = T.DecimalType(28, 2)

TOPIC_RECORD = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("record_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

SPOOL_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("file_mtime", T.TimestampType()),
    ]
)

# Typed event columns that follow the source identity columns.
EVENT_COLUMNS = T.StructType(
    [
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("rowkey", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("goods_id", T.StringType()),
        T.StructField("price", PRICE_TYPE),
        T.StructField("store_id", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("event_date", T.StringType()),
    ]
)

# The six serving tables as the dashboard reads them: text keys, DOUBLE measures.
DAILY_TABLES = {
    "daily_behavior": (("event_date", "behavior"), "events"),
    "daily_goods": (("event_date", "goods_id"), "units"),
    "daily_store_revenue": (("event_date", "store_id"), "revenue"),
    "daily_store_visits": (("event_date", "store_id"), "visits"),
    "daily_revenue": (("event_date",), "revenue"),
    "daily_visits": (("event_date",), "visits"),
}


def daily_table_schema(name: str) -> T.StructType:
    keys, measure = DAILY_TABLES[name]
    return T.StructType(
        [T.StructField(k, T.StringType()) for k in keys] + [T.StructField(measure, T.DoubleType())]
    )
