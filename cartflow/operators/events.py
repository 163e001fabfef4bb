"""Parse, validate and classify shopper events.

A raw line is valid when it has exactly eleven comma-separated fields after trailing commas are
removed. Nothing is trimmed, unquoted or case-folded: a header line with eleven names is an event and
a trailing carriage return stays part of the event date. Lines with another field count go to a
quarantine frame with their reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions.lines import (
    decode_utf8,
    parse_price,
    parse_whole_number,
    split_fields,
    strip_byte_order_mark,
    strip_line_ending,
)
from cartflow.schema import EVENT_FIELDS, FIELD_COUNT, PRICE_TYPE

_PARTS = "_parts"
_TEXT = "_line"

TOPIC_KEY = ("kafka_partition", "kafka_offset")
SPOOL_KEY = ("file_name", "line_no")
EVENT_VALUE_COLUMNS = (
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


def _field(name: str) -> Column:
    return F.get(F.col(_PARTS), EVENT_FIELDS.index(name))


def _typed_fields() -> list[Column]:
    cols = []
    for name in EVENT_FIELDS:
        if name == "age":
            cols.append(parse_whole_number(_field(name)).alias(name))
        elif name == "price":
            cols.append(parse_price(_field(name)).alias(name))
        else:
            cols.append(_field(name).alias(name))
    return cols


def _split(lines: DataFrame, id_cols: tuple[str, ...], arrival: Column, text: Column) -> DataFrame:
    """Lines with their decoded text and fields, each computed once per line.

    The fields come out of a one-element ``explode``: a filter on them then stays above the
    generator, so the optimizer cannot copy the split into the filter (and below an exchange)
    and run it twice.
    """
    decoded = lines.select(*id_cols, arrival.alias("arrival_ts"), text.alias(_TEXT))
    return decoded.select("*", F.explode(F.array(split_fields(F.col(_TEXT)))).alias(_PARTS))


def _date_ok(strict_dates: bool) -> Column:
    """With strict dates, the date field must be a real calendar date written yyyy-MM-dd."""
    if not strict_dates:
        return F.lit(True)
    date = _field("event_date")
    return F.coalesce(
        date.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(date, "yyyy-MM-dd").isNotNull(), F.lit(False)
    )


def _events(split: DataFrame, id_cols: tuple[str, ...], strict_dates: bool = False) -> DataFrame:
    valid = (F.size(_PARTS) == FIELD_COUNT) & _date_ok(strict_dates)
    return split.where(valid).select(*id_cols, "arrival_ts", *_typed_fields())


def _rejects(split: DataFrame, id_cols: tuple[str, ...], strict_dates: bool = False) -> DataFrame:
    n_fields = F.size(_PARTS)
    counted = F.col(_PARTS).isNotNull() & (n_fields == FIELD_COUNT)
    reason = (
        F.when(F.col(_TEXT).isNull(), F.lit("null_value"))
        .when(~counted, F.lit("field_count"))
        .otherwise(F.lit("bad_date"))
    )
    return split.where(~F.coalesce(counted & _date_ok(strict_dates), F.lit(False))).select(
        *id_cols,
        F.col(_TEXT).alias("line"),
        F.when(F.col(_PARTS).isNotNull(), n_fields).cast("int").alias("n_fields"),
        reason.alias("reason"),
    )


def _split_topic(records: DataFrame) -> DataFrame:
    return _split(records, TOPIC_KEY, F.col("kafka_ts"), decode_utf8(F.col("value")))


def _split_spool(lines: DataFrame) -> DataFrame:
    text = strip_line_ending(F.col("line"))
    text = F.when(F.col("line_no") == 1, strip_byte_order_mark(text)).otherwise(text)
    return _split(lines, SPOOL_KEY, F.col("file_mtime"), text)


def parse_topic_records(records: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Typed events from topic records (kafka_partition, kafka_offset, kafka_ts, value).

    The value is decoded as UTF-8 with invalid bytes replaced, arrival_ts is the record time.
    Tombstones (null values) and lines without eleven fields give no row. With ``strict_dates``
    a line whose date is not a calendar date written yyyy-MM-dd (a header, '2026/09/04',
    '2026-9-4', a trailing space) is rejected too, which keeps junk out of date partitions.
    """
    return _events(_split_topic(records), TOPIC_KEY, strict_dates)


def rejected_topic_records(records: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Quarantine side of parse_topic_records: (kafka_partition, kafka_offset, line, n_fields, reason).

    reason is 'null_value', 'field_count' or, with ``strict_dates``, 'bad_date'.
    """
    return _rejects(_split_topic(records), TOPIC_KEY, strict_dates)


def parse_spool_lines(lines: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Typed events from log-file lines (file_name, line_no, line, file_mtime).

    One trailing carriage return is removed from every line and a byte-order mark from the first
    line of a file, as a text reader does; arrival_ts is the file's modification time.
    """
    return _events(_split_spool(lines), SPOOL_KEY, strict_dates)


def rejected_spool_lines(lines: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Quarantine side of parse_spool_lines: (file_name, line_no, line, n_fields, reason)."""
    return _rejects(_split_spool(lines), SPOOL_KEY, strict_dates)


def _classified(split: DataFrame, ids: list[Column]) -> DataFrame:
    valid = F.coalesce(F.size(_PARTS) == FIELD_COUNT, F.lit(False))
    n_fields = F.when(F.col(_PARTS).isNotNull(), F.size(_PARTS)).cast("int")
    reason = F.when(F.col(_TEXT).isNull(), F.lit("null_value")).otherwise(F.lit("field_count"))
    return split.select(
        *ids,
        "arrival_ts",
        *[F.when(valid, c).alias(name) for c, name in zip(_typed_fields(), EVENT_FIELDS)],
        F.when(~valid, F.col(_TEXT)).alias("line"),
        F.when(~valid, n_fields).alias("n_fields"),
        F.when(~valid, reason).alias("reason"),
        F.when(valid, F.lit("event")).otherwise(F.lit("rejected")).alias("status"),
    )


def classify_topic_records(records: DataFrame, tagged: bool = False) -> DataFrame:
    """Every record once, as an event or as a rejected line, from a single parse.

    Columns: the record's identity, arrival_ts, the typed event fields (null for rejected lines),
    line, n_fields and reason (null for events), and status 'event' or 'rejected'. The identity is
    (kafka_partition, kafka_offset), or with ``tagged`` (source 'topic', record
    '<partition>:<offset>') so that topic and log-file lines can share one table. Writing this
    partitioned by status gives the event table and its quarantine in one pass.
    """
    if tagged:
        record = F.concat_ws(":", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string"))
        ids = [F.lit("topic").alias("source"), record.alias("record")]
    else:
        ids = [F.col(c) for c in TOPIC_KEY]
    return _classified(_split_topic(records), ids)


def classify_spool_lines(lines: DataFrame, tagged: bool = False) -> DataFrame:
    """As classify_topic_records for log-file lines; tagged records are '<file_name>:<line_no>'."""
    if tagged:
        record = F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
        ids = [F.lit("spool").alias("source"), record.alias("record")]
    else:
        ids = [F.col(c) for c in SPOOL_KEY]
    return _classified(_split_spool(lines), ids)


def events_of(classified: DataFrame, id_cols: tuple[str, ...]) -> DataFrame:
    """The event rows of a classified frame, with the event columns."""
    return classified.where(F.col("status") == "event").select(*id_cols, "arrival_ts", *EVENT_FIELDS)


def rejects_of(classified: DataFrame, id_cols: tuple[str, ...]) -> DataFrame:
    """The quarantine rows of a classified frame: (ids, line, n_fields, reason)."""
    return classified.where(F.col("status") == "rejected").select(*id_cols, "line", "n_fields", "reason")


def unique_events(records: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Events of topic records and any log-file lines together, each once however often it was delivered.

    Deliveries are the same event when all eleven fields are equal as text. ``arrival_ts`` is the first
    arrival and ``deliveries`` their number.
    """
    delivered = event_lines(records)
    if lines is not None:
        delivered = delivered.unionByName(_whole(_split_spool(lines)))
    once = delivered.groupBy("line").agg(F.min("arrival_ts").alias("arrival_ts"), F.count(F.lit(1)).alias("deliveries"))
    return typed_lines(once, "deliveries")


def _whole(split: DataFrame) -> DataFrame:
    return split.where(F.size(_PARTS) == FIELD_COUNT).select(F.array_join(_PARTS, ",").alias("line"), "arrival_ts")


def event_lines(records: DataFrame) -> DataFrame:
    """The topic records that hold an event, as (line, arrival_ts); a line is its eleven fields as text."""
    return _whole(_split_topic(records))


def typed_lines(lines: DataFrame, *more: str) -> DataFrame:
    """The typed events of lines from :func:`event_lines`: (line, arrival_ts, ``more``, event fields)."""
    typed = _split(lines, ("line", *more), F.col("arrival_ts"), F.col("line"))
    return typed.select("line", "arrival_ts", *more, *_typed_fields())


def is_exact_purchase(behavior: Column) -> Column:
    """The purchase test of product unit counts: behaviour equals 'buy', case and spaces included."""
    return behavior == F.lit("buy")


def is_containing_purchase(behavior: Column) -> Column:
    """The purchase test of revenue and the ranking: behaviour contains 'buy', case-sensitive."""
    return behavior.contains("buy")


_PURCHASE_COLUMNS = ("arrival_ts", "event_date", "goods_id", "store_id", "behavior", "price")


def purchase_events_exact(events: DataFrame, id_cols: tuple[str, ...] = TOPIC_KEY) -> DataFrame:
    return events.where(is_exact_purchase(F.col("behavior"))).select(*id_cols, *_PURCHASE_COLUMNS)


def purchase_events_containing(events: DataFrame, id_cols: tuple[str, ...] = TOPIC_KEY) -> DataFrame:
    return events.where(is_containing_purchase(F.col("behavior"))).select(*id_cols, *_PURCHASE_COLUMNS)


def event_revenue(behavior: Column, price: Column) -> Column:
    """An event's revenue: its price when it is a purchase with a price, else 0.00."""
    return F.when(is_containing_purchase(behavior) & price.isNotNull(), price).otherwise(
        F.lit(0).cast(PRICE_TYPE)
    ).cast(PRICE_TYPE)


def event_revenue_rows(events: DataFrame, id_cols: tuple[str, ...] = TOPIC_KEY) -> DataFrame:
    """Per-event measures behind daily revenue and visits: revenue and one visit per event."""
    return events.select(
        *id_cols,
        "arrival_ts",
        "event_date",
        event_revenue(F.col("behavior"), F.col("price")).alias("revenue"),
        F.lit(1).alias("visits"),
    )


def encode_line(events: DataFrame) -> Column:
    """The raw 11-field line of an event; nulls become empty fields so the line keeps 10 commas.

    age is a plain integer and price has exactly two decimals with '-' for negatives, so parsing
    the line again returns the same field values.
    """
    parts = []
    for name in EVENT_FIELDS:
        c = F.col(name)
        if name == "age":
            c = c.cast("string")
        elif name == "price":
            c = c.cast(PRICE_TYPE).cast("string")
        parts.append(F.coalesce(c, F.lit("")))
    return F.concat_ws(",", *parts)


def encode_event_lines(events: DataFrame, id_cols: tuple[str, ...] = TOPIC_KEY) -> DataFrame:
    """(id, line, value): events written back as raw lines, value being the UTF-8 bytes."""
    return events.select(*id_cols, encode_line(events).alias("line")).withColumn(
        "value", F.encode(F.col("line"), "UTF-8")
    )
