"""SQL statements (DuckDB dialect) that state what the jobs return.

The tests run these statements over the same Parquet tables, registered as views under their table
names, and compare the rows with the Spark jobs. They are written for clarity, not speed: one
statement per result, each parsing the raw records again.

DuckDB cannot decode invalid UTF-8, so for such records the statements rebuild the text from the
escaped bytes: valid sequences are kept and every other byte above 0x7F becomes U+FFFD. A truncated
multi-byte prefix gives one U+FFFD per byte here, where the jobs give one per prefix.
"""

from __future__ import annotations

# DuckDB's text form of a blob keeps printable ASCII and escapes every other byte as \xNN. Valid
# UTF-8 sequences are turned into %XX escapes, stray bytes above 0x7F into the escaped U+FFFD, and
# url_decode then yields the repaired text.
_VALID_SEQUENCES = [
    (r"\\x(F0)\\x([9AB][0-9A-F])\\x([89AB][0-9A-F])\\x([89AB][0-9A-F])", r"%\1%\2%\3%\4"),
    (r"\\x(F[1-3])\\x([89AB][0-9A-F])\\x([89AB][0-9A-F])\\x([89AB][0-9A-F])", r"%\1%\2%\3%\4"),
    (r"\\x(F4)\\x(8[0-9A-F])\\x([89AB][0-9A-F])\\x([89AB][0-9A-F])", r"%\1%\2%\3%\4"),
    (r"\\x(E0)\\x([AB][0-9A-F])\\x([89AB][0-9A-F])", r"%\1%\2%\3"),
    (r"\\x(E[1-9A-CEF])\\x([89AB][0-9A-F])\\x([89AB][0-9A-F])", r"%\1%\2%\3"),
    (r"\\x(ED)\\x([89][0-9A-F])\\x([89AB][0-9A-F])", r"%\1%\2%\3"),
    (r"\\x(C[2-9A-F]|D[0-9A-F])\\x([89AB][0-9A-F])", r"%\1%\2"),
    (r"\\x([0-7][0-9A-F])", r"%\1"),
    (r"\\x[89A-F][0-9A-F]", "%EF%BF%BD"),
]


def _repaired_text(blob: str) -> str:
    expr = f"replace(replace(CAST({blob} AS VARCHAR), '%', '%25'), '+', '%2B')"
    for pattern, replacement in _VALID_SEQUENCES:
        expr = f"regexp_replace({expr}, '{pattern}', '{replacement}', 'g')"
    return f"url_decode({expr})"


# Lines of the topic decoded to text, one row per record.
_TOPIC_TEXT = f"""
topic_text AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         CASE WHEN value IS NULL THEN NULL
              ELSE coalesce(try(decode(value)), {_repaired_text("value")})
         END AS line
  FROM topic_records
)"""

# Lines of the log files after a reader's clean-up: BOM off line 1, one trailing CR off every line.
_SPOOL_TEXT = r"""
spool_text AS (
  SELECT file_name, line_no, file_mtime,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS line
  FROM spool_lines
)"""


def _split(source: str, ids: str, ts: str) -> str:
    return rf"""
{source}_split AS (
  SELECT {ids}, CAST({ts} AS TIMESTAMP) AS arrival_ts, line,
         CASE WHEN line IS NULL THEN NULL
              WHEN regexp_replace(line, ',+$', '') = '' THEN []
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS parts
  FROM {source}_text
),
{source}_events AS (
  SELECT {ids}, arrival_ts,
         parts[1] AS rowkey, parts[2] AS username,
         CASE WHEN regexp_full_match(parts[3], '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(regexp_replace(parts[3], '^\s+|\s+$', '', 'g') AS INTEGER) END AS age,
         parts[4] AS sex, parts[5] AS goods_id,
         CASE WHEN regexp_full_match(parts[6], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(parts[6], '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS price,
         parts[7] AS store_id, parts[8] AS behavior, parts[9] AS phone, parts[10] AS email,
         parts[11] AS event_date
  FROM {source}_split
  WHERE len(parts) = 11
)"""


_TOPIC_IDS = "kafka_partition, kafka_offset"
_SPOOL_IDS = "file_name, line_no"

# Typed events of the topic: CTEs topic_text, topic_split, topic_events.
TOPIC_EVENTS_CTE = "WITH " + _TOPIC_TEXT + "," + _split("topic", _TOPIC_IDS, "kafka_ts")
SPOOL_EVENTS_CTE = "WITH " + _SPOOL_TEXT + "," + _split("spool", _SPOOL_IDS, "file_mtime")

_WINDOWED = """,
windowed AS (
  SELECT *, time_bucket(INTERVAL 1 minute, arrival_ts) AS window_start FROM topic_events
)"""


def _with_events(body: str, windowed: bool = False) -> str:
    return TOPIC_EVENTS_CTE + (_WINDOWED if windowed else "") + "\n" + body


PARSE_EVENT_LINES_SQL = _with_events(
    "SELECT kafka_partition, kafka_offset, arrival_ts, rowkey, username, age, sex, goods_id, price, store_id, "
    "behavior, phone, email, event_date FROM topic_events"
)

REJECTED_EVENT_LINES_SQL = _with_events(
    """SELECT kafka_partition, kafka_offset, line,
              CAST(len(parts) AS INTEGER) AS n_fields,
              CASE WHEN line IS NULL THEN 'null_value' ELSE 'field_count' END AS reason
       FROM topic_split WHERE parts IS NULL OR len(parts) <> 11"""
)

INGEST_SPOOL_EVENTS_SQL = (
    SPOOL_EVENTS_CTE
    + "\nSELECT file_name, line_no, arrival_ts, rowkey, username, age, sex, goods_id, price, store_id, "
    "behavior, phone, email, event_date FROM spool_events"
)

REJECTED_SPOOL_LINES_SQL = (
    SPOOL_EVENTS_CTE
    + """
SELECT file_name, line_no, line, CAST(len(parts) AS INTEGER) AS n_fields, 'field_count' AS reason
FROM spool_split WHERE len(parts) <> 11"""
)

PURCHASE_EVENTS_EXACT_SQL = _with_events(
    "SELECT kafka_partition, kafka_offset, arrival_ts, event_date, goods_id, store_id, behavior, price "
    "FROM topic_events WHERE behavior = 'buy'"
)

PURCHASE_EVENTS_CONTAINING_SQL = _with_events(
    "SELECT kafka_partition, kafka_offset, arrival_ts, event_date, goods_id, store_id, behavior, price "
    "FROM topic_events WHERE contains(behavior, 'buy')"
)

_REVENUE = "CASE WHEN contains(behavior, 'buy') AND price IS NOT NULL THEN price ELSE CAST(0 AS DECIMAL(18,2)) END"

EVENT_REVENUE_ROWS_SQL = _with_events(
    f"SELECT kafka_partition, kafka_offset, arrival_ts, event_date, {_REVENUE} AS revenue, 1 AS visits FROM topic_events"
)

EVENT_MINUTE_WINDOWS_SQL = _with_events(
    "SELECT kafka_partition, kafka_offset, event_date, window_start, window_start + INTERVAL 1 minute AS window_end "
    "FROM windowed",
    windowed=True,
)

ENCODE_EVENT_LINES_SQL = _with_events(
    """SELECT kafka_partition, kafka_offset, line, encode(line) AS value FROM (
         SELECT kafka_partition, kafka_offset,
                concat_ws(',', coalesce(rowkey, ''), coalesce(username, ''), coalesce(CAST(age AS VARCHAR), ''),
                          coalesce(sex, ''), coalesce(goods_id, ''), coalesce(CAST(price AS VARCHAR), ''),
                          coalesce(store_id, ''), coalesce(behavior, ''), coalesce(phone, ''),
                          coalesce(email, ''), coalesce(event_date, '')) AS line
         FROM topic_events)"""
)

BEHAVIOR_COUNTS_PER_MINUTE_SQL = _with_events(
    "SELECT window_start, event_date, behavior, count(*) AS events FROM windowed GROUP BY ALL", windowed=True
)

GOODS_UNITS_PER_MINUTE_SQL = _with_events(
    "SELECT window_start, event_date, goods_id, count(*) AS units FROM windowed WHERE behavior = 'buy' GROUP BY ALL",
    windowed=True,
)

STORE_REVENUE_PER_MINUTE_SQL = _with_events(
    "SELECT window_start, event_date, store_id, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue "
    "FROM windowed WHERE contains(behavior, 'buy') GROUP BY ALL",
    windowed=True,
)

STORE_VISITS_PER_MINUTE_SQL = _with_events(
    "SELECT window_start, event_date, store_id, count(*) AS visits FROM windowed GROUP BY ALL", windowed=True
)

REVENUE_VISITS_PER_MINUTE_SQL = _with_events(
    f"SELECT window_start, event_date, CAST(sum({_REVENUE}) AS DECIMAL(28,2)) AS revenue, count(*) AS visits "
    "FROM windowed GROUP BY ALL",
    windowed=True,
)

_WINDOW_GOODS = """
SELECT window_start, goods_id, units,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY units DESC, goods_id) AS INTEGER) AS rank
FROM (SELECT window_start, goods_id, count(*) AS units FROM windowed
      WHERE contains(behavior, 'buy') GROUP BY ALL)"""

TOP_GOODS_PER_MINUTE_SQL = _with_events(f"SELECT * FROM ({_WINDOW_GOODS}) WHERE rank <= 10", windowed=True)

GOODS_COUNTS_PER_MINUTE_UNCUT_SQL = _with_events(_WINDOW_GOODS, windowed=True)

GOODS_RANKING_FEED_SQL = _with_events(
    f"""SELECT window_start, goods_id, rank,
               CAST(epoch_ms(window_start + INTERVAL 1 minute) AS VARCHAR) || ':' || goods_id || ':'
               || CAST(CAST(units AS DECIMAL(20,1)) AS VARCHAR) AS line
        FROM ({_WINDOW_GOODS})""",
    windowed=True,
)


def _latest(per_minute: str, keys: str, measures: str) -> str:
    return f"""
SELECT {keys}, {measures}, window_start FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY window_start DESC) AS rn FROM ({per_minute})
) WHERE rn = 1"""


_BEHAVIOR_PM = "SELECT window_start, event_date, behavior, count(*) AS events FROM windowed GROUP BY ALL"
_GOODS_PM = "SELECT window_start, event_date, goods_id, count(*) AS units FROM windowed WHERE behavior = 'buy' GROUP BY ALL"
_VISITS_PM = "SELECT window_start, event_date, store_id, count(*) AS visits FROM windowed GROUP BY ALL"
_DATE_PM = (
    f"SELECT window_start, event_date, CAST(sum({_REVENUE}) AS DECIMAL(28,2)) AS revenue, count(*) AS visits "
    "FROM windowed GROUP BY ALL"
)
_STORE_REVENUE_PM = (
    "SELECT window_start, event_date, store_id, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue "
    "FROM windowed WHERE contains(behavior, 'buy') GROUP BY ALL"
)

LATEST_MINUTE_DAILY_BEHAVIOR_SQL = _with_events(_latest(_BEHAVIOR_PM, "event_date, behavior", "events"), windowed=True)
LATEST_MINUTE_DAILY_GOODS_SQL = _with_events(_latest(_GOODS_PM, "event_date, goods_id", "units"), windowed=True)
LATEST_MINUTE_STORE_VISITS_SQL = _with_events(_latest(_VISITS_PM, "event_date, store_id", "visits"), windowed=True)
LATEST_MINUTE_DAILY_REVENUE_VISITS_SQL = _with_events(_latest(_DATE_PM, "event_date", "revenue, visits"), windowed=True)

RUNNING_DAILY_BEHAVIOR_SQL = _with_events(
    "SELECT event_date, behavior, count(*) AS events FROM topic_events GROUP BY ALL"
)
RUNNING_DAILY_GOODS_SQL = _with_events(
    "SELECT event_date, goods_id, count(*) AS units FROM topic_events WHERE behavior = 'buy' GROUP BY ALL"
)
RUNNING_DAILY_STORE_REVENUE_SQL = _with_events(
    "SELECT event_date, store_id, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue "
    "FROM topic_events WHERE contains(behavior, 'buy') GROUP BY ALL"
)
RUNNING_DAILY_STORE_VISITS_SQL = _with_events(
    "SELECT event_date, store_id, count(*) AS visits FROM topic_events GROUP BY ALL"
)
RUNNING_DAILY_REVENUE_VISITS_SQL = _with_events(
    f"SELECT event_date, CAST(sum({_REVENUE}) AS DECIMAL(28,2)) AS revenue, count(*) AS visits "
    "FROM topic_events GROUP BY ALL"
)

# ---------------------------------------------------------------------------- serving tables

TOTAL_VISITS_SQL = "SELECT CAST(trunc(coalesce(sum(visits), 0)) AS BIGINT) AS total_visits FROM daily_visits"
TOTAL_REVENUE_SQL = "SELECT round(coalesce(sum(revenue), 0)::DOUBLE, 2) AS total_revenue FROM daily_revenue"
ORDER_COUNT_SQL = "SELECT CAST(greatest(count(*), 1) AS BIGINT) AS order_count FROM daily_store_revenue"
PURCHASE_COUNT_SQL = (
    "SELECT CAST(trunc(coalesce(sum(events), 0)) AS BIGINT) AS purchase_count FROM daily_behavior "
    "WHERE contains(behavior, 'buy')"
)

# 100 * n / d rounded half-up with exact integer arithmetic.
def _pct(n: str, d: str, places: int) -> str:
    scale = 100 * 10**places
    return (
        f"CASE WHEN ({d}) = 0 THEN 0.0 ELSE sign({n}) * sign({d}) * "
        f"CAST((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d})) AS DOUBLE) / {10**places} END"
    )


_FIGURES = """
figures AS (
  SELECT (SELECT CAST(trunc(coalesce(sum(visits), 0)) AS BIGINT) FROM daily_visits) AS total_visits,
         (SELECT coalesce(sum(revenue), 0)::DOUBLE FROM daily_revenue) AS revenue_sum,
         (SELECT greatest(count(*), 1) FROM daily_store_revenue) AS orders
)"""

BUY_RATE_SQL = f"WITH {_FIGURES} SELECT {_pct('orders', 'total_visits', 2)} AS buy_rate FROM figures"
BUY_RATE_ON_PURCHASES_SQL = f"""
WITH visits AS (SELECT CAST(trunc(coalesce(sum(visits), 0)) AS BIGINT) AS total_visits FROM daily_visits),
     purchases AS ({PURCHASE_COUNT_SQL})
SELECT {_pct('purchase_count', 'total_visits', 2)} AS buy_rate FROM visits, purchases"""
AVG_ORDER_VALUE_SQL = f"WITH {_FIGURES} SELECT round(revenue_sum / orders, 2) AS avg_order_value FROM figures"
DASHBOARD_OVERVIEW_SQL = (
    f"WITH {_FIGURES} SELECT total_visits, round(revenue_sum, 2) AS total_revenue, "
    f"{_pct('orders', 'total_visits', 2)} AS buy_rate, round(revenue_sum / orders, 2) AS avg_order_value FROM figures"
)

BEHAVIOR_TOTALS_SQL = (
    "SELECT behavior, CAST(trunc(coalesce(sum(events), 0)) AS BIGINT) AS events FROM daily_behavior GROUP BY behavior"
)

_KNOWN = f"""
known AS (
  SELECT k.position, k.behavior, coalesce(t.events, 0) AS events
  FROM (VALUES (1, 'pv'), (2, 'buy'), (3, 'cart'), (4, 'fav'), (5, 'scan')) k(position, behavior)
  LEFT JOIN ({BEHAVIOR_TOTALS_SQL}) t ON t.behavior = k.behavior
),
total AS (SELECT CASE WHEN sum(events) = 0 THEN 1 ELSE sum(events) END AS t FROM known)"""

KNOWN_BEHAVIORS_SQL = f"WITH {_KNOWN} SELECT CAST(position AS INTEGER) AS position, behavior, events FROM known"
BEHAVIOR_SHARE_SQL = (
    f"WITH {_KNOWN} SELECT CAST(position AS INTEGER) AS position, behavior, {_pct('events', 't', 1)} AS share "
    "FROM known, total"
)
CONVERSION_RATES_SQL = f"""WITH {_KNOWN}, {_FIGURES}
SELECT {_pct("(SELECT events FROM known WHERE behavior = 'cart')", 't', 2)} AS cart_rate,
       {_pct("(SELECT events FROM known WHERE behavior = 'fav')", 't', 2)} AS fav_rate,
       {_pct('orders', 'total_visits', 2)} AS buy_rate
FROM total, figures"""

VISITS_WITH_REVENUE_SQL = """
SELECT v.event_date, CAST(trunc(coalesce(v.visits, 0)) AS BIGINT) AS visits, coalesce(r.revenue, 0.0) AS revenue
FROM daily_visits v LEFT JOIN daily_revenue r ON r.event_date = v.event_date"""

RECENT_TREND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_date) AS INTEGER) AS position, event_date,
       CASE WHEN contains(event_date, '-')
            THEN split_part(event_date, '-', 2) || '/' || split_part(event_date, '-', 3)
            ELSE event_date END AS label,
       visits, round(revenue, 2) AS revenue
FROM ({VISITS_WITH_REVENUE_SQL} ORDER BY v.event_date DESC LIMIT 7)"""

STORE_REVENUE_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY s DESC, store_id) AS INTEGER) AS rank, store_id, round(s, 2) AS revenue
FROM (SELECT store_id, coalesce(sum(revenue), 0.0) AS s FROM daily_store_revenue GROUP BY store_id)"""

TOP_GOODS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC, goods_id) AS INTEGER) AS rank, goods_id, units
FROM (SELECT goods_id, CAST(trunc(coalesce(sum(units), 0)) AS BIGINT) AS units FROM daily_goods GROUP BY goods_id)
QUALIFY rank <= 10"""

TOP_STORES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY visits DESC, store_id) AS INTEGER) AS rank, store_id, visits
FROM (SELECT store_id, CAST(trunc(coalesce(sum(visits), 0)) AS BIGINT) AS visits
      FROM daily_store_visits GROUP BY store_id)
QUALIFY rank <= 10"""

_TIER = "CASE WHEN rank <= 3 THEN CAST(rank AS VARCHAR) ELSE 'other' END AS tier"
GOODS_LEADERBOARD_SQL = f"SELECT rank, goods_id, units, {_TIER}, format('{{:,}}', units) AS display FROM ({TOP_GOODS_SQL})"
STORE_LEADERBOARD_SQL = f"SELECT rank, store_id, visits, {_TIER}, format('{{:,}}', visits) AS display FROM ({TOP_STORES_SQL})"

TOP_GOODS_DAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, event_date, goods_id) AS INTEGER) AS rank,
       event_date, goods_id, units
FROM daily_goods QUALIFY rank <= 10"""

STORE_DAYS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, event_date, store_id) AS INTEGER) AS rank,
       event_date, store_id, revenue
FROM daily_store_revenue"""

REVENUE_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_date DESC) AS INTEGER) AS rank, event_date, revenue FROM daily_revenue"""

COMPACT_STORE_REVENUE_SQL = """
SELECT event_date, store_id, sum(revenue) AS revenue FROM daily_store_revenue GROUP BY event_date, store_id"""


def _upsert(table: str, keys: str, measure: str, new_sql: str, new_measure: str) -> str:
    join = " AND ".join(f"s.{k.strip()} = n.{k.strip()}" for k in keys.split(","))
    return _with_events(
        f"""SELECT {keys}, {measure} FROM {table} s
        WHERE NOT EXISTS (SELECT 1 FROM ({new_sql}) n WHERE {join})
        UNION ALL
        SELECT {keys}, CAST({new_measure} AS DOUBLE) AS {measure} FROM ({new_sql})"""
    )


_RUN_BEHAVIOR = "SELECT event_date, behavior, count(*) AS events FROM topic_events GROUP BY ALL"
_RUN_GOODS = "SELECT event_date, goods_id, count(*) AS units FROM topic_events WHERE behavior = 'buy' GROUP BY ALL"
_RUN_VISITS = "SELECT event_date, store_id, count(*) AS visits FROM topic_events GROUP BY ALL"
_RUN_DATES = (
    f"SELECT event_date, CAST(sum({_REVENUE}) AS DECIMAL(28,2)) AS revenue, count(*) AS visits "
    "FROM topic_events GROUP BY ALL"
)
_RUN_STORE_REVENUE = (
    "SELECT event_date, store_id, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue "
    "FROM topic_events WHERE contains(behavior, 'buy') GROUP BY ALL"
)

UPSERT_DAILY_BEHAVIOR_SQL = _upsert("daily_behavior", "event_date, behavior", "events", _RUN_BEHAVIOR, "events")
UPSERT_DAILY_GOODS_SQL = _upsert("daily_goods", "event_date, goods_id", "units", _RUN_GOODS, "units")
UPSERT_DAILY_STORE_VISITS_SQL = _upsert("daily_store_visits", "event_date, store_id", "visits", _RUN_VISITS, "visits")

_DATE_TABLES = f"""
SELECT 'daily_revenue' AS table_name, event_date, revenue AS value FROM daily_revenue s
WHERE NOT EXISTS (SELECT 1 FROM ({_RUN_DATES}) n WHERE n.event_date = s.event_date)
UNION ALL SELECT 'daily_revenue', event_date, CAST(revenue AS DOUBLE) FROM ({_RUN_DATES})
UNION ALL
SELECT 'daily_visits' AS table_name, event_date, visits AS value FROM daily_visits s
WHERE NOT EXISTS (SELECT 1 FROM ({_RUN_DATES}) n WHERE n.event_date = s.event_date)
UNION ALL SELECT 'daily_visits', event_date, CAST(visits AS DOUBLE) FROM ({_RUN_DATES})"""

UPSERT_DAILY_REVENUE_VISITS_SQL = _with_events(_DATE_TABLES)

# Streaming jobs that replace each key's value by its latest window count.
_LATEST_BEHAVIOR = _latest(_BEHAVIOR_PM, "event_date, behavior", "events")
_LATEST_GOODS = _latest(_GOODS_PM, "event_date, goods_id", "units")
_LATEST_VISITS = _latest(_VISITS_PM, "event_date, store_id", "visits")
_LATEST_DATES = _latest(_DATE_PM, "event_date", "revenue, visits")


def _stream_upsert(table: str, keys: str, measure: str, latest: str) -> str:
    join = " AND ".join(f"s.{k.strip()} = n.{k.strip()}" for k in keys.split(","))
    return _with_events(
        f"""SELECT {keys}, {measure} FROM {table} s
        WHERE NOT EXISTS (SELECT 1 FROM ({latest}) n WHERE {join})
        UNION ALL
        SELECT {keys}, CAST({measure} AS DOUBLE) FROM ({latest})""",
        windowed=True,
    )


BEHAVIOR_COUNT_STREAM_SQL = _stream_upsert("daily_behavior", "event_date, behavior", "events", _LATEST_BEHAVIOR)
GOODS_SALE_STREAM_SQL = _stream_upsert("daily_goods", "event_date, goods_id", "units", _LATEST_GOODS)
STORE_VISIT_STREAM_SQL = _stream_upsert("daily_store_visits", "event_date, store_id", "visits", _LATEST_VISITS)
SALE_VOLUME_STREAM_SQL = _with_events(
    f"""SELECT 'daily_revenue' AS table_name, event_date, revenue AS value FROM daily_revenue s
    WHERE NOT EXISTS (SELECT 1 FROM ({_LATEST_DATES}) n WHERE n.event_date = s.event_date)
    UNION ALL SELECT 'daily_revenue', event_date, CAST(revenue AS DOUBLE) FROM ({_LATEST_DATES})
    UNION ALL
    SELECT 'daily_visits' AS table_name, event_date, visits AS value FROM daily_visits s
    WHERE NOT EXISTS (SELECT 1 FROM ({_LATEST_DATES}) n WHERE n.event_date = s.event_date)
    UNION ALL SELECT 'daily_visits', event_date, CAST(visits AS DOUBLE) FROM ({_LATEST_DATES})""",
    windowed=True,
)
STORE_SALE_STREAM_SQL = _with_events(
    f"""SELECT event_date, store_id, revenue FROM daily_store_revenue
    UNION ALL SELECT event_date, store_id, CAST(revenue AS DOUBLE) FROM ({_STORE_REVENUE_PM})""",
    windowed=True,
)

# Six running tables in long form (table_name, event_date, dim, value).
_RUNNING_LONG = f"""
SELECT 'daily_behavior' AS table_name, event_date, behavior AS dim, CAST(events AS DECIMAL(28,2)) AS value FROM ({_RUN_BEHAVIOR})
UNION ALL SELECT 'daily_goods', event_date, goods_id, CAST(units AS DECIMAL(28,2)) FROM ({_RUN_GOODS})
UNION ALL SELECT 'daily_store_revenue', event_date, store_id, revenue FROM ({_RUN_STORE_REVENUE})
UNION ALL SELECT 'daily_store_visits', event_date, store_id, CAST(visits AS DECIMAL(28,2)) FROM ({_RUN_VISITS})
UNION ALL SELECT 'daily_revenue', event_date, NULL, revenue FROM ({_RUN_DATES})
UNION ALL SELECT 'daily_visits', event_date, NULL, CAST(visits AS DECIMAL(28,2)) FROM ({_RUN_DATES})"""

_GIVEN_LONG = """
SELECT 'daily_behavior' AS table_name, event_date, behavior AS dim, events AS value FROM daily_behavior
UNION ALL SELECT 'daily_goods', event_date, goods_id, units FROM daily_goods
UNION ALL SELECT 'daily_store_revenue', event_date, store_id, revenue FROM daily_store_revenue
UNION ALL SELECT 'daily_store_visits', event_date, store_id, visits FROM daily_store_visits
UNION ALL SELECT 'daily_revenue', event_date, NULL, revenue FROM daily_revenue
UNION ALL SELECT 'daily_visits', event_date, NULL, visits FROM daily_visits"""

DAILY_TABLES_STREAM_SQL = _with_events(
    f"""SELECT * FROM ({_GIVEN_LONG}) g
    WHERE NOT EXISTS (SELECT 1 FROM ({_RUNNING_LONG}) r
                      WHERE r.table_name = g.table_name AND r.event_date = g.event_date
                        AND r.dim IS NOT DISTINCT FROM g.dim)
    UNION ALL SELECT table_name, event_date, dim, CAST(value AS DOUBLE) FROM ({_RUNNING_LONG})"""
)

_BOTH_SOURCES = (
    "WITH "
    + _TOPIC_TEXT
    + ","
    + _split("topic", _TOPIC_IDS, "kafka_ts")
    + ","
    + _SPOOL_TEXT
    + ","
    + _split("spool", _SPOOL_IDS, "file_mtime")
    + """,
all_events AS (
  SELECT event_date, goods_id, store_id, behavior, price FROM topic_events
  UNION ALL SELECT event_date, goods_id, store_id, behavior, price FROM spool_events
)"""
)

DAILY_TABLES_BACKFILL_SQL = _BOTH_SOURCES + "\n" + _RUNNING_LONG.replace("topic_events", "all_events")

REJECTION_SUMMARY_SQL = (
    "WITH "
    + _TOPIC_TEXT
    + ","
    + _split("topic", _TOPIC_IDS, "kafka_ts")
    + ","
    + _SPOOL_TEXT
    + ","
    + _split("spool", _SPOOL_IDS, "file_mtime")
    + f""",
classified AS (
  SELECT 'topic' AS source,
         CASE WHEN line IS NULL THEN 'null_value' WHEN len(parts) <> 11 THEN 'field_count' END AS reason
  FROM topic_split
  UNION ALL
  SELECT 'spool', CASE WHEN len(parts) <> 11 THEN 'field_count' END FROM spool_split
),
counted AS (
  SELECT source, reason, count(*) AS lines, sum(count(*)) OVER (PARTITION BY source) AS total
  FROM classified GROUP BY source, reason
)
SELECT source, reason, lines, {_pct('lines', 'total', 2)} AS share FROM counted WHERE reason IS NOT NULL"""
)

PUBLISH_SPOOL_LINES_SQL = "SELECT file_name, line_no, encode(line) AS value FROM spool_lines"

CART_REMINDERS_SQL = (
    TOPIC_EVENTS_CTE
    + """,
fields AS (SELECT DISTINCT kafka_partition, kafka_offset, array_to_string(parts, ',') AS line FROM topic_split),
once AS (
  SELECT line, min(e.arrival_ts) AS arrival_ts, any_value(phone) AS phone, any_value(goods_id) AS goods_id,
         any_value(behavior) AS behavior, any_value(email) AS email, any_value(store_id) AS store_id, min(price) AS price
  FROM topic_events e JOIN fields USING (kafka_partition, kafka_offset) GROUP BY line
),
carted AS (
  SELECT *, row_number() OVER (PARTITION BY phone, goods_id ORDER BY arrival_ts DESC, encode(line) DESC) AS place
  FROM once WHERE behavior = 'cart' AND phone <> ''
)
SELECT phone, goods_id, arrival_ts AS carted_at, email, store_id, price FROM carted c
WHERE place = 1 AND arrival_ts <= (SELECT max(arrival_ts) FROM once) - INTERVAL 24 hours
  AND NOT EXISTS (SELECT 1 FROM once b WHERE b.phone = c.phone AND b.goods_id = c.goods_id
                  AND contains(b.behavior, 'buy') AND b.arrival_ts >= c.arrival_ts)"""
)

SQL_BY_QUERY = {
    "cart_reminders": CART_REMINDERS_SQL,
    "parse_event_lines": PARSE_EVENT_LINES_SQL,
    "ingest_topic_stream": PARSE_EVENT_LINES_SQL,
    "rejected_event_lines": REJECTED_EVENT_LINES_SQL,
    "ingest_spool_files": INGEST_SPOOL_EVENTS_SQL,
    "rejected_spool_lines": REJECTED_SPOOL_LINES_SQL,
    "publish_spool_lines": PUBLISH_SPOOL_LINES_SQL,
    "rejection_summary": REJECTION_SUMMARY_SQL,
    "purchase_events_exact": PURCHASE_EVENTS_EXACT_SQL,
    "purchase_events_containing": PURCHASE_EVENTS_CONTAINING_SQL,
    "event_revenue_rows": EVENT_REVENUE_ROWS_SQL,
    "event_minute_windows": EVENT_MINUTE_WINDOWS_SQL,
    "encode_event_lines": ENCODE_EVENT_LINES_SQL,
    "behavior_counts_per_minute": BEHAVIOR_COUNTS_PER_MINUTE_SQL,
    "goods_units_per_minute": GOODS_UNITS_PER_MINUTE_SQL,
    "store_revenue_per_minute": STORE_REVENUE_PER_MINUTE_SQL,
    "store_visits_per_minute": STORE_VISITS_PER_MINUTE_SQL,
    "revenue_visits_per_minute": REVENUE_VISITS_PER_MINUTE_SQL,
    "top_goods_per_minute": TOP_GOODS_PER_MINUTE_SQL,
    "goods_counts_per_minute_uncut": GOODS_COUNTS_PER_MINUTE_UNCUT_SQL,
    "goods_ranking_feed": GOODS_RANKING_FEED_SQL,
    "latest_minute_daily_behavior": LATEST_MINUTE_DAILY_BEHAVIOR_SQL,
    "latest_minute_daily_goods": LATEST_MINUTE_DAILY_GOODS_SQL,
    "latest_minute_store_visits": LATEST_MINUTE_STORE_VISITS_SQL,
    "latest_minute_daily_revenue_visits": LATEST_MINUTE_DAILY_REVENUE_VISITS_SQL,
    "running_daily_behavior": RUNNING_DAILY_BEHAVIOR_SQL,
    "running_daily_goods": RUNNING_DAILY_GOODS_SQL,
    "running_daily_store_revenue": RUNNING_DAILY_STORE_REVENUE_SQL,
    "running_daily_store_visits": RUNNING_DAILY_STORE_VISITS_SQL,
    "running_daily_revenue_visits": RUNNING_DAILY_REVENUE_VISITS_SQL,
    "total_visits": TOTAL_VISITS_SQL,
    "total_revenue": TOTAL_REVENUE_SQL,
    "order_count": ORDER_COUNT_SQL,
    "purchase_count": PURCHASE_COUNT_SQL,
    "buy_rate": BUY_RATE_SQL,
    "buy_rate_on_purchases": BUY_RATE_ON_PURCHASES_SQL,
    "avg_order_value": AVG_ORDER_VALUE_SQL,
    "dashboard_overview": DASHBOARD_OVERVIEW_SQL,
    "behavior_totals": BEHAVIOR_TOTALS_SQL,
    "known_behaviors": KNOWN_BEHAVIORS_SQL,
    "behavior_share": BEHAVIOR_SHARE_SQL,
    "conversion_rates": CONVERSION_RATES_SQL,
    "visits_with_revenue": VISITS_WITH_REVENUE_SQL,
    "recent_trend": RECENT_TREND_SQL,
    "store_revenue_ranking": STORE_REVENUE_RANKING_SQL,
    "top_goods": TOP_GOODS_SQL,
    "top_stores": TOP_STORES_SQL,
    "goods_leaderboard": GOODS_LEADERBOARD_SQL,
    "store_leaderboard": STORE_LEADERBOARD_SQL,
    "top_goods_days": TOP_GOODS_DAYS_SQL,
    "store_days_by_revenue": STORE_DAYS_BY_REVENUE_SQL,
    "revenue_history": REVENUE_HISTORY_SQL,
    "compact_store_revenue": COMPACT_STORE_REVENUE_SQL,
    "upsert_daily_behavior": UPSERT_DAILY_BEHAVIOR_SQL,
    "upsert_daily_goods": UPSERT_DAILY_GOODS_SQL,
    "upsert_daily_store_visits": UPSERT_DAILY_STORE_VISITS_SQL,
    "upsert_daily_revenue_visits": UPSERT_DAILY_REVENUE_VISITS_SQL,
    "behavior_count_stream": BEHAVIOR_COUNT_STREAM_SQL,
    "goods_sale_stream": GOODS_SALE_STREAM_SQL,
    "store_visit_stream": STORE_VISIT_STREAM_SQL,
    "sale_volume_stream": SALE_VOLUME_STREAM_SQL,
    "store_sale_stream": STORE_SALE_STREAM_SQL,
    "daily_tables_stream": DAILY_TABLES_STREAM_SQL,
    "daily_tables_backfill": DAILY_TABLES_BACKFILL_SQL,
}
