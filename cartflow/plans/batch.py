"""Batch jobs over a warehouse folder of Parquet tables (``<root>/<table>.parquet``).

Each job takes a SparkSession and the warehouse folder and returns a lazy DataFrame, except the
maintenance jobs that write tables: they write under a fresh folder in the shared checkpoint area
(or a new folder the caller names; an existing table there is an error) and return what they
wrote, read back. No job deletes or overwrites data.

Event jobs read the raw topic records and parse them on the fly; production pipelines would run
``ingest`` once and point these jobs at the typed event table instead, which lets Parquet prune
columns. The operators are the same either way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartflow.functions.numbers import percent
from cartflow.operators import audit, daily, dashboard, demand, events, serving, shoppers, windows
from cartflow.schema import DAILY_TABLES, SPOOL_LINE, TOPIC_RECORD, daily_table_schema
from cartflow.session import shared_dir, work_dir
from cartflow.sinks.merge import merge_table
from cartflow.sinks.tables import write_table
from cartflow.sources.tables import read_table
from cartflow.streaming.daily_tables import table_of


# ----------------------------------------------------------------------------- inputs

# Readers of the job inputs; every other public function of this module is a query.
INPUT_READERS = ("topic_records", "spool_lines", "topic_events", "spool_events", "daily_table", "serving_tables")


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    """The topic's records (kafka_partition, kafka_offset, kafka_ts, record_key, value)."""
    return read_table(spark, root, "topic_records", TOPIC_RECORD)


def spool_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the dropped log files (file_name, line_no, line, file_mtime)."""
    return read_table(spark, root, "spool_lines", SPOOL_LINE)


def topic_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed events parsed from the topic's records."""
    return events.parse_topic_records(topic_records(spark, root))


def daily_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored daily serving table with its text keys and DOUBLE measure."""
    return read_table(spark, root, name, daily_table_schema(name))


def serving_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All six stored daily serving tables by name."""
    return {name: daily_table(spark, root, name) for name in DAILY_TABLES}


# ----------------------------------------------------------------------------- parsing


def parse_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed shopper events: topic records whose line has exactly eleven fields."""
    return topic_events(spark, root)


def rejected_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Topic records that give no event, with the line, its field count and the reason."""
    return events.rejected_topic_records(topic_records(spark, root))


def rejected_spool_lines(spark: SparkSession, root: str) -> DataFrame:
    """Log-file lines that give no event, with the cleaned line, field count and reason."""
    return events.rejected_spool_lines(spool_lines(spark, root))


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality report: rejected lines per source and reason, and their share of the source.

    Columns: source ('topic' or 'spool'), reason, lines (rejected lines), share (percent of all
    lines of that source, half-up to 2 decimals). One parse and one small aggregation per source;
    the totals come from the same aggregation, so no join is needed.
    """
    classified = events.classify_topic_records(topic_records(spark, root), tagged=True).unionByName(
        events.classify_spool_lines(spool_lines(spark, root), tagged=True)
    )
    per_reason = classified.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy("source"))
    return (
        per_reason.withColumn("_total", total)
        .where(F.col("reason").isNotNull())
        .select("source", "reason", "lines", percent(F.col("lines"), F.col("_total"), 2).alias("share"))
    )


def spool_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed events parsed from the dropped log files."""
    return events.parse_spool_lines(spool_lines(spark, root))


def purchase_events_exact(spark: SparkSession, root: str) -> DataFrame:
    """Purchases for unit counts: events whose behaviour is exactly 'buy'."""
    return events.purchase_events_exact(topic_events(spark, root))


def purchase_events_containing(spark: SparkSession, root: str) -> DataFrame:
    """Purchases for revenue and rankings: events whose behaviour contains 'buy'."""
    return events.purchase_events_containing(topic_events(spark, root))


def event_revenue_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every event's revenue (price of a purchase, else 0.00) and its one visit."""
    return events.event_revenue_rows(topic_events(spark, root))


def event_minute_windows(spark: SparkSession, root: str, duration: str = windows.WINDOW) -> DataFrame:
    """Every event's tumbling window (one minute by default) by arrival time."""
    return windows.assign_windows(topic_events(spark, root), duration).select(
        "kafka_partition", "kafka_offset", "event_date", "window_start", "window_end"
    )


def encode_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Events written back as raw 11-field lines and their UTF-8 bytes."""
    return events.encode_event_lines(topic_events(spark, root))


# ----------------------------------------------------------------------------- per-window metrics


def behavior_counts_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Events per minute, event date and behaviour, unknown behaviours included."""
    return windows.behavior_counts(topic_events(spark, root))


def goods_units_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per minute, event date and product (one exact purchase is one unit)."""
    return windows.goods_units(topic_events(spark, root))


def store_revenue_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Exact purchase revenue per minute, event date and store."""
    return windows.store_revenue(topic_events(spark, root))


def store_visits_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """All events per minute, event date and store, counted as store visits."""
    return windows.store_visits(topic_events(spark, root))


def revenue_visits_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and visits per minute and event date, in one pass."""
    return windows.revenue_and_visits(topic_events(spark, root))


def top_goods_per_minute(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k best-selling products of every minute, ranked by units then id."""
    return windows.window_goods_ranking(topic_events(spark, root), k)


def goods_counts_per_minute_uncut(spark: SparkSession, root: str) -> DataFrame:
    """Every purchased product of every minute with its rank, no cut."""
    return windows.window_goods_ranking(topic_events(spark, root), None)


def latest_minute_daily_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Per date and behaviour, the count of its latest minute: what a per-minute upsert leaves."""
    return windows.latest_window_values(behavior_counts_per_minute(spark, root), ["event_date", "behavior"], ["events"])


def latest_minute_daily_goods(spark: SparkSession, root: str) -> DataFrame:
    """Per date and product, the units of its latest minute."""
    return windows.latest_window_values(goods_units_per_minute(spark, root), ["event_date", "goods_id"], ["units"])


def latest_minute_store_visits(spark: SparkSession, root: str) -> DataFrame:
    """Per date and store, the visits of its latest minute."""
    return windows.latest_window_values(store_visits_per_minute(spark, root), ["event_date", "store_id"], ["visits"])


def latest_minute_daily_revenue_visits(spark: SparkSession, root: str) -> DataFrame:
    """Per date, revenue and visits of its latest minute."""
    return windows.latest_window_values(revenue_visits_per_minute(spark, root), ["event_date"], ["revenue", "visits"])


# ----------------------------------------------------------------------------- running daily tables


def running_daily_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Daily behaviour counts over all windows."""
    return daily.running_daily_behavior(topic_events(spark, root))


def running_daily_goods(spark: SparkSession, root: str) -> DataFrame:
    """Daily units per product over all windows."""
    return daily.running_daily_goods(topic_events(spark, root))


def running_daily_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily exact revenue per store over all windows."""
    return daily.running_daily_store_revenue(topic_events(spark, root))


def running_daily_store_visits(spark: SparkSession, root: str) -> DataFrame:
    """Daily visits per store over all windows."""
    return daily.running_daily_store_visits(topic_events(spark, root))


def running_daily_revenue_visits(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and visits over all windows."""
    return daily.running_daily_revenue_visits(topic_events(spark, root))


# ----------------------------------------------------------------------------- dashboard figures


def _figures(spark: SparkSession, root: str, names: tuple[str, ...]) -> DataFrame:
    return serving.figures(serving.long_form({n: daily_table(spark, root, n) for n in names}))


def total_visits(spark: SparkSession, root: str) -> DataFrame:
    """All-time visits from the daily visit table."""
    return serving.figures(serving.long_form({"daily_visits": daily_table(spark, root, "daily_visits")})).select(
        "total_visits"
    )


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """All-time revenue from the daily revenue table, half-up to cents."""
    return _figures(spark, root, ("daily_revenue",)).select(F.round("revenue_sum", 2).alias("total_revenue"))


def order_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the store revenue table, never below one: the dashboard's order count."""
    return _figures(spark, root, ("daily_store_revenue",)).select(serving.order_count_expr().alias("order_count"))


def purchase_count(spark: SparkSession, root: str) -> DataFrame:
    """Stored behaviour counts whose behaviour contains 'buy', over all dates."""
    return _figures(spark, root, ("daily_behavior",)).select(F.col("purchase_events").alias("purchase_count"))


def buy_rate(spark: SparkSession, root: str, basis: str = "rows") -> DataFrame:
    """Orders per hundred visits, half-up to 2 decimals; orders are stored rows or purchases (basis)."""
    names = ("daily_store_revenue", "daily_visits") + (("daily_behavior",) if basis == "events" else ())
    return _figures(spark, root, names).select(serving.buy_rate_expr(basis).alias("buy_rate"))


def buy_rate_on_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchases per hundred visits: the buy rate with stored purchase counts as orders, 0 without any."""
    return buy_rate(spark, root, basis="events")


def avg_order_value(spark: SparkSession, root: str) -> DataFrame:
    """All-time revenue divided by the order count, half-up to 2 decimals."""
    return _figures(spark, root, ("daily_revenue", "daily_store_revenue")).select(
        serving.avg_order_value_expr().alias("avg_order_value")
    )


def behavior_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each stored behaviour's events summed over all dates."""
    return serving.behavior_totals(daily_table(spark, root, "daily_behavior"))


def known_behaviors(spark: SparkSession, root: str) -> DataFrame:
    """The five known behaviours in display order with their totals, 0 when absent."""
    return serving.known_behaviors(_figures(spark, root, ("daily_behavior",)))


def behavior_share(spark: SparkSession, root: str) -> DataFrame:
    """Each known behaviour's share of all known behaviour events, 1 decimal."""
    return serving.behavior_share(_figures(spark, root, ("daily_behavior",)))


def conversion_rates(spark: SparkSession, root: str, basis: str = "rows") -> DataFrame:
    """Cart and favourite rates among known behaviours, and the buy rate."""
    names = ("daily_behavior", "daily_store_revenue", "daily_visits")
    return _figures(spark, root, names).select(*serving.conversion_columns(basis))


def dashboard_overview(spark: SparkSession, root: str) -> DataFrame:
    """The four headline figures: visits, revenue, buy rate and average order value."""
    return _figures(spark, root, ("daily_visits", "daily_revenue", "daily_store_revenue")).select(
        *serving.overview_columns()
    )


def visits_with_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each date's visits with its revenue; revenue-only dates are dropped."""
    return serving.visits_with_revenue(daily_table(spark, root, "daily_visits"), daily_table(spark, root, "daily_revenue"))


def recent_trend(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """Visits and revenue of the n most recent dates present, oldest first, with chart labels."""
    return serving.recent_trend(visits_with_revenue(spark, root), n)


def store_revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every store by all-time revenue, highest first."""
    return serving.store_revenue_ranking(daily_table(spark, root, "daily_store_revenue"))


def top_goods(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k products with the most units over all dates."""
    return serving.top_goods(daily_table(spark, root, "daily_goods"), k)


def top_stores(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k stores with the most visits over all dates."""
    return serving.top_stores(daily_table(spark, root, "daily_store_visits"), k)


def top_goods_days(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k best stored (date, product) rows."""
    return serving.top_goods_days(daily_table(spark, root, "daily_goods"), k)


def store_days_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Every stored store-revenue row by revenue, highest first."""
    return serving.store_days_by_revenue(daily_table(spark, root, "daily_store_revenue"))


def revenue_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue rows, newest date first."""
    return serving.revenue_history(daily_table(spark, root, "daily_revenue"))


def goods_leaderboard(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The product list as displayed: rank, medal tier and units with separators."""
    return serving.leaderboard(top_goods(spark, root, k), "units")


def store_leaderboard(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The store list as displayed: rank, medal tier and visits with separators."""
    return serving.leaderboard(top_stores(spark, root, k), "visits")


def dashboard_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the dashboard document, write it as JSON and return it."""
    document = dashboard.dashboard_document(serving_tables(spark, root))
    target = out_dir or work_dir(spark, "dashboard")
    dashboard.write_document(document, target)
    return spark.read.schema(document.schema).json(target)


# ----------------------------------------------------------------------------- table maintenance


def _merge_job(spark: SparkSession, root: str, name: str, new: DataFrame, out_root: str | None) -> DataFrame:
    # The merge reads the new rows twice; kept once, they cost one scan of the topic.
    shared_dir(spark)
    return merge_table(spark, out_root or work_dir(spark, "tables"), name, new.checkpoint(eager=True), source=root)


def upsert_daily_goods(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The product table with this topic's daily units merged in (replace or insert by key)."""
    return _merge_job(spark, root, "daily_goods", running_daily_goods(spark, root), out_root)


def upsert_daily_behavior(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The behaviour table with this topic's daily counts merged in."""
    return _merge_job(spark, root, "daily_behavior", running_daily_behavior(spark, root), out_root)


def upsert_daily_store_visits(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The store visit table with this topic's daily visits merged in."""
    return _merge_job(spark, root, "daily_store_visits", running_daily_store_visits(spark, root), out_root)


def upsert_daily_revenue_visits(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Both date tables from one pass over the events; returns (table_name, event_date, value)."""
    target = out_root or work_dir(spark, "tables")
    shared_dir(spark)
    new = running_daily_revenue_visits(spark, root).checkpoint(eager=True)
    out = None
    for name in ("daily_revenue", "daily_visits"):
        _, measure = DAILY_TABLES[name]
        merged = _merge_job(spark, root, name, new.select("event_date", F.col(measure)), target)
        part = merged.select(F.lit(name).alias("table_name"), "event_date", F.col(measure).alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def compact_store_revenue(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The appended store revenue rows collapsed to one total per date and store."""
    compacted = daily.compact_store_revenue(daily_table(spark, root, "daily_store_revenue"))
    target = out_root or work_dir(spark, "tables")
    write_table(compacted, target, "daily_store_revenue")
    return daily_table(spark, target, "daily_store_revenue")


def daily_tables_backfill(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rebuild the six daily tables from topic records and log files together.

    Every record and line is parsed once and written to ``ingested``, partitioned by status: the
    ``status=event`` part is the typed event table, ``status=rejected`` the quarantine. The totals
    then read only the event part, and only the five columns they use. The exact totals are kept as
    ``totals`` in long form (table_name, event_date, dim, value), which is returned, and written as the
    six named tables that the dashboard reads.
    """
    target = out_root or work_dir(spark, "backfill")
    ingested_path = f"{target}/ingested"
    classified = events.classify_topic_records(topic_records(spark, root), tagged=True).unionByName(
        events.classify_spool_lines(spool_lines(spark, root), tagged=True)
    )
    classified.write.partitionBy("status").parquet(ingested_path)
    ingested = spark.read.schema(classified.schema).parquet(ingested_path)
    totals = daily.daily_totals(ingested.where(F.col("status") == "event"))
    totals.write.parquet(f"{target}/totals")
    written = spark.read.schema(totals.schema).parquet(f"{target}/totals")
    for name in DAILY_TABLES:
        write_table(table_of(written, name), target, name)
    return written.select("table_name", "event_date", "dim", "value")


def rebuild_dashboard(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rebuild the six daily tables from all history and return the dashboard document read from them."""
    target = out_root or work_dir(spark, "rebuild")
    daily_tables_backfill(spark, root, target)
    return dashboard_snapshot(spark, target, f"{target}/dashboard")


# ----------------------------------------------------------------------------- audits and insights


def late_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Purchases that arrived after their minute had ended, with the seconds they were late."""
    return audit.late_purchases(topic_records(spark, root))


def reconcile_daily_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every stored daily value beside the total recomputed from the topic, with difference and status."""
    return audit.reconcile(serving_tables(spark, root), topic_events(spark, root))


def deduplicated_events(spark: SparkSession, root: str) -> DataFrame:
    """Write and return one event table in which an event delivered several times counts once."""
    unique = _unique_events(spark, root)
    target = work_dir(spark, "unique-events")
    unique.write.parquet(target)
    return spark.read.schema(unique.schema).parquet(target)


def goods_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per product how many shoppers viewed it, then put it in the cart, then bought it."""
    return audit.goods_funnel(topic_events(spark, root))


def store_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per store its visits, orders, revenue and orders per hundred visits."""
    return audit.store_conversion(daily_table(spark, root, "daily_store_visits"), daily_table(spark, root, "daily_store_revenue"))


# ----------------------------------------------------------------------------- shoppers and demand


def _unique_events(spark: SparkSession, root: str) -> DataFrame:
    return events.unique_events(topic_records(spark, root), spool_lines(spark, root))


def shopper_sessions(spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each shopper's visits, split where more than ``gap`` passes between events, with length and purchases."""
    return shoppers.sessions(events.unique_events(topic_records(spark, root)), gap)


def shopper_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the shoppers who first came in a week, the share seen again in each later week."""
    return shoppers.retention(_unique_events(spark, root))


def shopper_segments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the customer table: details, purchases, spending and scores for targeted marketing."""
    target = out_dir or work_dir(spark, "customers")
    found = shoppers.customers(_unique_events(spark, root))
    found.write.parquet(f"{target}/details")
    scored = shoppers.segments(spark.read.schema(found.schema).parquet(f"{target}/details"))
    scored.write.parquet(f"{target}/customers")
    return spark.read.schema(scored.schema).parquet(f"{target}/customers")


def goods_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each product the k others that most of its buyers bought too."""
    bought = topic_events(spark, root).where(events.is_containing_purchase(F.col("behavior")))
    return shoppers.bought_together(bought, k)


def goods_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each product's expected units in the coming week, with a test of the forecast on the last full week."""
    return demand.demand_forecast(topic_events(spark, root))


def store_sales_gaps(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each store the k products that sell furthest below what the chain's sales suggest."""
    return demand.sales_gaps(_unique_events(spark, root), k)
