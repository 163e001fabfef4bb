"""Retail event analytics on Spark: ingest shopper events, keep daily tables, answer dashboard queries."""
