"""faretrail: trip and sales analytics on Spark DataFrames and Structured Streaming.

The package turns a raw ride-hailing trip feed and shop order lines into the
tables behind a live operations dashboard and a set of reporting extracts.
Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation before each shuffle.

Subpackages:

- ``functions``: column expressions (parsing, trimming, buckets, labels).
- ``sources``: readers and writers for the feed, the shop tables and the
  CSV serving tables.
- ``operators``: cleaning, dedup, KPIs, breakdowns, time series, anomalies,
  alerts and sales summaries.
- ``plans``: multi-panel jobs (the dashboard snapshot, publishing).
- ``streaming``: Structured Streaming ingestion and live panels.
- ``jobs``: one function per named job, ``(spark, data_dir) -> DataFrame``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
