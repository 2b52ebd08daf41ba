"""Transit punctuality analytics on Spark.

The package turns GTFS-Realtime snapshots and a GTFS timetable into a daily
on-time-performance (OTP) mart per route, with data-quality checks, dashboard
reports, ingestion jobs and streaming maintenance of the same results.

Layout:

- ``functions``: column expressions (time conversion, rounding, labels).
- ``sources``: readers for Parquet tables, snapshot documents, CSV and archives.
- ``operators``: ``DataFrame -> DataFrame`` building blocks (staging, dedup,
  matching, aggregation, reports, checks, analytics).
- ``plans``: jobs that write and read stored tables (mart builds, refreshes,
  ingestion, view registration, merges).
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``jobs``: one function per named query, taking ``(spark, root)`` where
  ``root`` is a folder holding the input tables as ``{name}.parquet``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
