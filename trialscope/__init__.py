"""Spark-native analytics for study-registry data.

The package turns landed registry result pages and flat study extracts into a
star schema (staging, seven dimensions, a fact and four bridge tables), checks
it with data-quality rules, and reports completion and abandonment rates by
phase, sponsor, intervention, size, condition, country and year.

Layout:

* ``functions``  column expressions (trimming, date parsing, code decoding, rates)
* ``sources``    schemas, table scans, page parsing, CSV and Parquet sinks
* ``operators``  generic DataFrame operators (explode, dense keys, joins,
  outcome-rate aggregation, quality checks, graph walks)
* ``plans``      the warehouse models, reports, checks and the runnable jobs
* ``streaming``  resumable Structured Streaming ingest of landed page files
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
