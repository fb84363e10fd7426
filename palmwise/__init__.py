"""Spark-native commodity analytics: palm oil against gas oil and substitute oils.

The package turns landed source tables (price-sheet cells, daily quote fetches,
supply-and-demand bulk rows, price-index CSV lines and trade API responses)
into monthly clean tables, reporting marts and data-quality reports.

Layout:

* ``palmwise.functions`` - Column -> Column functions (parsing, rounding,
  unit conversion) and the market signals built from them.
* ``palmwise.operators`` - DataFrame -> DataFrame operators: relational,
  time-series, profiling and data-quality checks.
* ``palmwise.sources`` - scans of landed inputs, source normalizers and the
  versioned Parquet table store used for keyed upserts.
* ``palmwise.plans`` - the clean tables, staging views, marts, analyses and
  the batch runs that compose them.
* ``palmwise.streaming`` - Structured Streaming upserts of arriving data.
* ``palmwise.jobs`` - one ``(spark, base_dir)`` function per published query.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
