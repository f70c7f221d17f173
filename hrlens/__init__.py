"""hrlens: workforce and recruiting analytics on Spark.

The library turns raw HR extracts (departments, locations, jobs, monthly
employee snapshots, employee events, requisitions, applications and candidate
stage events) into typed clean tables, validates them, and computes the
report-ready datasets that answer workforce-health and recruiting-funnel
questions.

Layers:

* ``hrlens.functions`` - column expressions used by the cleaning rules
  (text tidying, vocabularies, date and number parsing, bands).
* ``hrlens.sources`` - reading raw extracts and storing tables.
* ``hrlens.operators`` - reusable DataFrame operators (lookups with skew
  handling, monthly series, data-quality measures, hierarchy walks).
* ``hrlens.plans`` - the cleaning jobs, checks, datasets and analyses.
* ``hrlens.streaming`` - incremental versions of the feed-driven jobs.
* ``hrlens.jobs`` - one function per named job taking ``(spark, folder)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
