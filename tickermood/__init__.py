"""Market bars and forum sentiment as composable Spark DataFrame operators.

Subpackages:

* ``sources``   -- declared-schema table reads, CSV scan and sink, archive search.
* ``functions`` -- Column-level helpers (dates, text cleaning, guarded statistics).
* ``operators`` -- DataFrame -> DataFrame building blocks (bars, indicators, posts,
  sentiment, as-of join, profiling, model features, splits, network, metrics).
* ``plans``     -- the jobs that chain operators, write their tables and take
  ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of the maintenance jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
