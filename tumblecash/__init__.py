"""Per-account tumbling-window analytics for ATM withdrawal streams, on Apache Spark.

Subpackages:

* ``sources``: queue records (topic or landed folder), stored tables, versioned tables.
* ``functions``: column expressions (JSON decode and encode, upper-casing, window bounds).
* ``operators``: DataFrame operators (ingest, window aggregates, running totals, per-window
  functions, delivery and lateness reports).
* ``plans``: the batch jobs, each a function of ``(spark, tables_dir)``.
* ``streaming``: the checkpointed streaming jobs and their sinks.
"""

__version__ = "0.1.0"
