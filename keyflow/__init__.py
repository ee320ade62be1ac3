"""keyflow: keyed record logs, changelog tables, windowed joins, membership and lock
logs as Spark DataFrame jobs.

The library is organised in layers:

* ``keyflow.sources``   – declared schemas, schema-checked batch and stream readers,
  versioned output folders.
* ``keyflow.functions`` – column expressions (text rules, wire encodings, time helpers).
* ``keyflow.operators`` – DataFrame -> DataFrame operators (tables, joins, log audits,
  membership, locks) and the skew-safe ordered scan they share.
* ``keyflow.streaming`` – Structured Streaming jobs with checkpoints and keyed state.
* ``keyflow.plans``     – ready-to-run jobs taking ``(spark, data_dir)`` with default
  parameters; ``python -m keyflow`` runs them from the command line.
"""

__version__ = "0.1.0"
