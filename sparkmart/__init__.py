"""sparkmart: operational tables and their change feeds turned into analysis-ready tables on Spark.

The library is a set of plain functions over DataFrames and Columns:

* ``sparkmart.functions``  column expressions: date keys, masks, JSON text, value typing.
* ``sparkmart.sources``    reading and writing tables: parquet, JDBC, seed files, JSON export.
* ``sparkmart.operators``  replication and modelling operators: change stamping, current state,
  history, merges, incremental models, checks, time series and data generation.
* ``sparkmart.streaming``  Structured Streaming jobs that keep replicas and roll-ups current.
* ``sparkmart.plans``      the named jobs, each a function of ``(spark, base_dir)`` that reads
  whole tables from ``base_dir`` and returns a DataFrame.
"""

__version__ = "0.1.0"
