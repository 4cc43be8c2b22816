"""tidymart: turn messy operational tables into checked, analysis-ready marts on Spark.

The package is a set of DataFrame-in, DataFrame-out building blocks:

* ``functions``  column expressions that parse and repair dirty text values
* ``operators``  table operators: deduplication, checks, profiles, joins, sketches
* ``plans``      the engagement models (staged, cleaned, facts, mart) and their pipeline
* ``sources``    CSV, seed, JDBC and catalog readers and writers, landing syncs
* ``streaming``  Structured Streaming versions of ingest, dedupe, upsert and monitoring
* ``jobs``       ready-to-run jobs that read a folder of Parquet tables
"""

__version__ = "0.1.0"
