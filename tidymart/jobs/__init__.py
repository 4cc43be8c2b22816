"""Ready-to-run jobs.

Most jobs take a Spark session and the folder holding the Parquet tables
(``<data_dir>/<table>.parquet``) and return a DataFrame; the ingest jobs take the location of
their input instead (a folder of CSV extracts, a seed file, a JDBC URL or a DataFrame). Beside
each job module are DuckDB reference queries (``<JOB>_SQL``) that state the expected results.
"""
