"""Read the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart import schemas as S

# Vocabulary tables are small parameter tables; refuse anything larger than this many entries.
MAX_VOCABULARY_ENTRIES = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def relation(data_dir: str, name: str) -> str:
    """The Parquet table ``name`` as it is written in SQL, for views that follow its contents."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet".replace("`", "``")
    return f"parquet.`{path}`"


def landing(spark: SparkSession, data_dir: str, name: str = "engagement_metrics") -> DataFrame:
    """The landing table: 17 source text columns and ``_synced_at``, in that order."""
    df = read_table(spark, data_dir, name)
    return df.select(*S.SOURCE_COLUMNS, S.SYNC_STAMP)


def projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project dimension in declared column order and types."""
    df = read_table(spark, data_dir, "dim_project")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.DIM_PROJECT_SCHEMA.fields])


def vocabularies(spark: SparkSession, data_dir: str, name: str = "category_vocabulary") -> dict[str, list[str]]:
    """Category lists by vocabulary name, in position order.

    The vocabulary is a parameter table of a handful of rows; it is fetched to the driver to
    build the repair expressions, after checking that it stays under MAX_VOCABULARY_ENTRIES.
    """
    df = read_table(spark, data_dir, name).select("vocabulary", "position", "category").distinct()
    rows = df.limit(MAX_VOCABULARY_ENTRIES + 1).collect()
    if len(rows) > MAX_VOCABULARY_ENTRIES:
        raise ValueError(f"vocabulary table {name} holds more than {MAX_VOCABULARY_ENTRIES} entries")
    out: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        out.setdefault(r["vocabulary"], []).append((r["position"], r["category"]))
    return {k: [c for _, c in sorted(v)] for k, v in out.items()}
