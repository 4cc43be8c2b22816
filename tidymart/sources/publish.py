"""Publish models in the catalog: schema naming, views, and tables replaced by a swap.

A stored table is rebuilt without a window where readers see a partial or missing table:

1. the new contents are written as a side table at a fresh, versioned location;
2. only after that write completes (and, for gated publishing, after its checks pass) does the
   target name move to the new location: ``ALTER TABLE ... SET LOCATION`` when the schema is
   unchanged, otherwise a rename of the old table aside and of the side table into place.

A failed write or a rejected side copy leaves the target untouched and readable. Tables are
external, so dropping a name never deletes data; earlier versions stay in place for a retention
job to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def schema_name(layer: str | None, env: str) -> str:
    """The schema a model of ``layer`` is published in: with no layer, ``env``; in 'prod', the
    trimmed layer; otherwise ``env``, an underscore and the trimmed layer ('dev_staging')."""
    if layer is None:
        return env
    layer = layer.strip()
    return layer if env == "prod" else f"{env}_{layer}"


def quote(*parts: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def ensure_schema(spark: SparkSession, schema: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(schema)}")


def table_exists(spark: SparkSession, schema: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{quote(schema)}.{quote(name)}")


def _schema_location(spark: SparkSession, schema: str) -> str:
    return spark.catalog.getDatabase(schema).locationUri.rstrip("/")


@dataclass(frozen=True)
class SideTable:
    """A complete new version of ``schema.name``, written under the side name ``side``."""
    schema: str
    name: str
    side: str
    path: str

    @property
    def target(self) -> str:
        return quote(self.schema, self.name)

    @property
    def qualified_side(self) -> str:
        return quote(self.schema, self.side)


def write_side_table(spark: SparkSession, df: DataFrame, schema: str, name: str, partition_by: Sequence[str] = ()) -> SideTable:
    """Write ``df`` completely under a side name at a fresh location; nothing visible changes.
    If the write fails, the side name is removed again and the error is raised."""
    ensure_schema(spark, schema)
    recover(spark, schema, name)
    run = uuid.uuid4().hex[:12]
    side = SideTable(schema, name, f"{name}__build_{run}",
                     f"{_schema_location(spark, schema)}/{name}/v-{run}")
    try:
        df.write.format("parquet").option("compression", "zstd").option("path", side.path).saveAsTable(side.qualified_side, partitionBy=list(partition_by) or None)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {side.qualified_side}")
        raise
    return side


def recover(spark: SparkSession, schema: str, name: str) -> None:
    """Finish a swap by renames that stopped halfway: with the target gone, the table that was
    moved aside takes its name again."""
    if table_exists(spark, schema, name):
        return
    aside = [t.name for t in spark.catalog.listTables(quote(schema), f"{name}__old_*") if not t.isTemporary]
    if aside:
        spark.sql(f"ALTER TABLE {quote(schema, aside[0])} RENAME TO {quote(schema, name)}")


def discard(spark: SparkSession, side: SideTable) -> None:
    """Forget a side table that will not be published (its files are left in place)."""
    spark.sql(f"DROP TABLE IF EXISTS {side.qualified_side}")


def swap_in(spark: SparkSession, side: SideTable) -> str:
    """Make the side table's contents the target table's; returns the target name."""
    if table_exists(spark, side.schema, side.name):
        old_schema = spark.table(side.target).schema
        new_schema = spark.table(side.qualified_side).schema
        # The partitions of a table have places of their own, which SET LOCATION would leave as they are.
        if old_schema == new_schema and not any(c.isPartition for t in (side.target, side.qualified_side) for c in spark.catalog.listColumns(t)):
            spark.sql(f"ALTER TABLE {side.target} SET LOCATION '{side.path}'")
            spark.sql(f"DROP TABLE {side.qualified_side}")
        else:
            aside = quote(side.schema, f"{side.name}__old_{side.side.rsplit('_', 1)[-1]}")
            spark.sql(f"ALTER TABLE {side.target} RENAME TO {aside}")
            spark.sql(f"ALTER TABLE {side.qualified_side} RENAME TO {side.target}")
            spark.sql(f"DROP TABLE {aside}")
    else:
        spark.sql(f"ALTER TABLE {side.qualified_side} RENAME TO {side.target}")
    spark.catalog.refreshTable(side.target)
    return side.target


def publish_table(spark: SparkSession, df: DataFrame, name: str, layer: str | None = None,
                  env: str = "dev") -> str:
    """Rebuild ``name`` in its layer's schema from ``df``; returns the qualified table name."""
    side = write_side_table(spark, df, schema_name(layer, env), name)
    return swap_in(spark, side)


def publish_sql_view(spark: SparkSession, sql: str, name: str, layer: str | None = None,
                     env: str = "dev") -> str:
    """Publish a catalog view defined by SQL over stored tables; returns its qualified name."""
    schema = schema_name(layer, env)
    ensure_schema(spark, schema)
    spark.sql(f"CREATE OR REPLACE VIEW {quote(schema, name)} AS {sql}")
    return quote(schema, name)
