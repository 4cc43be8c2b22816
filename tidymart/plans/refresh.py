"""Bring the stored mart up to date by redoing only what changed.

Three keyed tables carry the state: the facts with a fingerprint of the source row behind each, a copy of
the project dimension, and the mart. A refresh compares the new inputs with the first two, which gives the
engagements that are new, changed or gone and the projects whose rows changed. Only source rows that
changed are cleaned again, only facts of these engagements and projects are joined again, and only the
partitions of the mart that hold them are rewritten. Inputs and tables are compared by hashes, so the rows that
stay as they are are never shuffled.

The mart is written before the tables it is compared with, so a refresh that was stopped finds the same
changes when it runs again, and a repeated refresh finds none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidymart import schemas as S
from tidymart.operators.dedupe import latest_where_repeated
from tidymart.operators.key_lists import KEY_HASHES, list_keys, rows_listed, with_hashes
from tidymart.operators.materialize import materialize
from tidymart.plans import engagement as E
from tidymart.plans.pipeline import DIM_TABLE, FACT_TABLE, MART_TABLE
from tidymart.sources import publish as P
from tidymart.sources.merge import merge_by_key, read_by_key, replace_keys, same_key, store_by_key

SOURCE = "source_hash"
MART_KEY = [*S.KEY, "dim_project_id"]
DELETED = f"{MART_TABLE}__deleted"


def _content(columns: Sequence[str]) -> Column:
    """A hash of the values of ``columns``."""
    return F.xxhash64(*[c for name in columns for c in (F.col(name).isNull(), F.col(name))])


def changed_projects(held: DataFrame, projects: DataFrame) -> DataFrame:
    """``project_id`` of every project with a dimension row that is new, gone or different."""
    content = _content(S.DIM_PROJECT_SCHEMA.fieldNames())
    prints = lambda rows, sign: rows.where("project_id IS NOT NULL").select("project_id", content.alias("row"), F.lit(sign).alias("sign"))
    both = prints(projects, 1).unionByName(prints(held, -1))
    return both.groupBy("project_id", "row").agg(F.sum("sign").alias("more")).where("more != 0").select("project_id").distinct()


def changed_engagements(held: DataFrame, latest: DataFrame) -> DataFrame:
    """The key hashes of every engagement that is new, gone or comes from another source row than before."""
    prints = lambda rows, label: with_hashes(rows, S.KEY).select(*KEY_HASHES, F.col(SOURCE).alias(label))
    both = prints(latest, "new").unionByName(prints(held, "held"), allowMissingColumns=True)
    return both.groupBy(*KEY_HASHES).agg(F.max("new").alias("new"), F.max("held").alias("held")).where("NOT new <=> held").select(*KEY_HASHES)


def refresh_mart(spark: SparkSession, landing: DataFrame, projects: DataFrame, schema: str) -> DataFrame:
    """Refresh the mart in ``schema`` from the landing rows and project dimension as they are now.

    Returns the whole mart with ``change``: how each row compares with the mart before ('inserted',
    'updated' or 'unchanged'), by engagement and dimension row. Rows that left the mart are listed by key in
    ``project_engagement__deleted`` until they come back. The first refresh builds everything.
    """
    latest = latest_where_repeated(E.keyed(landing, keep=[S.SYNC_STAMP]), S.KEY, S.SYNC_STAMP, S.SOURCE_COLUMNS).drop(S.SYNC_STAMP)
    latest = latest.withColumn(SOURCE, _content(S.SOURCE_COLUMNS))
    if not P.table_exists(spark, schema, MART_TABLE):
        return _build(spark, latest, projects, schema).withColumn("change", F.lit("inserted"))

    facts = read_by_key(spark, schema, FACT_TABLE)
    direct = list_keys(changed_engagements(facts, latest), "changed-keys")
    fresh = materialize(E.clean(E.finish_staging(rows_listed(latest, S.KEY, direct)), keep=[SOURCE]), "fresh")
    moved = materialize(changed_projects(read_by_key(spark, schema, DIM_TABLE), projects), "changed-projects")
    # Facts that stay as they are, of projects that don't.
    joined_anew = rows_listed(facts.join(moved, "project_id", "left_semi"), S.KEY, direct, "left_anti")
    joined_anew = materialize(joined_anew.select(*fresh.columns), "joined-anew")
    affected = list_keys(direct.unionByName(with_hashes(joined_anew, S.KEY).select(*KEY_HASHES)), "affected")

    before = materialize(rows_listed(read_by_key(spark, schema, MART_TABLE), S.KEY, affected), "before")
    rows = materialize(E.project_mart(fresh.unionByName(joined_anew).drop(SOURCE), projects), "rows")
    _list_deleted(spark, before, rows, schema)
    replace_keys(spark, rows, affected, schema, MART_TABLE, S.KEY)
    merge_by_key(spark, projects, schema, DIM_TABLE, ["id"])
    replace_keys(spark, fresh, direct, schema, FACT_TABLE, S.KEY)

    prints = lambda df, label: with_hashes(df, MART_KEY).select(*KEY_HASHES, _content(S.MART_COLUMNS).alias(label))
    change = F.when(F.col("was").isNull(), "inserted").when(F.col("now") != F.col("was"), "updated")
    changes = prints(rows, "now").join(prints(before, "was"), KEY_HASHES, "left").select(*KEY_HASHES, change.alias("change"))
    changes = list_keys(changes.where("change IS NOT NULL"), "changes")
    mart = with_hashes(read_by_key(spark, schema, MART_TABLE), MART_KEY).join(changes, KEY_HASHES, "left")
    return mart.select(*S.MART_COLUMNS, F.coalesce("change", F.lit("unchanged")).alias("change"))


def _build(spark: SparkSession, latest: DataFrame, projects: DataFrame, schema: str) -> DataFrame:
    """Store everything for the first time, the mart last, so that a build that was stopped starts again."""
    store_by_key(spark, E.clean(E.finish_staging(latest), keep=[SOURCE]), schema, FACT_TABLE, S.KEY, gather=False)
    store_by_key(spark, projects, schema, DIM_TABLE, ["id"], gather=False)
    mart = S.mart_schema()
    store_by_key(spark, spark.createDataFrame([], T.StructType([mart[c] for c in MART_KEY])), schema, DELETED, MART_KEY)
    facts = read_by_key(spark, schema, FACT_TABLE).drop(SOURCE)
    store_by_key(spark, E.project_mart(facts, read_by_key(spark, schema, DIM_TABLE)), schema, MART_TABLE, S.KEY, gather=False)
    return read_by_key(spark, schema, MART_TABLE).select(*S.MART_COLUMNS)


def _list_deleted(spark: SparkSession, before: DataFrame, rows: DataFrame, schema: str) -> None:
    """Add the keys that leave the mart to the list of deleted rows, and take those that came back off it."""
    deleted = before.join(rows, same_key(before, rows, MART_KEY), "left_anti").select(*MART_KEY)
    merge_by_key(spark, deleted, schema, DELETED, MART_KEY, delete_missing=False)
    back = list_keys(with_hashes(rows, MART_KEY).select(*KEY_HASHES).distinct(), "back")
    replace_keys(spark, rows.select(*MART_KEY).limit(0), back, schema, DELETED, MART_KEY)
