"""Jobs that publish the engagement models in the catalog and check them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidymart import schemas as S
from tidymart.jobs import ingest
from tidymart.jobs import duckdb_rules as D
from tidymart.operators.materialize import materialize
from tidymart.plans import engagement as E
from tidymart.plans import pipeline
from tidymart.sources import publish as P
from tidymart.sources import tables
from tidymart.sources.merge import merge_by_key, read_by_key


def engagement_facts(spark: SparkSession, data_dir: str, env: str = "dev") -> DataFrame:
    """Store the cleaned engagements as the fact table (replacing the previous version by a
    swap), run the nine fact checks on the stored table, and return the table as read back.
    The check report is stored beside it as ``<table>__checks``."""
    cleaned = E.clean(E.stage(tables.landing(spark, data_dir)))
    return spark.table(pipeline.publish_watched(spark, cleaned, pipeline.FACT_TABLE, "marts", env, E.typed_checks()))


def merge_resync(spark: SparkSession, resync: DataFrame, schema: str, name: str) -> DataFrame:
    """Bring the stored fact table in line with a full re-sync of the source: changed engagements are
    updated, new ones inserted, vanished ones deleted, and ``contract_tier`` is added. Only the
    partitions of keys that differ are rewritten."""
    facts = E.latest_facts(resync, keep=["contract_tier"]).drop(S.SYNC_STAMP)
    merge_by_key(spark, materialize(facts, "resync-facts"), schema, name, S.KEY)
    return read_by_key(spark, schema, name)


def engagement_end_to_end(spark: SparkSession, data_dir: str, env: str = "dev") -> DataFrame:
    """Build, check and publish staged, cleaned, fact and mart models; return the 32 checks.
    The report is also stored as ``engagement_check_report`` in the environment's schema."""
    report = pipeline.run_pipeline(spark, tables.relation(data_dir, "engagement_metrics"), tables.projects(spark, data_dir), env)
    name = P.publish_table(spark, report, "engagement_check_report", None, env)
    return spark.table(name)


def engagement_pipeline_from_files(spark: SparkSession, extract_folder: str, seed_path: str,
                                   env: str = "dev", strict: bool = True) -> DataFrame:
    """The whole job from raw files: load the CSV extracts in ``extract_folder`` into the landing
    table, load the project seed at ``seed_path`` into the dimension table, then build, check and
    publish the four models. Returns the 32-row check report, which is stored too.

    With ``strict`` any malformed line fails the load. Otherwise every line that is malformed or
    that the models could not take goes to quarantine with its reason, and the mart is published
    whatever its own checks report. Of several rows with one key, the one on the last line of the
    last file (by name) survives."""
    if strict:
        ingest.load_csv_extracts(spark, extract_folder, env)
    else:
        ingest.quarantine_csv_extracts(spark, extract_folder, env, problem=E.row_problem())
    landed = P.quote(P.schema_name("landing", env), ingest.EXTRACT_TABLE)
    projects = ingest.load_project_seed(spark, seed_path, env)
    report = pipeline.run_pipeline(spark, landed, projects, env, latest_by=["file_name", "line_number"],
                                   keep_failed_mart=not strict)
    return spark.table(P.publish_table(spark, report, "engagement_check_report", None, env))


def raw_files_to_mart(spark: SparkSession, extract_folder: str, seed_path: str, env: str = "dev") -> DataFrame:
    """The stored mart built from raw extract files and the project seed, bad lines quarantined."""
    engagement_pipeline_from_files(spark, extract_folder, seed_path, env, strict=False)
    return spark.table(P.quote(P.schema_name("marts", env), pipeline.MART_TABLE))


def publish_layer_views(spark: SparkSession, data_dir: str, env: str = "dev") -> DataFrame:
    """Publish every relation under its layer's schema; report row counts read by name."""
    return pipeline.publish_layers(spark, tables.relation(data_dir, "engagement_metrics"), tables.projects(spark, data_dir), env)


# --- Reference SQL (DuckDB) for the jobs above ------------------------------------------------

ENGAGEMENT_FACTS_SQL = D.cleaned()
_MODEL_CHECKS = [("staged", 1, "staged", D.staging_checks("staged")), ("cleaned", 2, "cleaned", D.typed_checks("cleaned")),
                 ("facts", 3, "cleaned", D.typed_checks("cleaned")), ("mart", 4, "mart", D.typed_checks("mart"))]
ENGAGEMENT_END_TO_END_SQL = (
    f"WITH staged AS ({D.staged()}), cleaned AS ({D.cleaned()}), mart AS ({D.mart(D.cleaned())}), c AS ("
    + " UNION ALL ".join(f"SELECT '{model}' AS model, {order} AS step, * FROM ({D.check_rows(rel, checks)})"
                         for model, order, rel, checks in _MODEL_CHECKS)
    + "), stop AS (SELECT coalesce(min(step), 99) AS step FROM c WHERE status = 'error') "
    "SELECT model, check_name, CASE WHEN c.step > stop.step THEN NULL ELSE failures END AS failures, "
    "CASE WHEN c.step > stop.step THEN 'skipped' ELSE status END AS status FROM c, stop")
PUBLISH_LAYER_VIEWS_SQL = (
    f"WITH staged AS ({D.staged()}), cleaned AS ({D.cleaned()}), mart AS ({D.mart(D.cleaned())}) "
    "SELECT 'stg_clients__engagement_metrics' AS relation, 'dev_staging' AS schema_name, 'view' AS kind, "
    "(SELECT count(*) FROM staged) AS n_rows UNION ALL "
    "SELECT 'int_engagement_metrics', 'dev_intermediate', 'view', (SELECT count(*) FROM cleaned) UNION ALL "
    "SELECT 'fct_engagement_metrics', 'dev_marts', 'table', (SELECT count(*) FROM cleaned) UNION ALL "
    "SELECT 'project_engagement', 'dev_marts', 'table', (SELECT count(*) FROM mart) UNION ALL "
    "SELECT 'dim_project', 'dev_marts', 'table', (SELECT count(*) FROM dim_project)")
