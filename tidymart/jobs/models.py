"""Jobs that build the engagement models from the landing table and check them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart import schemas as S
from tidymart.operators.checks import grade, run_checks, watch
from tidymart.operators.materialize import materialize
from tidymart.operators.relational import preview
from tidymart.operators.dedupe import latest_row_per_key as keep_latest
from tidymart.jobs import duckdb_rules as R
from tidymart.plans import engagement as E
from tidymart.plans import pipeline
from tidymart.sources import tables


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the staged model, without publishing it."""
    return E.stage(tables.landing(spark, data_dir))


def cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the cleaned model, without publishing it."""
    return E.clean(staged_rows(spark, data_dir))


def mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the wide mart, without publishing it."""
    return E.project_mart(cleaned_rows(spark, data_dir), tables.projects(spark, data_dir))


def staged_engagements(spark: SparkSession, data_dir: str, env: str = "dev") -> DataFrame:
    """The landing feed staged: canonical UUID keys, fixed case, one whole row per key.

    Published as a view in the staging schema, with the report of its five checks beside it."""
    view = pipeline.publish_staged(spark, tables.relation(data_dir, "engagement_metrics"), env)
    pipeline.store_checks(spark, run_checks(spark.table(view), E.staging_checks()), pipeline.STAGED_VIEW, "staging", env)
    return spark.table(view)


def cleaned_engagements(spark: SparkSession, data_dir: str, env: str = "dev") -> DataFrame:
    """Staged engagements typed and repaired; any bad value fails the job.

    Published as a view in the intermediate schema, with the report of its nine checks beside it.
    All rows are computed and checked once before that, so nothing is published if a value cannot be read."""
    watched, judge = watch(cleaned_rows(spark, data_dir), E.typed_checks())
    report = judge(materialize(watched, "cleaned"))
    staged = pipeline.publish_staged(spark, tables.relation(data_dir, "engagement_metrics"), env)
    view = pipeline.publish_cleaned(spark, staged, env)
    pipeline.store_checks(spark, report, pipeline.CLEANED_VIEW, "intermediate", env)
    return spark.table(view)


def project_engagement_mart(spark: SparkSession, data_dir: str, env: str = "dev") -> DataFrame:
    """Cleaned engagements left-joined to the project dimension: the 59-column wide mart.

    Stored as a table in the marts schema, with the report of its nine checks beside it."""
    return spark.table(pipeline.publish_watched(spark, mart_rows(spark, data_dir), pipeline.MART_TABLE, "marts", env, E.typed_checks()))


def staging_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five staging checks, evaluated in one pass over the staged engagements."""
    return run_checks(staged_rows(spark, data_dir), E.staging_checks())


def cleaned_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine checks of the cleaned engagements, evaluated in one pass."""
    return run_checks(cleaned_rows(spark, data_dir), E.typed_checks())


def mart_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine checks of the mart; a project repeated in the dimension fails unique_key."""
    return run_checks(mart_rows(spark, data_dir), E.typed_checks())


def customer_id_null_grading(spark: SparkSession, data_dir: str,
                             warn_above: int = E.CUSTOMER_ID_WARN_ABOVE,
                             error_above: int = E.CUSTOMER_ID_ERROR_ABOVE) -> DataFrame:
    """Staged rows lacking a customer id, graded against the warn and error thresholds."""
    failures = staged_rows(spark, data_dir).agg(
        F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("failures"))
    return failures.select("failures", grade(F.col("failures"), warn_above, error_above).alias("status"))


def latest_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole landing row per key: the most recently synced copy, ties broken by the source
    columns in order (ascending, NULL last). Keys compare as stored text."""
    return keep_latest(tables.landing(spark, data_dir), S.KEY, S.SYNC_STAMP, S.SOURCE_COLUMNS)


def facts_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` facts in key order, for a quick look."""
    return preview(cleaned_rows(spark, data_dir), n, S.KEY)


# --- Reference SQL (DuckDB) for the jobs above ------------------------------------------------

STAGED_ENGAGEMENTS_SQL = R.staged()
CLEANED_ENGAGEMENTS_SQL = R.cleaned()
PROJECT_ENGAGEMENT_MART_SQL = R.mart(R.cleaned())
STAGING_CHECK_SUITE_SQL = f"WITH staged AS ({R.staged()}) " + R.check_rows("staged", R.staging_checks("staged"))
CLEANED_CHECK_SUITE_SQL = f"WITH cleaned AS ({R.cleaned()}) " + R.check_rows("cleaned", R.typed_checks("cleaned"))
MART_CHECK_SUITE_SQL = f"WITH mart AS ({R.mart(R.cleaned())}) " + R.check_rows("mart", R.typed_checks("mart"))
CUSTOMER_ID_NULL_GRADING_SQL = (
    f"WITH staged AS ({R.staged()}) SELECT CAST(n AS BIGINT) AS failures, "
    "CASE WHEN n > 5000 THEN 'error' WHEN n > 1000 THEN 'warn' ELSE 'pass' END AS status "
    "FROM (SELECT count(*) AS n FROM staged WHERE customer_id IS NULL)")
LATEST_ROW_PER_KEY_SQL = R.first_per_key("engagement_metrics", S.SOURCE_COLUMNS, "_synced_at DESC NULLS LAST")
FACTS_PREVIEW_SQL = (f"SELECT * FROM ({R.cleaned()}) "
                     "ORDER BY project_id ASC NULLS LAST, engagement_id ASC NULLS LAST LIMIT 5")
