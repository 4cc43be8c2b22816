"""Build, check and publish the engagement models in order, stopping at the first error.

The staged and cleaned models are views; the fact table and the mart are stored tables. Stored
tables are written under a side name and checked there, and only swapped in when no check is at
'error' (warnings do not block). Column checks are counted while a model's rows are written, and
each model is judged before the next is built, so deduplication and cleaning run once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.operators.checks import Check, watch
from tidymart.operators.materialize import materialize
from tidymart.plans import engagement as E
from tidymart.plans import model_sql
from tidymart.sources import publish as P

STAGED_VIEW = "stg_clients__engagement_metrics"
CLEANED_VIEW = "int_engagement_metrics"
FACT_TABLE = "fct_engagement_metrics"
MART_TABLE = "project_engagement"
DIM_TABLE = "dim_project"

REPORT_SCHEMA = "model string, check_name string, failures bigint, status string"


@dataclass
class CheckReport:
    """Check results of one or more models, as plain rows (a report is a handful of rows)."""
    rows: list[tuple] = field(default_factory=list)

    def add(self, model: str, report: DataFrame | list) -> bool:
        """Record a model's check results; True when no check is at 'error'."""
        results = report.collect() if isinstance(report, DataFrame) else report
        self.rows += [(model, r["check_name"], r["failures"], r["status"]) for r in results]
        return all(r["status"] != "error" for r in results)

    def skip(self, model: str, checks: Sequence[Check]) -> None:
        self.rows += [(model, c.name, None, "skipped") for c in checks]

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, REPORT_SCHEMA)


def publish_checked(spark: SparkSession, df: DataFrame, name: str, layer: str, env: str,
                    checks: Sequence[Check]) -> tuple[DataFrame, bool]:
    """Write ``df`` aside, check the side copy, and swap it in unless a check is at 'error'.
    Returns the check report (with ``published``) and whether it was published."""
    watched, judge = watch(df, checks)
    side = P.write_side_table(spark, watched, P.schema_name(layer, env), name)
    results = judge(spark.table(side.qualified_side)).collect()
    ok = all(r["status"] != "error" for r in results)
    if ok:
        P.swap_in(spark, side)
    else:
        P.discard(spark, side)
    report = spark.createDataFrame(
        [(r["check_name"], r["failures"], r["status"], ok) for r in results],
        "check_name string, failures bigint, status string, published boolean")
    return report, ok


def publish_staged(spark: SparkSession, landing: str, env: str, latest_by: Sequence[str] = ()) -> str:
    """Publish the staged view over the relation ``landing`` (SQL text); returns its name."""
    return P.publish_sql_view(spark, model_sql.staged(landing, latest_by), STAGED_VIEW, "staging", env)


def publish_cleaned(spark: SparkSession, staged: str, env: str,
                    vocabularies: Mapping[str, Sequence[str]] | None = None) -> str:
    """Publish the cleaned view over the staged relation; returns its name."""
    return P.publish_sql_view(spark, model_sql.cleaned(staged, vocabularies), CLEANED_VIEW, "intermediate", env)


def store_checks(spark: SparkSession, report: DataFrame, name: str, layer: str, env: str) -> str:
    """Store the check report of a published relation beside it as ``<name>__checks``."""
    return P.publish_table(spark, report, f"{name}__checks", layer, env)


def publish_watched(spark: SparkSession, df: DataFrame, name: str, layer: str, env: str, checks: Sequence[Check]) -> str:
    """Publish ``df`` as a stored table with its check report beside it; returns the table's name."""
    watched, judge = watch(df, checks)
    target = P.publish_table(spark, watched, name, layer, env)
    store_checks(spark, judge(spark.table(target)), name, layer, env)
    return target


def run_pipeline(spark: SparkSession, landing: str, projects: DataFrame, env: str = "dev",
                 vocabularies: Mapping[str, Sequence[str]] | None = None, latest_by: Sequence[str] = (),
                 keep_failed_mart: bool = False) -> DataFrame:
    """Build staged, cleaned, fact and mart models from the landing relation (a table name or
    other FROM item) and the project dimension, publishing and checking each before the next;
    returns the 32-row check report (model, check_name, failures, status). Models after an
    'error' check are skipped. ``latest_by`` names landing columns whose greatest values choose
    among the rows of one key. ``keep_failed_mart`` publishes the mart whatever its checks say."""
    report = CheckReport()
    staging_checks, typed_checks = E.staging_checks(), E.typed_checks(vocabularies)

    fact_schema = P.schema_name("marts", env)
    P.ensure_schema(spark, fact_schema)
    staged = publish_staged(spark, landing, env, latest_by)
    # The staged model is judged before anything is cleaned: a value that cannot be cast would
    # otherwise fail the job instead of being reported. Its rows are stored on the way, so that
    # they are deduplicated once for the checks and the later models.
    watched, judge = watch(spark.table(staged), staging_checks)
    staged_rows = materialize(watched, "staged")
    if not report.add("staged", judge(staged_rows)):
        for model in ("cleaned", "facts", "mart"):
            report.skip(model, typed_checks)
        return report.to_df(spark)

    # The cleaned rows are written once, under the side name of the fact table, and judged there. Only
    # then is the cleaned view published and the fact table swapped in.
    watched, judge = watch(E.clean(staged_rows, vocabularies), typed_checks)
    fact_side = P.write_side_table(spark, watched, fact_schema, FACT_TABLE)
    fact_checks = judge(spark.table(fact_side.qualified_side)).collect()
    if not report.add("cleaned", fact_checks):
        P.discard(spark, fact_side)
        for model in ("facts", "mart"):
            report.skip(model, typed_checks)
        return report.to_df(spark)
    publish_cleaned(spark, staged, env, vocabularies)
    report.add("facts", fact_checks)
    facts = P.swap_in(spark, fact_side)

    watched, judge = watch(E.project_mart(spark.table(facts), projects), typed_checks)
    mart_side = P.write_side_table(spark, watched, fact_schema, MART_TABLE)
    if report.add("mart", judge(spark.table(mart_side.qualified_side))) or keep_failed_mart:
        P.swap_in(spark, mart_side)
    else:
        P.discard(spark, mart_side)
    return report.to_df(spark)


def publish_layers(spark: SparkSession, landing: str, projects: DataFrame, env: str = "dev") -> DataFrame:
    """Publish every relation under its layer's schema and report (relation, schema_name, kind,
    n_rows), counting rows through the published names. ``landing`` is a relation in SQL."""
    staged = publish_staged(spark, landing, env)
    cleaned = publish_cleaned(spark, staged, env)
    facts = P.publish_table(spark, spark.table(cleaned), FACT_TABLE, "marts", env)
    dim = P.publish_table(spark, projects, DIM_TABLE, "marts", env)
    mart = P.publish_table(spark, E.project_mart(spark.table(facts), spark.table(dim)), MART_TABLE, "marts", env)
    published = [(STAGED_VIEW, "staging", "view", staged), (CLEANED_VIEW, "intermediate", "view", cleaned),
                 (FACT_TABLE, "marts", "table", facts), (MART_TABLE, "marts", "table", mart),
                 (DIM_TABLE, "marts", "table", dim)]
    counts = None
    for relation, layer, kind, name in published:
        row = spark.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
            F.lit(relation).alias("relation"), F.lit(P.schema_name(layer, env)).alias("schema_name"),
            F.lit(kind).alias("kind"), "n_rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts
