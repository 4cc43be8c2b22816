"""Reporting jobs over the latest facts and the project dimension.

"Latest facts" are the landing rows reduced to the most recently synced copy of each key and
cleaned by the model rules (``plans.engagement.latest_facts``). Sums are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidymart import schemas as S
from tidymart.jobs import duckdb_rules as D
from tidymart.plans import engagement as E
from tidymart.sources import tables


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.latest_facts(tables.landing(spark, data_dir))


def _revenue_sum(col: str = "revenue"):
    return F.sum(F.col(col)).cast(S.SUM_TYPE)


def revenue_by_service_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagements, revenue and missing-revenue rows per repaired service and calendar month."""
    facts = _facts(spark, data_dir)
    return (facts.groupBy("service", F.trunc("engagement_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_engagements"),
                 _revenue_sum().alias("revenue_sum"),
                 F.count_if(F.col("revenue").isNull()).cast("bigint").alias("n_revenue_null")))


def customer_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: engagements, projects, revenue, date range and name spellings seen."""
    facts = _facts(spark, data_dir)
    return (facts.groupBy("customer_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_engagements"),
                 F.count_distinct("project_id").cast("bigint").alias("n_projects"),
                 _revenue_sum().alias("revenue_sum"),
                 F.min("engagement_date").alias("first_engagement_date"),
                 F.max("engagement_date").alias("last_engagement_date"),
                 F.count_distinct("customer_name").cast("bigint").alias("n_names")))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each starting month come back, and what they bring in, month by month.

    Facts are summed per customer and month first, so everything after that works on one small row
    for each, however many engagements a customer has. Facts without a customer or date are left out.
    """
    month = F.trunc("engagement_date", "month").alias("month")
    months = (_facts(spark, data_dir).where(F.col("customer_id").isNotNull() & F.col("engagement_date").isNotNull())
              .groupBy("customer_id", month).agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue")))
    started = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cohorts = (started.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_number"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("n_customers"), F.sum("n").cast("bigint").alias("n_engagements"),
                    _revenue_sum().alias("revenue_sum")))
    # Every customer of a cohort has an engagement in its month 0.
    size = F.max(F.when(F.col("month_number") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "month_number", "cohort_size", "n_customers",
        (F.col("n_customers") / F.col("cohort_size")).alias("retention"), "n_engagements", "revenue_sum")


def project_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per dimension row: its engagements, revenue and engagement date range.

    Facts are aggregated per project before the join, so a project holding many facts costs one
    joined row, and the dimension keeps its rows without facts.
    """
    per_project = (_facts(spark, data_dir).where(F.col("project_id").isNotNull())
                   .groupBy(F.col("project_id").alias("__pid"))
                   .agg(F.count(F.lit(1)).alias("__n"), _revenue_sum().alias("revenue_sum"),
                        F.min("engagement_date").alias("first_engagement_date"),
                        F.max("engagement_date").alias("last_engagement_date")))
    dim = tables.projects(spark, data_dir).select(
        F.col("id").alias("dim_project_id"), "project_id", "status", "team")
    joined = dim.join(per_project, dim["project_id"] == per_project["__pid"], "left")
    return joined.select("dim_project_id", "project_id", "status", "team",
                         F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n_engagements"),
                         "revenue_sum", "first_engagement_date", "last_engagement_date")


def customer_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact and dimension row pairs of one project whose customer ids are both set and differ."""
    facts = _facts(spark, data_dir).select("project_id", "engagement_id", "customer_id")
    dim = tables.projects(spark, data_dir).select(
        F.col("project_id").alias("__pid"), F.col("id").alias("dim_project_id"),
        F.col("customer_id").alias("dim_customer_id"))
    joined = facts.join(dim, (facts["project_id"] == dim["__pid"])
                        & (facts["customer_id"] != dim["dim_customer_id"]))
    return joined.select("project_id", "engagement_id", "dim_project_id", "customer_id", "dim_customer_id")


def team_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery team: distinct projects, joined engagements and their revenue.

    Facts are first reduced to one row per project (count and revenue), so the join carries one
    row per project, however many engagements a project holds.
    """
    per_project = (_facts(spark, data_dir).where(F.col("project_id").isNotNull())
                   .groupBy(F.col("project_id").alias("__pid"))
                   .agg(F.count(F.lit(1)).alias("__n"), F.sum("revenue").alias("__rev"),
                        F.count("revenue").alias("__nrev")))
    dim = tables.projects(spark, data_dir).select("project_id", "team_id", "team")
    joined = dim.join(per_project, dim["project_id"] == per_project["__pid"])
    return (joined.groupBy("team_id", "team")
            .agg(F.count_distinct("project_id").cast("bigint").alias("n_projects"),
                 F.sum("__n").cast("bigint").alias("n_engagements"),
                 F.when(F.sum("__nrev") > 0, F.sum("__rev")).cast(S.SUM_TYPE).alias("revenue_sum")))


def resync_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a re-sync changed the revenue reported for each service and month.

    ``revenue_before`` less what was ``deleted`` and ``moved_out``, plus what ``moved_in``, was ``repriced`` and
    ``inserted``, is ``revenue_after``. An engagement whose service or month changed moves with its old
    revenue; the change of its amount counts where it went."""
    def side(table: str, prefix: str) -> DataFrame:
        facts = E.latest_facts(tables.landing(spark, data_dir, table))
        group = F.struct("service", F.trunc("engagement_date", "month").alias("month"))
        return facts.select(*[F.col(k).alias(f"{prefix}_{k}") for k in S.KEY], group.alias(f"{prefix}_group"),
                            F.coalesce("revenue", F.lit(0)).alias(prefix))

    match = [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in S.KEY]
    both = side("engagement_metrics", "old").join(side("engagement_metrics_resync", "new"), match, "full")
    old, new, moved = F.col("old"), F.col("new"), ~F.col("old_group").eqNullSafe(F.col("new_group"))
    is_old, is_new = old.isNotNull(), new.isNotNull()
    amounts = {  # of the group before, of the group after
        "revenue_before": (old, None), "deleted": (F.when(~is_new, old), None), "moved_out": (F.when(is_new & moved, old), None),
        "moved_in": (None, F.when(is_old & moved, old)), "repriced": (None, F.when(is_old, new - old)),
        "inserted": (None, F.when(~is_old, new)), "revenue_after": (None, new)}
    entry = lambda place, group: F.struct(F.col(group).alias("group"), *[
        F.coalesce(F.lit(0) if pair[place] is None else pair[place], F.lit(0)).cast(S.SUM_TYPE).alias(name) for name, pair in amounts.items()])
    entries = F.array_compact(F.array(F.when(is_old, entry(0, "old_group")), F.when(is_new, entry(1, "new_group"))))
    return (both.select(F.explode(entries).alias("e")).select("e.*").groupBy("group").agg(*[F.sum(name).cast(S.SUM_TYPE).alias(name) for name in amounts])
            .select("group.service", "group.month", *amounts))


# --- Reference SQL (DuckDB) for the jobs above ------------------------------------------------

_FACTS = f"WITH f AS ({D.latest_facts()}) "
REVENUE_BY_SERVICE_MONTH_SQL = _FACTS + (
    "SELECT service, CAST(date_trunc('month', engagement_date) AS DATE) AS month, count(*) AS n_engagements, "
    "CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue_sum, count(*) FILTER (WHERE revenue IS NULL) AS n_revenue_null "
    "FROM f GROUP BY ALL")
CUSTOMER_REVENUE_SUMMARY_SQL = _FACTS + (
    "SELECT customer_id, count(*) AS n_engagements, count(DISTINCT project_id) AS n_projects, "
    "CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue_sum, min(engagement_date) AS first_engagement_date, "
    "max(engagement_date) AS last_engagement_date, count(DISTINCT customer_name) AS n_names FROM f GROUP BY ALL")
CUSTOMER_RETENTION_COHORTS_SQL = _FACTS + (
    ", k AS (SELECT *, min(engagement_date) OVER (PARTITION BY customer_id) AS first_date FROM f "
    "WHERE customer_id IS NOT NULL AND engagement_date IS NOT NULL), "
    "c AS (SELECT *, CAST(date_trunc('month', first_date) AS DATE) AS cohort_month FROM k), "
    "s AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM c GROUP BY ALL) "
    "SELECT cohort_month, CAST(date_diff('month', first_date, engagement_date) AS INT) AS month_number, cohort_size, "
    "count(DISTINCT customer_id) AS n_customers, count(DISTINCT customer_id) / cohort_size AS retention, "
    "count(*) AS n_engagements, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue_sum FROM c JOIN s USING (cohort_month) "
    "GROUP BY cohort_month, month_number, cohort_size")
PROJECT_ENGAGEMENT_ROLLUP_SQL = _FACTS + (
    "SELECT d.id AS dim_project_id, d.project_id, d.status, d.team, count(f.project_id) AS n_engagements, "
    "CAST(sum(f.revenue) AS DECIMAL(22,2)) AS revenue_sum, min(f.engagement_date) AS first_engagement_date, "
    "max(f.engagement_date) AS last_engagement_date FROM dim_project d LEFT JOIN f ON f.project_id = d.project_id "
    "GROUP BY d.id, d.project_id, d.status, d.team")
CUSTOMER_ID_MISMATCH_SQL = _FACTS + (
    "SELECT f.project_id, f.engagement_id, d.id AS dim_project_id, f.customer_id, d.customer_id AS dim_customer_id "
    "FROM f JOIN dim_project d ON f.project_id = d.project_id WHERE f.customer_id <> d.customer_id")
TEAM_WORKLOAD_SQL = _FACTS + (
    "SELECT d.team_id, d.team, count(DISTINCT f.project_id) AS n_projects, count(*) AS n_engagements, "
    "CAST(sum(f.revenue) AS DECIMAL(22,2)) AS revenue_sum FROM f JOIN dim_project d ON f.project_id = d.project_id "
    "GROUP BY d.team_id, d.team")
