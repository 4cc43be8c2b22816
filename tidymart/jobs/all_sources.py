"""One fact table, mart and customer dimension from every source of engagements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart import schemas as S
from tidymart.jobs.extracts import fold_extracts_into_facts
from tidymart.jobs.migration import merge_migrated
from tidymart.operators.relational import enrich
from tidymart.plans import engagement as E
from tidymart.plans import pipeline
from tidymart.sources import publish as P
from tidymart.sources import tables
from tidymart.sources.merge import store_by_key

CUSTOMER_TABLE = "dim_customer"


def all_facts(spark: SparkSession, data_dir: str, schema: str) -> DataFrame:
    """Store the facts of all sources in ``schema`` and return them, each with its ``source``.

    The re-synced source comes first ('landing'), rows of the CSV extracts replace or join its facts by key
    ('extract'), and engagements of the retired tracker are added unless a fact stands for them ('migrated').
    Malformed extract lines and tracker rows left out are stored beside the table. It starts from the sources
    each time, so a run that is repeated or stopped and started again ends with the same table."""
    resync = E.latest_facts(tables.read_table(spark, data_dir, "engagement_metrics_resync"), keep=["contract_tier"], few_repeats=True).drop(S.SYNC_STAMP)
    store_by_key(spark, resync.withColumn("source", F.lit("landing")), schema, pipeline.FACT_TABLE, S.KEY, gather=False)
    fold_extracts_into_facts(spark, tables.read_table(spark, data_dir, "engagement_csv"), schema, pipeline.FACT_TABLE)
    tracker = E.latest_facts(tables.landing(spark, data_dir, "engagement_metrics_migrated"), few_repeats=True).drop(S.SYNC_STAMP)
    return merge_migrated(spark, tracker, schema, pipeline.FACT_TABLE)


def all_sources_mart(spark: SparkSession, data_dir: str, env: str = "dev_all") -> DataFrame:
    """The wide mart over the engagements of every source, stored with the report of its nine checks."""
    facts = all_facts(spark, data_dir, P.schema_name("marts", env))
    mart = enrich(facts.drop("contract_tier"), tables.projects(spark, data_dir), "project_id", S.DIM_RENAMES, [*S.MART_COLUMNS, "source"])
    return spark.table(pipeline.publish_watched(spark, mart, pipeline.MART_TABLE, "marts", env, E.typed_checks()))


def most_frequent(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Each customer's most frequent non-NULL ``value``, ties going to the first in byte order, as ``name``."""
    counts = rows.select("customer_id", value.alias(name)).where(F.col(name).isNotNull()).groupBy("customer_id", name).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("customer_id").agg(F.min_by(name, F.struct(-F.col("n"), F.col(name))).alias(name), F.count(F.lit(1)).alias("n_values"))


def customer_dimension(spark: SparkSession, data_dir: str, env: str = "dev_customers") -> DataFrame:
    """One record per customer of any engagement or project: name, contract tier, activity and projects.

    Stored as ``dim_customer`` in the marts schema. Name and tier are the most frequent ones of the
    customer's engagements; tiers are known for engagements of the re-synced source only."""
    facts = all_facts(spark, data_dir, P.schema_name("marts", env)).where("customer_id IS NOT NULL")
    tier = F.trim("contract_tier")
    tiers = most_frequent(facts.where("source = 'landing'"), F.concat(F.upper(F.substring(tier, 1, 1)), F.lower(F.substring(tier, F.lit(2), F.length(tier)))), "contract_tier")
    names = most_frequent(facts, F.col("customer_name"), "customer_name").withColumnRenamed("n_values", "n_names")
    activity = facts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_engagements"), F.min("engagement_date").alias("first_engagement_date"),
                                                F.max("engagement_date").alias("last_engagement_date"))
    projects = (tables.projects(spark, data_dir).where("customer_id IS NOT NULL").groupBy("customer_id")
                .agg(F.count_distinct("project_id").alias("n_projects")))
    joined = activity.join(projects, "customer_id", "full").join(names, "customer_id", "left").join(tiers.drop("n_values"), "customer_id", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    customers = joined.select("customer_id", "customer_name", "contract_tier", count("n_names"), count("n_engagements"),
                              "first_engagement_date", "last_engagement_date", count("n_projects"))
    return spark.table(P.publish_table(spark, customers, CUSTOMER_TABLE, "marts", env))
