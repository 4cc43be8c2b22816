"""Bring engagements of a retired tracker into the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart import schemas as S
from tidymart.jobs.quality import engagement_name, near_duplicate_clusters
from tidymart.operators.key_lists import KEY_HASHES, list_keys, rows_listed, with_hashes
from tidymart.operators.materialize import materialize
from tidymart.sources import publish as P
from tidymart.sources.merge import merge_by_key, read_by_key

MIGRATED = "migrated"  # the ``source`` of facts that came from the tracker


def merge_migrated(spark: SparkSession, candidates: DataFrame, schema: str, name: str) -> DataFrame:
    """Add the ``candidates`` (cleaned, one row per key) that the fact table doesn't hold yet.

    A candidate stays out if its key is a fact's, or if it is a near duplicate of a fact or of a
    candidate with a smaller key. Facts are only appended, never changed. The candidates left out are
    stored as ``<name>__left_out`` with the key that stands for each. Keys already added count as
    facts, so a run that is repeated, or stopped and started again, adds nothing twice.
    """
    facts = read_by_key(spark, schema, name).withColumn("name", engagement_name())
    candidates = candidates.withColumn("name", engagement_name())
    wanted = list_keys(with_hashes(candidates, S.KEY).select(*KEY_HASHES).distinct(), "candidate-keys")
    same = rows_listed(facts.select(*S.KEY, "name", F.col("source").alias("held_as")), S.KEY, wanted).drop(*S.KEY)
    held = candidates.join(materialize(same, "held-candidates"), "name", "left")
    fresh = materialize(held.where("held_as is null").drop("held_as"), "candidates")

    columns = S.CLEANED_COLUMNS
    both = facts.select(*columns, F.lit(True).alias("is_fact")).unionByName(fresh.select(*columns, F.lit(False).alias("is_fact")))
    clusters = near_duplicate_clusters(both, keep=["is_fact"]).withColumn("name", engagement_name())
    standing = clusters.groupBy("cluster_id").agg(
        F.coalesce(F.min(F.when(F.col("is_fact"), F.col("name"))), F.min("name")).alias("stands_for"))
    standing = clusters.where(~F.col("is_fact")).join(standing, "cluster_id").select("name", "stands_for")
    judged = materialize(fresh.join(standing, "name", "left").withColumn("stands_for", F.coalesce("stands_for", "name")), "judged")

    left_out = (judged.where("stands_for != name").select(*S.KEY, "stands_for")
                .unionByName(held.where(F.col("held_as") != MIGRATED).select(*S.KEY, F.col("name").alias("stands_for"))))
    stands_for = F.split("stands_for", "/")
    P.swap_in(spark, P.write_side_table(spark, left_out.select(
        *S.KEY, *[F.nullif(stands_for[n], F.lit("")).alias(f"stands_for_{key}") for n, key in enumerate(S.KEY)]), schema, f"{name}__left_out"))
    added = judged.where("stands_for = name").withColumn("source", F.lit(MIGRATED))
    merge_by_key(spark, added.select(*columns, "source"), schema, name, S.KEY, delete_missing=False)
    return read_by_key(spark, schema, name)
