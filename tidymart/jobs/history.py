"""The history of every engagement over all syncs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidymart import schemas as S
from tidymart.operators.dedupe import dedupe_by_key
from tidymart.sources import publish as P
from tidymart.sources import tables

HISTORY_TABLE = "engagement_history"


def engagement_history(spark: SparkSession, data_dir: str, env: str = "dev") -> DataFrame:
    """Every version of every engagement with its validity period, stored in the marts schema, so
    that values overwritten or deleted at the source stay traceable."""
    versions = version_history(tables.landing(spark, data_dir), tables.landing(spark, data_dir, "engagement_metrics_resync"))
    return spark.table(P.publish_table(spark, versions, HISTORY_TABLE, "marts", env))


def version_history(landing: DataFrame, resync: DataFrame) -> DataFrame:
    """One row per version: the 17 source columns, ``valid_from``, ``valid_to`` and ``is_current``.

    ``resync`` is the whole source at its greatest stamp, whose rows replace landing rows stamped
    then or later. A version is a run of equal successive states of a key. Where one sync holds
    several rows of a key, the state is the row that sorts first on the source columns (NULL last);
    at the re-sync a row equal to the last state goes before them. A key that the re-sync lacks has
    ended. An empty re-sync ends nothing; landing rows without a stamp have no place in time.

    Repeated rows are removed before anything moves; all windows then share one shuffle by key.
    """
    stamp, columns = F.col(S.SYNC_STAMP), S.SOURCE_COLUMNS
    end = F.lit(resync.agg(F.max(S.SYNC_STAMP)).first()[0]).cast("timestamp")
    before = dedupe_by_key(landing.where(stamp.isNotNull() & F.coalesce(stamp < end, F.lit(True))).select(*columns, S.SYNC_STAMP),
                           [*S.KEY, S.SYNC_STAMP])
    rows = (before.withColumn("resynced", F.lit(False))
            .unionByName(resync.select(*columns).distinct().select("*", end.alias(S.SYNC_STAMP), F.lit(True).alias("resynced")))
            .withColumn("state", F.struct(*columns)))
    whole_key = Window.partitionBy(*S.KEY)
    rows = (rows.withColumn("last_state", F.max_by("state", F.when(~F.col("resynced"), stamp)).over(whole_key))
            .withColumn("ended", ~F.bool_or("resynced").over(whole_key)))
    continues = F.col("resynced") & F.col("state").eqNullSafe(F.col("last_state"))
    one_state = Window.partitionBy(*S.KEY, S.SYNC_STAMP).orderBy(continues.desc(), *[F.col(c).asc_nulls_last() for c in columns])
    in_time = whole_key.orderBy(S.SYNC_STAMP)
    versions = (rows.withColumn("place", F.row_number().over(one_state)).where("place = 1")
                .withColumn("changed", F.row_number().over(in_time).eqNullSafe(1) | ~F.col("state").eqNullSafe(F.lag("state").over(in_time)))
                .where("changed"))
    valid_to = F.coalesce(F.lead(S.SYNC_STAMP).over(in_time), F.when(F.col("ended"), end))
    return (versions.select(*columns, stamp.alias("valid_from"), valid_to.alias("valid_to"))
            .withColumn("is_current", F.col("valid_to").isNull()))
