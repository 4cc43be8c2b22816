"""Streaming jobs over the landing feed: first-arrival staging, fact upserts, daily revenue and a
per-sync quality monitor.

Per-key state lives in Spark's state store through streaming aggregations (the smallest row in
order of preference), checkpointed with the query, so a restart resumes where the last committed
micro-batch ended. Each micro-batch's changes go to their own ``batch_id=<n>`` folder, written
with overwrite: a batch replayed after a failure rewrites the same folder, so output is exactly
once. Readers reduce the folders with the same ordering rule, which also absorbs a replay. The fact
and daily tables are stored tables instead, which every micro-batch merges its changes into by key.
For large state, use the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidymart import schemas as S
from tidymart.functions.categories import repair_category
from tidymart.functions.dates import date_shape
from tidymart.functions.text import title_case
from tidymart.operators.dedupe import latest_row_per_key
from tidymart.operators.materialize import materialize
from tidymart.plans import engagement as E
from tidymart.sources import publish as P
from tidymart.sources.merge import merge_by_key, read_by_key

FACTS = "fct_engagement_metrics"
DAYS = "daily_revenue"
DAY_TYPES = {"n": "bigint", "revenue": "decimal(22,2)", "n_revenue": "bigint"}

# Without this, the file source passes over files a week older than the newest one it has seen.
ANY_AGE = "36500d"


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing rows arriving as Parquet files in ``folder``, read as a stream. A file counts
    however old it is when it arrives."""
    reader = spark.readStream.schema(S.LANDING_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def keep_per_key(stream: DataFrame, keys: Sequence[str], stamp: str, latest: bool,
                 ties: Sequence[str]) -> DataFrame:
    """Stateful per-key reduction of a stream to its first (or latest) stamped row, ties going to
    the row that sorts first on ``ties`` (NULL last). A batch gives only the keys whose kept row it
    brought itself: a copy that changes nothing is not written again.

    The state holds each kept row once, in a struct whose order is the order of preference.
    """
    micros = F.unix_micros(F.col(stamp))
    order = [F.col(stamp).isNull().alias("no_stamp"), (-micros if latest else micros).alias("stamp_order")]
    for n, c in enumerate(ties):
        order += [F.col(c).isNull().alias(f"no_{n}"), F.col(c)]
    others = [F.col(c) for c in stream.columns if c not in ties]
    # Within a stream the current time is that of the batch, also when the batch is repeated.
    timed = stream.withColumn("arrived", F.current_timestamp())
    kept = (timed.groupBy(*[F.col(c).alias(f"key_{c}") for c in keys])
            .agg(F.min(F.struct(*order, *others, "arrived")).alias("kept")))
    return kept.where(F.col("kept.arrived") == F.current_timestamp()).select(*[F.col(f"kept.{c}") for c in stream.columns])


def _batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _start(frame: DataFrame, writer, checkpoint: str, available_now: bool, state_partitions: int | None,
           mode: str = "update") -> StreamingQuery:
    """Start the query. ``state_partitions`` sets how many state-store partitions a new query
    gets (Spark takes the shuffle partition count at first start and keeps it in the checkpoint,
    so it must be sized to the expected state, not to one batch)."""
    query = frame.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    if state_partitions is None:
        return query.start()
    spark = frame.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return query.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def start_staged_dedupe(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Stage the landing stream, keeping the first-synced copy of each engagement key (ties to
    the row that sorts first on the 17 source columns as received). With rows arriving in sync order
    the output is append-only: later copies are dropped, however late. A copy that arrives out of order
    with an older stamp is written and takes the key over in ``read_staged``. Keys are canonicalised
    before the state lookup; the rest of staging follows it."""
    kept = keep_per_key(E.keyed(stream, keep=[S.SYNC_STAMP]), S.KEY, S.SYNC_STAMP, latest=False,
                        ties=S.SOURCE_COLUMNS)
    return _start(E.finish_staging(kept), _batch_writer(output), checkpoint, available_now, state_partitions)


def read_staged(spark: SparkSession, output: str) -> DataFrame:
    """The staged table written by ``start_staged_dedupe``: each key's last written row."""
    rows = spark.read.parquet(output)
    return latest_row_per_key(rows, S.KEY, "batch_id", tie_columns=[]).drop("batch_id")


def start_fact_upsert(stream: DataFrame, schema: str, checkpoint: str, available_now: bool = True,
                      state_partitions: int | None = None, name: str = FACTS) -> StreamingQuery:
    """Maintain the stored fact table ``schema.name`` from the landing stream: each key's most recently
    synced row, cleaned by the model rules (strict, so a bad value fails the stream). Every batch is merged
    by key, so the table is up to date after it, and a repeated batch changes nothing. A late row with an
    older stamp does not change the key's state and never reaches the table."""
    latest = keep_per_key(E.keyed(stream, keep=[S.SYNC_STAMP]), S.KEY, S.SYNC_STAMP, latest=True,
                          ties=S.SOURCE_COLUMNS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        facts = materialize(E.clean(batch, keep=[S.SYNC_STAMP]), "batch")
        merge_by_key(facts.sparkSession, facts, schema, name, S.KEY, delete_missing=False)

    return _start(E.finish_staging(latest), upsert, checkpoint, available_now, state_partitions)


def read_facts(spark: SparkSession, schema: str, name: str = FACTS) -> DataFrame:
    """The fact table maintained by ``start_fact_upsert``."""
    return read_by_key(spark, schema, name).select(*S.CLEANED_COLUMNS, S.SYNC_STAMP)


def start_daily_revenue(stream: DataFrame, schema: str, checkpoint: str, available_now: bool = True,
                        state_partitions: int | None = None, name: str = DAYS) -> StreamingQuery:
    """Maintain the table ``schema.name`` of daily counts and revenue, each key counting once, by its
    first-arriving row (as ``start_staged_dedupe``). A batch adds its difference to the days it touches,
    however old they are; no other day is read or written.

    ``<name>__rows`` holds the row that counts for each key. Both tables store what a batch replaced beside
    the batch's number, so a batch that is repeated after a stop starts from the same figures as before.
    """
    kept = keep_per_key(E.keyed(stream, keep=[S.SYNC_STAMP]), S.KEY, S.SYNC_STAMP, latest=False,
                        ties=S.SOURCE_COLUMNS)

    def add_differences(batch: DataFrame, batch_id: int) -> None:
        rows = E.clean(batch).select(*S.KEY, F.col("engagement_date").alias("day"), "revenue")
        rows = _with_replaced(rows, schema, f"{name}__rows", S.KEY, ["day", "revenue"], batch_id)
        merge_by_key(rows.sparkSession, rows, schema, f"{name}__rows", S.KEY, delete_missing=False)
        count = lambda day, revenue, sign: F.struct(F.col(day).alias("day"), F.lit(sign).alias("n"), (F.col(revenue) * sign).alias("revenue"),
                                                    F.when(F.col(revenue).isNotNull(), sign).otherwise(0).alias("n_revenue"))
        changes = (rows.select(F.explode(F.array(count("day", "revenue", 1), count("old_day", "old_revenue", -1))).alias("c")).select("c.*")
                   .where("day IS NOT NULL").groupBy("day")
                   .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(f"more_{c}") for c, t in DAY_TYPES.items()]))
        days = _with_replaced(changes, schema, name, ["day"], list(DAY_TYPES), batch_id)
        days = days.select("day", *[(F.coalesce(f"old_{c}", F.lit(0)) + F.col(f"more_{c}")).cast(t).alias(c) for c, t in DAY_TYPES.items()],
                           *[f"old_{c}" for c in DAY_TYPES], "batch_id")
        merge_by_key(days.sparkSession, days, schema, name, ["day"], delete_missing=False)

    return _start(E.finish_staging(kept), add_differences, checkpoint, available_now, state_partitions)


def _with_replaced(rows: DataFrame, schema: str, name: str, keys: Sequence[str], values: Sequence[str], batch_id: int) -> DataFrame:
    """``rows`` with the values that the stored table had for their keys before this batch, as ``old_<value>``."""
    spark = rows.sparkSession
    if P.table_exists(spark, schema, name):
        held = read_by_key(spark, schema, name)
        before = [F.when(F.col("batch_id") == batch_id, F.col(f"old_{v}")).otherwise(F.col(v)).alias(f"old_{v}") for v in values]
        held = held.select(*[F.col(k).alias(f"held_{k}") for k in keys], *before)
        match = [F.col(k).eqNullSafe(F.col(f"held_{k}")) for k in keys]
        rows = rows.join(held, match, "left").drop(*[f"held_{k}" for k in keys])
    else:
        types = dict(rows.dtypes) | DAY_TYPES
        rows = rows.select("*", *[F.lit(None).cast(types[v]).alias(f"old_{v}") for v in values])
    return materialize(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "batch")


def read_daily_revenue(spark: SparkSession, schema: str, name: str = DAYS) -> DataFrame:
    """Daily engagement counts and exact revenue sums from the table of ``start_daily_revenue``."""
    return read_by_key(spark, schema, name).where("n > 0").select(
        F.col("day").alias("engagement_date"), F.col("n").alias("n_engagements"),
        F.when(F.col("n_revenue") > 0, F.col("revenue")).cast(S.SUM_TYPE).alias("revenue_sum"))


def start_quality_monitor(stream: DataFrame, vocabularies: Mapping[str, Sequence[str]], output: str,
                          checkpoint: str, available_now: bool = True,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Count per sync batch (rows sharing a ``_synced_at``): rows, NULL customer ids, dates of no
    known shape, and category values left outside their vocabulary after repair. Late rows for
    an earlier sync update that sync's line."""
    vocab = S.column_vocabularies(vocabularies)
    unrepaired = F.lit(0)
    for c in S.CATEGORY_COLUMNS:
        fixed = repair_category(title_case(c) if c == "service" else F.col(c), vocab[c])
        unrepaired = unrepaired + (fixed.isNotNull() & ~fixed.isin(vocab[c])).cast("int")
    counts = stream.groupBy(F.col(S.SYNC_STAMP).alias("synced_at")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("n_null_customer_id"),
        F.count_if(date_shape("engagement_date") == F.lit("other")).cast("bigint").alias("n_unknown_date"),
        F.sum(unrepaired).cast("bigint").alias("n_unrepaired"))
    return _start(counts, _batch_writer(output), checkpoint, available_now, state_partitions)


def read_quality_monitor(spark: SparkSession, output: str) -> DataFrame:
    """The monitoring table: the last counts written for each sync batch."""
    rows = spark.read.parquet(output)
    return latest_row_per_key(rows, ["synced_at"], "batch_id", tie_columns=[]).drop("batch_id")
