"""Stream CSV extract files from a watched folder into the landing and quarantine tables.

The file source records every file it has read in the query checkpoint, so each file is read
once, also when a file of the same name arrives again or the stream restarts. Each micro-batch
holds whole files; its lines are numbered, parsed, and written to ``batch_id=<n>`` folders with
overwrite, so a batch replayed after a failure replaces its own partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidymart import schemas as S
from tidymart.operators.materialize import materialize
from tidymart.sources.csv_extract import number_lines, parse_lines
from tidymart.streaming.landing import ANY_AGE


def start_csv_ingest(spark: SparkSession, folder: str, landing: str, quarantine: str, checkpoint: str,
                     max_files_per_trigger: int = 1, available_now: bool = True,
                     summary: str | None = None) -> StreamingQuery:
    """Watch ``folder`` for ``*.csv`` extracts; good rows go to ``landing``, malformed lines
    (with their text and reason) to ``quarantine``, and, when ``summary`` is given, one line per
    file with its counts of good and malformed lines by reason (a file is read in one batch)."""
    stream = (spark.readStream.format("text").option("pathGlobFilter", "*.csv").option("maxFileAge", ANY_AGE)
              .option("maxFilesPerTrigger", str(max_files_per_trigger)).load(folder)
              .select(F.col("_metadata.file_path").alias("__path"), F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_block_start").alias("__block"), F.col("value").alias("line")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        raw = batch.select("__path", "file_name", "__block", F.monotonically_increasing_id().alias("__row"), "line")
        # Lines are stored as read, since a second scan of the files could split them differently and number
        # them wrongly. The parsed lines feed two or three outputs; a lost cached block is parsed again.
        parsed = parse_lines(number_lines(materialize(raw, "batch-lines")), keep_line=True).persist()
        try:
            (parsed.where(F.col("status") == "ok").select("file_name", "line_number", *S.SOURCE_COLUMNS)
             .write.mode("overwrite").parquet(f"{landing}/batch_id={batch_id}"))
            (parsed.where(F.col("status") != "ok").select("file_name", "line_number", "line", "reason")
             .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
            if summary is not None:
                file_counts(parsed).write.mode("overwrite").parquet(f"{summary}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    query = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    return query.start()


def read_ingested(spark: SparkSession, landing: str, quarantine: str) -> DataFrame:
    """Every ingested data line with status and reason, as the batch quarantine load gives."""
    ok = (spark.read.parquet(landing).drop("batch_id")
          .select("file_name", "line_number", *S.SOURCE_COLUMNS,
                  F.lit("ok").alias("status"), F.lit(None).cast("string").alias("reason")))
    bad = (spark.read.parquet(quarantine)
           .select("file_name", "line_number", *[F.lit(None).cast("string").alias(c) for c in S.SOURCE_COLUMNS],
                   F.lit("quarantined").alias("status"), "reason"))
    return ok.unionByName(bad)


def file_counts(parsed: DataFrame) -> DataFrame:
    """Per file: data lines, good lines, and malformed lines by reason."""
    reason = F.col("reason")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if(reason.isNull()).cast("bigint").alias("n_ok"),
        F.count_if(reason == "too_few_fields").cast("bigint").alias("n_too_few_fields"),
        F.count_if(reason == "too_many_fields").cast("bigint").alias("n_too_many_fields"),
        F.count_if(reason == "bad_quoting").cast("bigint").alias("n_bad_quoting"))


def read_file_counts(spark: SparkSession, summary: str) -> DataFrame:
    """The per-file counts written by ``start_csv_ingest``."""
    return spark.read.parquet(summary).drop("batch_id")
