"""From raw documents to packed training sequences.

STAGES names the steps in order. Each is a function of (spark, docs, data_dir) that works on all
documents the step before has kept; its result is stored and read back before the next one starts, so a
lost executor never costs more than the current step. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.llm import packing, quality, secret_scan, simhash
from tidymart.llm.decontamination import benchmark_passages
from tidymart.llm.queries import is_contaminated, tokenizer, train_quality
from tidymart.operators.materialize import materialize
from tidymart.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    statistics = quality.text_statistics(F.col("text"))
    model = train_quality(spark, data_dir, docs.select(F.col("doc_id").alias("id"), statistics.alias("statistics")))
    return docs.where(model.score(statistics) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that benchmark passages make up a twentieth of, or more."""
    return docs.where(~is_contaminated(benchmark_passages(F.col("text"), read_table(spark, data_dir, "benchmark"))))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets that are hard to guess by a mark; every document stays."""
    words = secret_scan.vocabulary_words(tokenizer())
    return (docs.withColumn("text", secret_scan.redact(F.col("text"), words=words))
            .withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, tokenizer())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
