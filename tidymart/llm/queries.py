"""Ready-to-run jobs on text: each takes (spark, data_dir) and reads ``<data_dir>/<table>.parquet``.

The operators return texts, spans and token ids; these jobs reduce them to a row of figures and
digests per document, page, sequence or query, which is easy to store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.llm import (exact_search, license_scan, packing, quality, repeated_passages, secret_scan, simhash, source_audit,
                          token_shards, whitening)
from tidymart.llm.decontamination import benchmark_passages
from tidymart.llm.html_text import page_text
from tidymart.operators.materialize import checkpoint_folder, materialize
from tidymart.sources.tables import read_table

TRAINING_KEY = 20  # of the training order


def tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def is_contaminated(found: Column) -> Column:
    """True where benchmark passages make up a twentieth of a text or more."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = benchmark_passages(F.col("text"), read_table(spark, data_dir, "benchmark"))
    return read_table(spark, data_dir, "documents").select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.item_ids"), 256).alias("items_sha256"), is_contaminated(F.col("found")).alias("contaminated"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in training order and return the shards' index."""
    docs = read_table(spark, data_dir, "documents")
    return token_shards.write_training_shards(docs, tokenizer(), checkpoint_folder(docs, "shards"), key=TRAINING_KEY)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document declares, and where its license phrases stand."""
    found = license_scan.license_scan(read_table(spark, data_dir, "documents"))
    exact = F.filter("places", lambda p: p["exact"])
    labels = lambda places: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))))
    starts = F.transform(exact, lambda p: p["start"])
    return found.select("doc_id", "n_words", F.size(exact).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(exact).alias("base_labels"),
                        labels(F.col("places")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("places", lambda p: p["coverage"])), F.lit(0.0)).alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, from which no label is ever learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train_quality(spark: SparkSession, data_dir: str, statistics: DataFrame) -> quality.QualityModel:
    """The quality model of the labels that aren't held out; ``statistics`` has ``id`` and ``statistics``."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return quality.fit(materialize(quality.labelled_statistics(statistics, labels, "doc_id", "quality"), "labelled"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents")
    statistics = materialize(docs.select(F.col("doc_id").alias("id"), quality.text_statistics(F.col("text")).alias("statistics")), "statistics")
    model = train_quality(spark, data_dir, statistics)
    return (statistics.select(F.col("id").alias("doc_id"), model.score(F.col("statistics")).alias("score"))
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of each document: counts by kind, and where they stand."""
    words = secret_scan.vocabulary_words(tokenizer())
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_scan.secrets(F.col("text"), words=words).alias("found"))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return exact_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return (read_table(spark, data_dir, "pages").select("page_id", "url", page_text(F.col("html")).alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of what is left."""
    return repeated_passages.without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened coordinates of every embedding; a deviation beyond 64 bits is NULL here."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("bigint"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_audit.source_divergence(read_table(spark, data_dir, "documents"))
