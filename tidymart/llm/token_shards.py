"""Write token sequences to binary shards in training order.

A text's ids and end id join one stream per input partition, which is cut into sequences of equal
length. A keyed Feistel permutation gives every sequence its place in the shuffled training order. It
is a bijection on a power of four; values beyond the highest sequence number are permuted again until
they fall inside (cycle-walking). No random numbers are sorted or stored, and the same key always gives
the same order.

The places are split into ranges. One task sorts a range and writes it as one shard of records of a
fixed size, so record r of a shard starts at byte ``r * record_type(length).itemsize``: training reads
forward and resumes at any sequence with one seek. A sequence's global slot is its rank in this order:
the records of all shards before its own, plus its record number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.llm.texts import slices
from tidymart.llm.tokens import encode, load_tokenizer

ROUNDS = 6
NO_ID = -(1 << 63)  # stands for a missing document id in a record


def training_places(index: np.ndarray, total: int, key: int) -> np.ndarray:
    """The place in 0..total-1 of each number below ``total``, under a keyed Feistel permutation."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.Generator(np.random.PCG64(key)).integers(0, 1 << 63, ROUNDS, np.uint64)
    places = index.astype(np.uint64)
    walking = np.ones(len(places), bool)
    while walking.any():
        left, right = places[walking] >> half, places[walking] & mask
        for round_key in keys:
            mixed = (right + round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) & mask)
        places[walking] = left << half | right
        walking = places >= total
    return places.astype(np.int64)


def record_type(length: int) -> np.dtype:
    """A record: the first document's id, its tokens before this sequence, the tokens in use, the ids, an end id."""
    return np.dtype([("doc_id", "<i8"), ("start", "<i8"), ("n_tokens", "<i4"), ("tokens", "<u2", length), ("end", "<u2")])


def write_training_shards(docs: DataFrame, tokenizer: str, folder: str, *, key: int, id_column: str = "doc_id",
                          text_column: str = "text", length: int = 1024, shard_places: int = 32768) -> DataFrame:
    """Write all of ``docs`` to binary shards under ``folder`` and return their index.

    ``tokenizer`` is the content of a byte-level BPE tokenizer's JSON file. The index is that of
    ``read_training_shards`` without the tokens. A shard holds at most ``shard_places`` records. A missing or
    empty text gives its end id alone; a repeated row is written each time; the last sequence of each
    partition is filled with zeros; an empty table writes no shard.

    Texts are tokenised once. How many sequences a partition will give is not known before, but a token
    is at least a byte long, so the sizes of the texts give each partition a range of numbers of its own.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("binary").alias("text"))
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1)
    room = {row["part"]: -(-row["size"] // length) for row in source.groupBy(F.spark_partition_id().alias("part")).agg(size.alias("size")).collect()}
    parts = sorted(room)
    first = dict(zip(parts, accumulate([0] + [room[part] for part in parts])))
    total = sum(room.values())
    shared, kind = spark.sparkContext.broadcast(tokenizer), record_type(length)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = load_tokenizer(shared.value), TaskContext.get().partitionId()
        if encoder.n_vocab > 1 << 16:
            raise ValueError("shards hold ids of two bytes")
        done, rest, names, starts = 0, np.empty(0, np.uint16), np.empty(0, np.int64), np.empty(0, np.int64)

        def records(stream: np.ndarray, used: int) -> pa.RecordBatch:
            """The stream's sequences with their places in the training order."""
            nonlocal done
            out = np.zeros(len(stream) // length, kind)
            begin = np.arange(len(out)) * length
            doc = np.searchsorted(starts, begin, "right") - 1
            out["doc_id"], out["start"], out["tokens"] = names[doc], begin - starts[doc], stream.reshape(-1, length)
            out["n_tokens"] = np.minimum(used - begin, length)
            numbers = np.arange(done, done + len(out))
            done += len(out)
            if done > room.get(part, 0):
                raise RuntimeError(f"partition {part} has more text than when it was measured")
            content, step = out.tobytes(), kind.itemsize
            values = [content[at:at + step - 2] for at in range(0, len(content), step)]
            return pa.RecordBatch.from_arrays([pa.array(training_places(first[part] + numbers, total, key)), pa.array(values, pa.binary())],
                                              ["place", "record"])

        for batch in slices(batches):
            found = [encode(encoder, text) for text in batch.column("text").to_pylist()]
            sizes = np.array([len(ids) for ids in found], np.int64)
            names = np.append(names, batch.column("id").fill_null(NO_ID).to_numpy())
            starts = np.append(starts, len(rest) + np.cumsum(sizes) - sizes)
            rest = np.concatenate([rest, *found]).astype(np.uint16)
            if whole := len(rest) // length * length:
                yield records(rest[:whole], whole)
                reached = max(np.searchsorted(starts, whole, "right") - 1, 0)  # the document that goes on
                rest, names, starts = rest[whole:], names[reached:], starts[reached:] - whole
        if len(rest):
            yield records(np.pad(rest, (0, length - len(rest))), len(rest))

    # Spark's text writer puts the bytes of a value and then the separator, here a record's closing end id.
    (source.mapInArrow(write, "place bigint, record binary")
     .withColumn("shard", F.expr(f"place div {shard_places}")).repartitionById(total // shard_places + 1, F.col("shard").cast("int"))
     .sortWithinPartitions("shard", "place").select("shard", F.col("record").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", "\0\0").option("compression", "none").text(folder))
    return read_training_shards(spark, folder, length=length, tokens=False)


def read_training_shards(spark: SparkSession, folder: str, *, start: int = 0, length: int = 1024, tokens: bool = True) -> DataFrame:
    """The sequences from slot ``start`` on, in one row each.

    ``slot``, ``shard`` and ``byte_offset`` tell where a sequence lies; ``doc_id`` is the document that it
    begins in, ``start`` that document's tokens before it, and ``n_tokens`` how many ids are in use. With
    ``tokens``, the ids come as little-endian two-byte numbers.
    """
    kind = record_type(length)
    schema = "slot bigint, shard bigint, byte_offset bigint, doc_id bigint, start bigint, n_tokens bigint" + ", tokens binary" * tokens
    files = spark.read.format("binaryFile").load(folder)
    if "shard" not in files.columns:  # nothing was written
        return spark.createDataFrame([], schema)
    files = files.select(F.col("shard").cast("bigint").alias("shard"), "length", "content")
    # One number for each shard: the slot of its first record.
    sizes = sorted((row["shard"], row["length"] // kind.itemsize) for row in files.select("shard", "length").toLocalIterator())
    first = dict(zip((shard for shard, _ in sizes), accumulate([0] + [n for _, n in sizes])))
    wanted = [shard for shard, n in sizes if first[shard] + n > start]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                found = np.frombuffer(content.as_buffer(), kind)
                for at in range(max(0, start - first[shard]), len(found), 4096):
                    some = found[at:at + 4096]
                    record = np.arange(at, at + len(some))
                    ids = pa.array(some["doc_id"].copy(), mask=some["doc_id"] == NO_ID)
                    columns = [pa.array(first[shard] + record), pa.array(np.full(len(some), shard)), pa.array(record * kind.itemsize),
                               ids, pa.array(some["start"].copy()), pa.array(some["n_tokens"].astype(np.int64))]
                    if tokens:
                        columns.append(pa.array([ids.tobytes() for ids in some["tokens"]], pa.binary()))
                    yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in schema.split(", ")])

    least = min(wanted, default=0)
    return files.where(F.col("shard") >= least).select("shard", "content").mapInArrow(read, schema)
