"""Pack documents into training sequences with an order-preserving dynamic program.

The tokens of a partition's documents form one stream in reading order. A sequence is a window of
the stream of at most ``length`` tokens, and windows may end at document ends for free, at sentence
ends for a small penalty, and inside overlong sentences for a larger one. With ``best[j]`` the
least cost of a stream cut at boundary j,

    best[j] = min over boundaries i within `length` tokens before j of
              best[i] + (length - (at[j] - at[i])) + penalty[j]

where the bracket is the padding. The minimum slides along the stream, so a monotone queue finds it
in constant time per boundary. Partitions are packed independently and the stream is cut as it is
read, so no document, group or partition is ever held whole and nothing is shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.llm.texts import slices
from tidymart.llm.tokens import encode, load_tokenizer

SENTENCE_PENALTY = 8  # a cut at a sentence end weighs as much as so many padding tokens
INNER_PENALTY = 24  # a cut inside a sentence
INNER_STEP = 16  # sentences of over four such steps may be cut at every step


def window_cuts(at: list[int], penalty: list[int], length: int) -> list[int]:
    """The cheapest cuts, from at[0] to at[-1], for boundaries at most ``length`` apart."""
    reach = [0] * len(at)  # best[i] + at[i], the part of the cost that the next window sees
    previous = [0] * len(at)
    queue = deque([0])
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > length:
            queue.popleft()
        i = previous[j] = queue[0]
        now = reach[j] = reach[i] + length + penalty[j]
        while queue and reach[queue[-1]] >= now:
            queue.pop()
        queue.append(j)
    cuts, j = [at[-1]], len(at) - 1
    while j:
        j = previous[j]
        cuts.append(at[j])
    return cuts[::-1]


def boundaries(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[list[int], list[int]]:
    """Where a stream may be cut and at what penalty; ``ends`` are the document ends."""
    sentence = np.flatnonzero(ends_sentence[ids]) + 1
    known = np.union1d(np.union1d(sentence, ends), [0, len(ids)])
    inner = np.arange(INNER_STEP, len(ids), INNER_STEP)
    gap = np.searchsorted(known, inner)
    inner = inner[known[gap] - known[gap - 1] > 4 * INNER_STEP]
    at = np.union1d(known, inner)
    penalty = np.full(len(at), INNER_PENALTY)
    penalty[np.searchsorted(at, sentence)] = SENTENCE_PENALTY
    penalty[np.searchsorted(at, ends)] = 0
    return at.tolist(), penalty.tolist()


def pack(docs: DataFrame, tokenizer: str, *, id_column: str = "doc_id", text_column: str = "text",
         length: int = 1024) -> DataFrame:
    """Pieces of documents in training sequences of at most ``length`` tokens.

    ``tokenizer`` is the content of a byte-level BPE tokenizer's JSON file. A row is a piece: the
    document's id, ``start`` (its tokens before the piece), ``length``, ``doc_tokens`` (with the
    end id), ``sequence_id``, ``offset`` within the sequence, and ``ids``, the token ids as
    little-endian unsigned 32-bit numbers. A string in a text that spells one of the tokenizer's added
    tokens, such as ``<|endoftext|>``, is that token. Every token lies in exactly one piece. A missing or
    empty text is a document of just its end id; repeated rows are packed each for itself.
    """
    if length < 4 * INNER_STEP:
        raise ValueError(f"sequences must have room for {4 * INNER_STEP} tokens")
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(shared.value)
        ends_sentence = np.array([encoder.decode_single_token_bytes(n).rstrip(b" ")[-1:] in (b".", b"!", b"?", b"\n")
                                  for n in range(encoder.n_vocab)])
        sequence = TaskContext.get().partitionId() << 33
        tail, names, starts, sizes = np.empty(0, np.uint32), [], np.empty(0, np.int64), np.empty(0, np.int64)

        def cut(last: bool) -> pa.RecordBatch:
            """Emit the windows of the stream so far; all but the last few unless it has ended."""
            nonlocal tail, names, starts, sizes, sequence
            cuts = np.array(window_cuts(*boundaries(tail, (starts + sizes)[starts + sizes <= len(tail)], ends_sentence), length))
            if not last:
                cuts = cuts[:max(1, len(cuts) - 3)]
            done = cuts[-1]
            edges = np.union1d(cuts, starts[(starts > 0) & (starts < done)])
            begin, size = edges[:-1], np.diff(edges)
            doc, window = np.searchsorted(starts, begin, "right") - 1, np.searchsorted(cuts, begin, "right") - 1
            content = tail[:done].astype("<u4").tobytes()
            out = pa.RecordBatch.from_arrays([
                pa.array([names[d] for d in doc], id_kind), pa.array(begin - starts[doc]), pa.array(size), pa.array(sizes[doc]),
                pa.array(sequence + window), pa.array(begin - cuts[window]),
                pa.array([content[4 * a:4 * b] for a, b in zip(edges[:-1], edges[1:])], pa.binary()),
            ], ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += len(cuts) - 1
            open_docs = int(np.searchsorted(starts + sizes, done, "right"))
            tail, names, starts, sizes = tail[done:], names[open_docs:], starts[open_docs:] - done, sizes[open_docs:]
            return out

        id_kind = None
        for batch in slices(batches):
            id_kind = batch.schema.field("id").type
            found = [encode(encoder, text, added_tokens=True) for text in batch.column("text").to_pylist()]
            if found:
                new = np.array([len(ids) for ids in found], np.int64)
                starts = np.append(starts, len(tail) + np.cumsum(new) - new)
                sizes, names = np.append(sizes, new), names + batch.column("id").to_pylist()
                tail = np.concatenate([tail, *found])
                yield cut(last=False)
        if len(tail):
            yield cut(last=True)

    return source.mapInArrow(run, f"id {id_type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
                                  "offset bigint, ids binary").withColumnRenamed("id", id_column)
