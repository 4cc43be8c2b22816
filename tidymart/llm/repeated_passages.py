"""Remove passages that repeat across documents, found by level-wise doubling.

A window of n words can only repeat if the windows within it do. So short windows are counted first,
and only those that occur in several documents are extended to twice their length, until the wanted
length is reached or no candidate is left:

    7 -> 13 words (for passages of 13 words);  7 -> 13 -> 25 -> 50 words (for passages of 50)

A long window is represented at a shorter level by one window within it, the one with the smallest hash.
Equal windows choose equal representatives, so nothing is lost, and only about every fourth short
window has to be counted at all. The hash of a window is made from the hashes of its two halves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.llm.stages import stored
from tidymart.llm.texts import SLICE_ROWS

SHORTEST = 8  # longest window that the first level counts


def levels(window_words: int) -> list[int]:
    """Window lengths from the first level to the wanted one, each at most twice the one before."""
    lengths = [window_words]
    while lengths[0] > SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each window of ``length`` words, from the words' hashes."""
    if length == 1 or len(words) < length:
        return words if len(words) >= length else words[:0]
    half = (length + 1) // 2
    parts = window_hashes(words, half)
    mixed = parts[:len(words) - length + 1] * np.uint64(0x9E3779B97F4A7C15) + parts[length - half:]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def representatives(words: np.ndarray, length: int, window_words: int) -> np.ndarray:
    """For each window of ``window_words`` words the smallest hash of the windows of ``length`` words in it."""
    smallest = window_hashes(words, length)
    # Minima over spans that double in width, then two overlapping spans for the whole width.
    width, span = window_words - length + 1, 1
    while 2 * span <= width:
        smallest, span = np.minimum(smallest[:-span], smallest[span:]), 2 * span
    return np.minimum(smallest[:len(smallest) - (width - span)], smallest[width - span:])


def _word_hashes(text: bytes | None) -> tuple[list[bytes], np.ndarray]:
    found = (text or b"").split()
    return found, pd.util.hash_array(np.array(found, dtype=object), categorize=False) if found else np.empty(0, np.uint64)


def _pairs(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[list[tuple[bytes | None, np.ndarray | None]]]:
    """Texts with the hashes found for them, in slices that bound the memory of Python objects."""
    for text, marks in texts:
        for at in range(0, len(text), SLICE_ROWS):
            yield [(t.as_py(), np.asarray(m.values).view(np.uint64) if m.is_valid else None)
                   for t, m in zip(text.slice(at, SLICE_ROWS), marks.slice(at, SLICE_ROWS))]


def candidates(text: Column, marks: Column, level: int, window_words: int) -> Column:
    """Distinct hashes at ``level`` of the windows whose shorter level is among ``marks`` (all, at the first)."""
    lengths = levels(window_words)

    @F.arrow_udf("array<bigint>")
    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for rows in _pairs(batches):
            out = []
            for value, repeated in rows:
                words = _word_hashes(value)[1]
                if len(words) < window_words:
                    out.append([])
                    continue
                hashes = representatives(words, lengths[level], window_words)
                if level:
                    hashes = hashes[np.isin(representatives(words, lengths[level - 1], window_words), repeated)]
                out.append(np.unique(hashes).view(np.int64))
            yield pa.array(out, pa.list_(pa.int64()))

    return apply(text.cast("binary"), marks)


def without_windows(text: Column, marks: Column, window_words: int) -> Column:
    """``n_words``, ``n_removed`` and the ``text`` left when all words of the windows in ``marks`` are removed."""

    @F.arrow_udf("n_words bigint, n_removed bigint, text string")
    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for rows in _pairs(batches):
            counts, removed, texts = [], [], []
            for value, repeated in rows:
                if repeated is None or not len(repeated):
                    found = (value or b"").split()
                    keep = None
                else:
                    found, words = _word_hashes(value)
                    starts = np.flatnonzero(np.isin(window_hashes(words, window_words), repeated))
                    change = np.bincount(starts, minlength=len(found) + 1) - np.bincount(starts + window_words, minlength=len(found) + 1)
                    keep = np.cumsum(change)[:len(found)] == 0
                counts.append(len(found))
                removed.append(0 if keep is None else len(found) - int(keep.sum()))
                texts.append(b" ".join(found if keep is None else [w for w, k in zip(found, keep) if k]))
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "text"])

    return apply(text.cast("binary"), marks)


def repeated_windows(docs: DataFrame, window_words: int) -> DataFrame:
    """``id`` and ``marks``: the hashes of each document's windows that also stand in one with a smaller id.

    ``docs`` has the columns ``id`` and ``text``. Only hashes and ids are shuffled, and copies are counted
    before the shuffle, so a passage that a third of all documents share is no burden to any one task.
    """
    marks, none = None, F.lit(None).cast("array<bigint>")
    lengths = levels(window_words)
    for level in range(len(lengths)):
        texts = docs.withColumn("marks", none) if marks is None else docs.join(marks, "id")
        found = stored(texts.select("id", candidates(F.col("text"), F.col("marks"), level, window_words).alias("hashes")), f"windows-{lengths[level]}")
        windows = found.select("id", F.explode("hashes").alias("window"))
        repeated = stored(windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                          .where(F.col("first") < F.col("last")).select("window", "first"), "repeated")
        wanted = F.col("id") > F.col("first") if level == len(lengths) - 1 else F.lit(True)
        marks = stored(windows.join(repeated, "window").where(wanted).groupBy("id").agg(F.collect_list("window").alias("marks")), "marks")
        if marks.isEmpty():
            break
    return marks


def without_repeats(docs: DataFrame, *, window_words: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and the ``text`` that is left.

    A word goes if any window of ``window_words`` consecutive words around it also stands in a document with a
    smaller id; words are split at white space and compared as they are. What is left is joined by single
    spaces. Windows are judged on the input, so the document with the smallest id keeps the passage.
    Missing and empty texts have no words. Rows without an id are left whole and remove nothing elsewhere.
    Rows that repeat an id count as one document. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marks = repeated_windows(rows.where("id IS NOT NULL"), window_words)
    left = without_windows(F.col("text"), F.col("marks"), window_words)
    return rows.join(marks, "id", "left").select(F.col("id").alias(id_column), left.alias("left")).select(id_column, "left.*")
