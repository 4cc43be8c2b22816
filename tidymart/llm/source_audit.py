"""How far the vocabulary of each source differs from the other sources of its language.

Terms are counted by sorting pointers. Each task takes the texts of a slice as one Arrow buffer, points at every
place where a term starts, and sorts the pointers by multikey quicksort: by the first eight bytes, then
only the runs that are still equal by their next eight. A run of equal pointers is one term, and its places
give the counts by source and the number of documents. No text is copied and no term becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidymart.llm.stages import stored

# Letters and everything beyond ASCII belong to terms; A-Z count as a-z, all else separates.
TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 0 for b in range(256)], np.uint8)
SLICE_BYTES = 8 << 20  # text sorted at once
BLOCK_CELLS = 1 << 20  # terms times sources compared at once
UNIT = 1_000_000_000  # shares of a vocabulary are counted in these parts
MAX_GROUPS = 10_000  # every source is compared with every other, so sources are few


def sorted_runs(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the pointers by term, and the number of each one's run of equal terms in that order.

    ``text`` has eight more bytes than the pointers reach. Equal terms keep their order.
    """
    eights = np.ndarray(len(text) - 7, ">u8", text, 0, (1,))
    order, run = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    active, depth = np.arange(len(starts)), 0
    while len(active):
        pointers = order[active]
        left = np.clip(lengths[pointers] - depth, 0, 8).astype(np.uint64)
        at = np.minimum(starts[pointers] + depth, len(eights) - 1)
        bits = np.uint64(64) - np.uint64(8) * np.maximum(left, np.uint64(1))
        keys = np.where(left > 0, eights[at].astype(np.uint64) >> bits << bits, np.uint64(0))
        by_key = np.lexsort((keys, run[active])) if depth else np.argsort(keys, kind="stable")
        order[active], keys = pointers[by_key], keys[by_key]
        # A run now ends wherever the key changes, too.
        ends = np.zeros(len(order), bool)
        ends[active[1:]] = keys[1:] != keys[:-1]
        ends[1:] |= run[1:] != run[:-1]
        run, depth = np.cumsum(ends), depth + 8
        longest = np.zeros(run[-1] + 1, np.int64)
        np.maximum.at(longest, run, lengths[order])
        active = np.flatnonzero((longest[run] > depth) & (np.bincount(run)[run] > 1))
    return order, run


def term_counts(texts: pa.Array, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of a slice of texts by group: (term, group, occurrences, documents), without repeated pairs."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    data = texts.buffers()[2]
    text = np.zeros(offsets[-1] - offsets[0] + 8, np.uint8)
    if data is not None:
        text[:-8] = TERM_BYTES[np.frombuffer(data, np.uint8, offsets[-1] - offsets[0], offsets[0])]
    offsets = offsets - offsets[0]
    inside = text != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1]  # a text starts anew, whatever the one before it ended with
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    stops = ~inside
    stops[offsets] = True
    ends = np.flatnonzero(stops)
    lengths = ends[np.searchsorted(ends, starts, "right")] - starts
    if not len(starts):
        return pa.array([], pa.string()), *[np.empty(0, np.int64)] * 3
    order, run = sorted_runs(text, starts, lengths)
    document = np.searchsorted(offsets, starts[order], "right") - 1
    new = np.ones(len(order), bool)  # the first place of a term in a document
    new[1:] = (run[1:] != run[:-1]) | (document[1:] != document[:-1])
    n_groups = int(groups.max()) + 1
    cells, where, counts = np.unique(run * n_groups + groups[document], return_inverse=True, return_counts=True)
    some = order[np.searchsorted(run, cells // n_groups)]  # one place of each term
    size, to = lengths[some], np.concatenate([[0], np.cumsum(lengths[some])])
    letters = text[np.repeat(starts[some] - to[:-1], size) + np.arange(to[-1])]
    terms = pa.Array.from_buffers(pa.large_string(), len(some), [None, pa.py_buffer(to.astype(np.int64)), pa.py_buffer(letters)])
    return terms.cast(pa.string()), cells % n_groups, counts, np.bincount(where, new).astype(np.int64)


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` of all terms in texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(batch):
                done = sizes[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
                part = batch.slice(at, to - at)
                at = to
                names = pa.StructArray.from_arrays([part["lang"], part["source"]], ["lang", "source"]).to_pylist()
                codes: dict = {}
                group = np.array([codes.setdefault((name["lang"], name["source"]), len(codes)) for name in names])
                terms, of_group, n, documents = term_counts(part["text"].cast(pa.string()), group)
                langs, sources = (pa.array(column, pa.string()) for column in zip(*codes))
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(of_group)), sources.take(pa.array(of_group)), terms, pa.array(n, pa.int64()),
                                                  pa.array(documents)], ["lang", "source", "term", "n", "docs"])

    found = docs.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str) -> str:
    """SQL for 1 + floor(UNIT * (count + 1) / total), exact for any bigint."""
    return f"1 + CAST({count} + 1 AS DECIMAL(20, 0)) * {UNIT} div CAST({total} AS DECIMAL(20, 0))"


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same as ``share`` for arrays, in three steps that each stay within 64 bits."""
    high, rest = np.divmod((counts + 1) * 10_000, totals)
    middle, rest = np.divmod(rest * 10_000, totals)
    return 1 + high * 100_000 + middle * 10 + rest * 10 // totals


def pair_sums(kept: DataFrame, totals: dict[str, tuple[list[str], list[int]]]) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: how far each source is from each other one, over all kept terms.

    ``totals`` has each language's sources with the denominators of their shares. Each task adds up its own
    terms, so it returns one number for each pair of sources.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(names), len(names)), np.int64) for lang, (names, _) in totals.items()}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                names, sizes = totals[lang]
                lists = batch.filter(pc.equal(batch["lang"], lang))["by_source"]
                step = max(1, BLOCK_CELLS // len(names))
                for at in range(0, len(lists), step):
                    part = lists.slice(at, step)
                    places, cells = pc.list_parent_indices(part).to_numpy(), part.flatten()
                    counts = np.zeros((len(part), len(names)), np.int64)
                    counts[places, pc.index_in(cells.field("source"), pa.array(names)).to_numpy()] = cells.field("n").to_numpy()
                    shares = _shares(counts, np.array(sizes))
                    for row in range(len(names)):
                        sums[lang][row] += ((shares[:, row:row + 1] - shares) ** 2 // shares).sum(0)
        rows = [(lang, a, b, int(found[i, j])) for lang, found in sums.items() if found.any()
                for i, a in enumerate(totals[lang][0]) for j, b in enumerate(totals[lang][0]) if i != j]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.string()] * 3 + [pa.int64()])] if rows
                                         else [pa.array([], kind) for kind in [pa.string()] * 3 + [pa.int64()]], ["lang", "source", "item", "value"])

    partial = kept.select("lang", "by_source").mapInArrow(add_up, "lang string, source string, item string, value bigint")
    return partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, *, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Which sources of a language differ, and by which terms: ``lang, source, part, item, value, rank``.

    ``docs`` has ``text``, ``lang`` and ``source``; missing values count as ''. A language's vocabulary are the
    terms in at least ``min_docs`` of its documents. The share p of a term in a source is counted in
    billionths, with one occurrence added to every term, and a source differs from another with shares q by
    the sum of (p - q)^2 / q over the vocabulary.

    Part ``pair`` has that sum for each other source of the language (0 without a vocabulary), part ``term``
    the source's ``top_terms`` terms that stand out most from the language as a whole. ``rank`` counts from 1
    by falling value, ties in byte order of the item. Sources without any term are listed all the same; an
    empty table gives no rows. More than ``MAX_GROUPS`` pairs of language and source are an error.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(count_terms(rows), "terms")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("by_source"))
                  .where(F.col("docs") >= min_docs), "vocabulary")
    places = kept.select("lang", "term", "lang_n", F.explode("by_source").alias("s")).select("lang", "term", "lang_n", "s.source", "s.n")
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_size"))
    groups = stored(rows.select("lang", "source").distinct().join(sizes, "lang", "left")
                    .join(places.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left")
                    .select("lang", "source", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("terms", "lang_size", "size")]), "sources")
    listed = groups.orderBy("lang", "source").limit(MAX_GROUPS + 1).collect()
    if len(listed) > MAX_GROUPS:
        raise ValueError(f"more than {MAX_GROUPS} pairs of language and source")
    totals: dict[str, tuple[list[str], list[int]]] = {}
    for g in listed:
        names, denominators = totals.setdefault(g["lang"], ([], []))
        names.append(g["source"])
        denominators.append(g["size"] + g["terms"])

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where(F.col("source") != F.col("item"))
             .join(pair_sums(kept, totals), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("bigint")).alias("value")))
    terms = (places.join(groups, ["lang", "source"])
             .withColumn("p", F.expr(share("n", "size + terms"))).withColumn("q", F.expr(share("lang_n", "lang_size + terms")))
             .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)))
