"""Find license declarations in texts by diagonal voting.

Texts and license templates are cut into rolling pairs of words. The hash of each pair is joined to the
template positions that have it, and every match votes for a diagonal: the place in the text at which
the template would start. A phrase that stands in the text word for word fills its diagonal. A notice
with words added or left out spreads over neighbouring diagonals, which are merged and then searched for
stretches of text, not much longer than the notice, that hold most of its different parts. Full license
texts are found in the same way; they vote only with pairs of telling words, which ordinary texts seldom have.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidymart.llm.license_texts import FULL_TEXTS, NOTICES, PHRASES
from tidymart.llm.texts import WORD_PATTERN, words

# A pair of these says nothing about a license and casts no vote.
PLAIN_WORDS = set("a an and any are as at be by for from in is it of on or that the this to under was with".split())
MAX_SHIFT = 3  # diagonals up to so far apart belong to one notice; a tenth of its length if that is more
LEAST_COVERAGE = 0.7  # of a notice's voting pairs


def template_pairs(phrases: dict[str, str], notices: list[tuple[str, str]], full_texts: list[tuple[str, str]]) -> list[tuple]:
    """Rows (pair, template, label, exact, position, votes needed, words) of all templates."""
    rows = []
    # The number says how many plain words a pair may have to cast a vote.
    templates = [(*p, 2) for p in phrases.items()] + [(*n, 1) for n in notices] + [(*t, 0) for t in full_texts]
    for number, (label, text, plain) in enumerate(templates, 1):
        found = [w.decode() for w in words(text.encode())]
        if len(found) < 2:
            raise ValueError(f"a template needs two words or more: {text!r}")
        pairs = [(n, f"{a} {b}") for n, (a, b) in enumerate(zip(found, found[1:])) if (a in PLAIN_WORDS) + (b in PLAIN_WORDS) <= plain]
        rows += [(pair, number, label, plain == 2, at, len(pairs), len(found)) for at, pair in pairs]
    return rows


def stretches(matches: list[tuple[int, int]], needed: int, length: int) -> list[tuple[int, int, float]]:
    """Stretches (start, end, coverage) of a text that declare a notice; of overlapping ones the fullest.

    ``matches`` are pairs (place in the text, position in the notice), sorted; the notice has ``needed``
    positions that vote and ``length`` words.
    """
    longest = max(2 * needed, length * 5 // 4) + 2 * max(MAX_SHIFT, length // 10)
    last: dict[int, int] = {}  # where each position was seen last
    out: list[tuple[int, int, float]] = []
    for place, at in matches:
        last[at] = place
        near = [p for p in last.values() if place + 2 - p <= longest]
        if len(near) < LEAST_COVERAGE * needed:
            continue
        found = (min(near), place + 2, len(near) / needed)
        if not out or found[0] >= out[-1][1]:
            out.append(found)
        elif (found[2], found[0] - found[1]) > (out[-1][2], out[-1][0] - out[-1][1]) and (len(out) < 2 or found[0] >= out[-2][1]):
            out[-1] = found
    return out


def notice_places(matches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """``stretches`` of each row; none for a missing list."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())]))
    for found, needed, length in matches:
        rows = ([(m["place"], m["at"]) for m in row or ()] for row in found.to_pylist())
        yield pa.array([[dict(zip(("start", "end", "coverage"), s)) for s in stretches(row, n, size)]
                        for row, n, size in zip(rows, needed.to_pylist(), length.to_pylist())], kind)


def license_scan(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                 phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                 full_texts: list[tuple[str, str]] = FULL_TEXTS) -> DataFrame:
    """One row per row of ``docs`` with the licenses that its text declares.

    Columns: the id, ``n_words``, ``places`` (array of (``label``, ``exact``, ``start``, ``end``, ``coverage``),
    positions in words, ends exclusive; ``exact`` marks the given phrases). Places are sorted by start. A
    missing, empty or wordless text has no words and no places; repeated rows each keep their own row.
    """
    spark = docs.sparkSession
    # Every text also brings one empty pair, which meets template 0, so that all rows stay.
    templates = spark.createDataFrame([("", 0, "", False, 0, 1, 0), *template_pairs(phrases, notices, full_texts)],
                                      "template_pair string, template int, label string, exact boolean, at int, needed int, length int")
    templates = templates.withColumn("hash", F.xxhash64("template_pair"))
    found = F.regexp_extract_all(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD_PATTERN), F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))),
                       F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    rolling = (docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), found.alias("words"))
               .select("id", "row", F.size("words").cast("bigint").alias("n_words"),
                       F.posexplode(F.concat(pairs, F.array(F.lit("")))).alias("place", "pair")))
    # The templates come from memory, under a thousand short rows, so they are safe to broadcast. Lower-casing
    # must not turn a letter beyond ASCII into one of the template's, so the sizes in bytes must agree.
    votes = (rolling.withColumn("hash", F.xxhash64(F.lower("pair"))).join(F.broadcast(templates), "hash")
             .where((F.lower("pair") == F.col("template_pair")) & (F.octet_length("pair") == F.octet_length("template_pair")))
             .groupBy("id", "row", "n_words", "template", "label", "exact", "needed", "length",
                      F.when(F.col("template") > 0, F.col("place") - F.col("at")).otherwise(0).alias("diagonal"))
             .agg(F.count(F.lit(1)).alias("votes"), F.min("place").alias("start"), (F.max("place") + 2).alias("end"),
                  F.collect_list(F.when(~F.col("exact"), F.struct("place", "at"))).alias("matches")))

    same = Window.partitionBy("id", "row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(same) > F.greatest(F.lit(MAX_SHIFT), F.floor(F.col("length") / 10)), F.lit(True)) | F.col("exact")
    merged = (votes.withColumn("apart", apart.cast("int")).withColumn("band", F.sum("apart").over(same))
              .groupBy("id", "row", "n_words", "template", "label", "exact", "needed", "length", "band")
              .agg((F.sum("votes") / F.col("needed")).alias("coverage"), F.min("start").cast("bigint").alias("start"),
                   F.max("end").cast("bigint").alias("end"), F.flatten(F.collect_list("matches")).alias("matches")))
    # Few bands have votes enough for a notice; only their matches are looked at one by one.
    enough = (F.col("template") > 0) & ~F.col("exact") & (F.col("coverage") >= LEAST_COVERAGE)
    look = F.arrow_udf(notice_places, "array<struct<start: bigint, end: bigint, coverage: double>>")
    notices_found = F.transform(look(F.when(enough, F.sort_array("matches")), "needed", "length"), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.col("label"), F.col("exact"), s["coverage"].alias("coverage")))
    phrase = F.filter(F.array(F.struct("start", "end", "label", "exact", "coverage")), lambda p: p["coverage"] == 1)
    places = F.when(F.col("exact"), phrase).otherwise(notices_found)
    return (merged.withColumn("found", places).groupBy("id", "row", "n_words")
            .agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("places"))
            .select(F.col("id").alias(id_column), "n_words", "places"))
