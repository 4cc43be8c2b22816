"""Near-duplicate texts by SimHash fingerprints of word shingles.

A fingerprint is 64 bits, one for each bit position set in more than half of the shingles' XXH64
values. Two texts are linked when their fingerprints differ in at most ``max_distance`` bits.

The links come from an inverted index over byte positions. A fingerprint has eight positional
bytes; two that differ in at most d bits share at least 8 - d of them. Tallying shared bytes pair
by pair would list every pair of a dense group, so the index is keyed by the tally's goal: each
posting list stands for one choice of 8 - d positions and the bytes found there, and only
fingerprints that reach the guaranteed number of matches meet in a list. Members of a list can
differ only in the d remaining bytes, so a list has at most 256 ** d entries however many texts
there are. Within a list the true bit distances are verified and the links kept as a forest: enough
to connect all that are connected, never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.llm.texts import SPACED_WORDS, map_texts, words
from tidymart.operators.graph import connected_components
from tidymart.operators.materialize import materialize

SEED = 42
CHUNK = 1 << 16  # shingles whose bits are summed at once, which bounds memory for very long texts


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    found = words(text, SPACED_WORDS)
    if not found:
        return 0
    shingles = (list(map(b" ".join, zip(*(found[i:] for i in range(shingle_words)))))
                if len(found) >= shingle_words else [b" ".join(found)])
    ones = np.zeros(64, np.int64)
    for at in range(0, len(shingles), CHUNK):
        digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles[at:at + CHUNK]])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of ``text`` as a bigint column; missing and wordless texts give 0."""
    return map_texts(text, "bigint", lambda: lambda values: (fingerprint(v, shingle_words) for v in values))


def linked(members: list[int], max_distance: int) -> list[tuple[int, int]]:
    """A forest over distinct unsigned ``members`` joining all that chains of small distances connect."""
    left, links = set(members), []
    free = 0
    for member in members:
        free |= member ^ members[0]
    bits = [1 << i for i in range(64) if free >> i & 1]
    masks = [sum(chosen) for k in range(1, max_distance + 1) for chosen in combinations(bits, k)] if len(members) > 64 else []
    while left:
        queue = [left.pop()]
        while queue and left:
            one = queue.pop()
            near = ({one ^ mask for mask in masks} & left if masks and len(left) > len(masks)
                    else {other for other in left if (one ^ other).bit_count() <= max_distance})
            left -= near
            queue.extend(near)
            links.extend((one, other) for other in near)
    return links


def near_pairs(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (src, dst) that connect the distinct values of the bigint column ``fingerprint``."""
    if not 0 <= max_distance <= 3:
        raise ValueError("the positional index serves distances of 0 to 3 bits")
    masks = [sum(0xFF << 8 * position for position in chosen) for chosen in combinations(range(8), 8 - max_distance)]
    postings = F.explode(F.array(*[
        F.struct(F.lit(n).alias("positions"),
                 F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64)).cast("bigint")).alias("shared"))
        for n, mask in enumerate(masks)]))

    @F.arrow_udf("array<struct<src: bigint, dst: bigint>>")
    def verified(lists: pa.Array) -> pa.Array:
        signed = lambda x: x - (x >> 63 << 64)
        links = [[{"src": signed(a), "dst": signed(b)} for a, b in linked([m % (1 << 64) for m in members], max_distance)]
                 for members in lists.to_pylist()]
        return pa.array(links, pa.list_(pa.struct([("src", pa.int64()), ("dst", pa.int64())])))

    return (fingerprints.select("fingerprint", postings.alias("posting"))
            .groupBy("posting").agg(F.collect_list("fingerprint").alias("members"))
            .where(F.size("members") > 1)
            .select(F.explode(verified("members")).alias("link")).select("link.*").distinct())


def fingerprint_groups(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Each distinct ``fingerprint`` with ``root``, one fingerprint that stands for its component."""
    distinct = signatures.select("fingerprint").distinct()
    roots = connected_components(near_pairs(distinct, max_distance))
    return (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .select("fingerprint", F.coalesce("component", "fingerprint").alias("root")))


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among all texts that a chain of links reaches, the text
    itself included. Missing and wordless texts share fingerprint zero and are linked like any
    others. Rows without an id keep their row; a component in which no row has an id has none.
    """
    signatures = materialize(docs.select(F.col(id_column).alias("id"),
                                         simhash(F.col(text_column), shingle_words).alias("fingerprint")), "signatures")
    firsts = signatures.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = materialize(fingerprint_groups(signatures, max_distance).join(firsts, "fingerprint"), "groups")
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (signatures.join(groups.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: the one with the smallest id.

    Rows with an id go before rows without one; rows equal in id and text count as one. Only ids,
    digests and fingerprints are grouped; each text moves once, to meet the list of kept rows.
    """
    digest = F.xxhash64(F.col(text_column))
    signatures = materialize(docs.select(F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"),
                                                  digest.alias("digest")).alias("row_key"),
                                         simhash(F.col(text_column), shingle_words).alias("fingerprint")), "signatures")
    # Copies meet by a partial aggregation first, so a large group never gathers in one task of the join.
    firsts = signatures.groupBy("fingerprint").agg(F.min("row_key").alias("first"))
    kept = (firsts.join(fingerprint_groups(signatures, max_distance), "fingerprint")
            .groupBy("root").agg(F.min("first").alias("kept")).select(F.struct("kept.id", F.coalesce("kept.digest", F.lit(0)).alias("digest")).alias("key")))
    # One key column of one type (a digest is never null), so that joining and removing repeated rows share a shuffle.
    keyed = docs.select(F.struct("*").alias("row"), F.struct(F.col(id_column).alias("id"), digest.alias("digest")).alias("key"))
    return keyed.join(kept, "key").dropDuplicates(["key"]).select("row.*")
