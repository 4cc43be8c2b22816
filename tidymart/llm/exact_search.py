"""Exact top-k search by inner product: a Voronoi join of queries and vectors.

Vectors and queries are grouped by their nearest pivot. Summaries of the groups (size, radius) give
each query cell a score that its k best matches are sure to reach, and Cauchy-Schwarz gives every
vector the highest score it could have with any query of the cell:

    <q, v> <= <p, c> + |q - p| |c| + |q| |v - c|      for pivots p of the query, c of the vector

Only vectors that may reach a cell's sure score are sent there. Queries are solved in groups of bounded
size, made of neighbouring cells or of parts of a large one, each against blocks of the vectors that it
needs, and the blocks' best are merged.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidymart.operators.materialize import materialize

LEAST_PIVOTS = 64  # their number grows with the root of the table's size
GROUP_QUERIES = 2048  # queries solved together
BLOCK_VECTORS = 16384  # vectors that they meet at once


def _matrix(column: pa.Array | pd.Series, width: int) -> np.ndarray:
    """Arrays of numbers as one matrix, short ones filled with zeros."""
    rows = column.to_pylist() if isinstance(column, pa.Array) else column
    out = np.zeros((len(rows), width))
    for n, row in enumerate(rows):
        out[n, :len(row)] = row
    return out


def scaled_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` with components floor(scale * x); rows without an id or a finite vector are left out."""
    x = F.col(vector_column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(x.isNotNull() & F.col(id_column).isNotNull() & finite)
            .select(F.col(id_column).cast("bigint").alias("id"),
                    F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector")))


def top_k(vectors: DataFrame, is_query, *, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
          scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: ``query_id``, ``rank``, ``id``, ``score``.

    ``is_query`` is a condition on the column ``id``; queries are searched against all other ids. Ties go to
    the smaller id. Scores are exact integers up to 2 ** 53. Rows with a missing id, vector or component or
    with a component that is not finite take no part; shorter vectors count as filled with zeros. A query
    with fewer than ``k`` others gets them all, and an empty table gives no rows. Rows that repeat an id are
    one query, the smallest of their vectors, and each a vector of its own towards other queries.
    """
    rows = materialize(scaled_vectors(vectors, id_column, vector_column, scale), "vectors")
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    # The pivots are the same for the same rows.
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(max(LEAST_PIVOTS, isqrt(n) // 16)).collect()
    pivots = _matrix(pd.Series([row["vector"] for row in sample]), width)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"), width)
            squares = (points ** 2).sum(1)[:, None] - 2 * points @ pivots.T + (pivots ** 2).sum(1)
            cell = squares.argmin(1)
            away = np.linalg.norm(points - pivots[cell], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(cell), pa.array(away),
                                              pa.array(np.linalg.norm(points, axis=1))], ["id", "vector", "cell", "away", "norm"])

    placed = materialize(rows.mapInArrow(assign, "id bigint, vector array<double>, cell bigint, away double, norm double"), "cells")
    summary = placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.max("away").alias("radius"), F.count_if(is_query).alias("queries"),
        F.max(F.when(is_query, F.col("away"))).alias("query_radius"), F.max(F.when(is_query, F.col("norm"))).alias("query_norm")).collect()
    asked = placed.where(is_query).groupBy("id").agg(F.min(F.struct("vector", "cell")).alias("one"), F.count(F.lit(1)).alias("copies"))
    copies = {row["cell"]: row["copies"] for row in asked.groupBy("one.cell").agg(F.max("copies").alias("copies")).collect()}
    plan = _plan(summary, copies, pivots, k)
    if not plan:
        return placed.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")

    @F.arrow_udf("array<int>")
    def needed_by(cell: pa.Array, away: pa.Array) -> pa.Array:
        """The sets of queries in which a vector may have a place."""
        cells, far = cell.to_numpy(), away.to_numpy()
        needs = [np.any([base[cells] + norm * far >= sure for base, norm, sure in members], axis=0) for _, members in plan]
        return pa.array([np.flatnonzero(row).tolist() for row in np.array(needs).T], pa.list_(pa.int32()))

    queries, data = deal(asked.select("id", "one.*"), placed.select("id", "vector", F.explode(needed_by("cell", "away")).alias("set")), plan)

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.sort_values("id", kind="stable")
        ids, points = right["id"].to_numpy(), _matrix(right["vector"], width)
        found = []
        for at in range(0, len(left) if len(right) else 0, 256):
            some = left.iloc[at:at + 256]
            asked = some["id"].to_numpy()
            scores = _matrix(some["vector"], width) @ points.T
            scores[asked[:, None] == ids] = -np.inf
            # The k-th best score, then everything that reaches it: ties are settled by id below.
            edge = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(some), -np.inf)
            query, place = np.nonzero((scores >= edge[:, None]) & (scores > -np.inf))
            best = pd.DataFrame({"query_id": asked[query], "row": query, "id": ids[place], "score": scores[query, place].astype(np.int64)})
            found.append(best.sort_values(["row", "score", "id"], ascending=[True, False, True]).groupby("row").head(k))
        return pd.concat(found)[["query_id", "id", "score"]] if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    local = queries.groupBy("set", "group", "block").cogroup(data.groupBy("set", "group", "block")).applyInPandas(solve, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def deal(queries: DataFrame, needed: DataFrame, plan: list[tuple[dict[int, int], list[tuple]]]) -> tuple[DataFrame, DataFrame]:
    """Queries and vectors with the ``group`` and ``block`` in which they meet.

    A set of queries is dealt over groups of about GROUP_QUERIES, and the vectors that it needs over blocks of
    about BLOCK_VECTORS. Each group meets each block once, and no other vectors.
    """
    found = {row["set"]: row["n"] for row in needed.groupBy("set").agg(F.count(F.lit(1)).alias("n")).collect()}
    blocks = [found.get(n, 0) // BLOCK_VECTORS + 1 for n in range(len(plan))]
    groups = [sum(cells.values()) // GROUP_QUERIES + 1 for cells, _ in plan]
    set_of = {cell: n for n, (cells, _) in enumerate(plan) for cell in cells}
    # Numbers by place, as one literal however many there are.
    listed = lambda values, at: F.element_at(F.from_json(F.lit(json.dumps(values)), "array<int>"), at.cast("int") + 1)
    dealt = lambda counts, seed: F.pmod(F.xxhash64("id", F.lit(seed)), listed(counts, F.col("set"))).cast("int")
    every = lambda counts: F.explode(F.sequence(F.lit(0), listed(counts, F.col("set")) - 1))
    asked = queries.withColumn("set", listed([set_of.get(cell, -1) for cell in range(max(set_of) + 1)], F.col("cell")))
    return (asked.select("id", "vector", "set", dealt(groups, 1).alias("group"), every(blocks).alias("block")),
            needed.select("id", "vector", "set", every(groups).alias("group"), dealt(blocks, 2).alias("block")))


def _plan(summary: list, copies: dict[int, int], pivots: np.ndarray, k: int) -> list[tuple[dict[int, int], list[tuple]]]:
    """Sets of query cells: (queries by cell, bound of each cell by vector cell).

    ``copies`` has every cell with queries, and how many rows share the id of one of them at most.
    """
    plan: list[tuple[dict[int, int], list[tuple]]] = []
    pivot_norms, filled = np.linalg.norm(pivots, axis=1), GROUP_QUERIES
    cells, counts, radii = (np.array([row[c] for row in summary]) for c in ("cell", "n", "radius"))
    for cell in sorted((row for row in summary if row["cell"] in copies), key=lambda row: row["cell"]):
        between = pivots[cell["cell"]] @ pivots.T
        slack = cell["query_radius"] * pivot_norms
        # Vectors of a cell score at least this much with every query here; count up to k beside the rows of the query's id.
        least = between[cells] - slack[cells] - cell["query_norm"] * radii
        order = np.argsort(-least)
        enough = np.searchsorted(np.cumsum(counts[order]), k + copies[cell["cell"]])
        sure = least[order[enough]] if enough < len(order) else -np.inf
        if filled + cell["queries"] > GROUP_QUERIES:
            plan.append(({}, []))
            filled = 0
        filled += cell["queries"]
        plan[-1][0][cell["cell"]] = cell["queries"]
        plan[-1][1].append((between + slack, cell["query_norm"], sure - 1e-6 * (1 + abs(sure)) if np.isfinite(sure) else sure))
    return plan
