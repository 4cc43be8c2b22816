"""Whiten embedding vectors with distributed block matrices.

The rows, less their mean, are indexed into blocks of a ``BlockMatrix``. Its transpose times itself is
the scatter matrix, which is as wide as the vectors and small enough for the driver to find its
eigenvectors. The block matrix times the whitening matrix projects all rows, block by block.
"""

from __future__ import annotations

import numpy as np
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.llm.stages import stored

BLOCK_ROWS = 1024  # rows of a block, on average
FLAT = 1e-12  # directions with less than this share of the largest variance count as flat


def fixed_point(vectors: DataFrame, id_column: str, vector_column: str, scale: int, shift: int) -> DataFrame:
    """``id`` and ``x`` with the integer components floor(scale * c) + shift; vectors that aren't finite are left out."""
    c = F.col(vector_column)
    finite = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(c.isNotNull() & finite).select(
        F.col(id_column).alias("id"), F.transform(c, lambda v: F.floor(v.cast("double") * scale).cast("bigint") + shift).alias("x"))


def product(left: BlockMatrix, right: BlockMatrix, parts: int) -> BlockMatrix:
    """``left`` times ``right``, the sum over their common dimension spread over ``parts`` tasks.

    Python's ``multiply`` lacks this argument of Spark's; without it a product of few blocks is one task.
    """
    return BlockMatrix(left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, parts),
                       left.rowsPerBlock, right.colsPerBlock)


def whiten(vectors: DataFrame, *, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding",
           scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """One row per vector and component: the vector's whitened coordinate and how good the whitening is.

    Columns: the id, ``component`` (from 1, by falling variance), ``n`` (vectors), ``deviation`` (squared
    distance from the mean, times n squared; exact), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (largest difference between the covariance of the result and the identity).

    Vectors are compared as integers floor(scale * c) + shift. Rows without a vector, or with a component that
    is missing or not finite, are left out; shorter vectors count as filled with components of 0. Rows that
    repeat an id, or have none, are vectors of their own. Flat directions have no whitened coordinate, so there
    may be fewer components than asked for: none if all vectors are equal, which gives no rows.
    """
    rows = stored(fixed_point(vectors, id_column, vector_column, scale, shift).withColumn("key", F.monotonically_increasing_id()), "vectors")
    spark = rows.sparkSession
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    id_type = rows.schema["id"].dataType.simpleString()
    empty = spark.createDataFrame([], f"`{id_column}` {id_type}, component int, n bigint, deviation decimal(38,0), "
                                      "whitened double, explained double, identity_error double")
    if not n or not width:
        return empty
    filled = F.when(F.size("x") < width, F.concat("x", F.array_repeat(F.lit(shift).cast("bigint"), F.lit(width) - F.size("x")))).otherwise(F.col("x"))
    rows = rows.withColumn("x", filled)
    totals = rows.agg(*[F.sum(F.col("x")[d].cast("decimal(38,0)")).alias(f"s{d}") for d in range(width)]).first()
    sums = [int(total) for total in totals]

    # Keys are dealt evenly over the blocks, so blocks differ little in size; zero rows fill them up.
    n_blocks = -(-n // BLOCK_ROWS)
    centred = F.transform("x", lambda v, d: (v * n - F.element_at(F.lit(sums).cast("array<decimal(38,0)>"), d + 1)))
    squares = F.aggregate(centred, F.lit(0).cast("decimal(38,0)"), lambda total, v: (total + v * v).cast("decimal(38,0)"))
    blocks = stored(rows.withColumn("deviation", squares)
                    .withColumn("x", F.transform(centred, lambda v: v.cast("double") / n))
                    .groupBy(F.pmod(F.xxhash64("key"), F.lit(n_blocks)).cast("int").alias("block"))
                    .agg(F.collect_list(F.struct("id", "deviation", "x")).alias("members")), "blocks")
    block_rows = blocks.agg(F.max(F.size("members"))).first()[0]

    def dense(row) -> tuple:
        values = np.zeros((block_rows, width))
        values[:len(row["x"])] = row["x"]
        return (row["block"], 0), Matrices.dense(block_rows, width, values.ravel("F"))

    parts = blocks.rdd.getNumPartitions()
    matrix = BlockMatrix(blocks.select("block", "members.x").rdd.map(dense), block_rows, width, n_blocks * block_rows, width)
    scatter = product(matrix.transpose(), matrix, parts).toLocalMatrix().toArray()
    variance, directions = np.linalg.eigh((scatter + scatter.T) / (2 * n))
    variance, directions = variance[::-1], directions[:, ::-1]
    kept = min(components, int((variance > FLAT * max(variance[0], 0)).sum()))
    if not kept:
        return empty
    whitening = directions[:, :kept] / np.sqrt(variance[:kept])
    small = spark.sparkContext.parallelize([((0, 0), Matrices.dense(width, kept, whitening.ravel("F")))], 1)
    projected = matrix.multiply(BlockMatrix(small, width, kept, width, kept))
    whitened = stored(projected.blocks.map(lambda b: (b[0][0], b[1].toArray().tolist())).toDF("block int, rows array<array<double>>"), "whitened")

    def whitened_block(row) -> tuple:
        return (row["block"], 0), Matrices.dense(block_rows, kept, np.array(row["rows"]).ravel("F"))

    result = BlockMatrix(whitened.rdd.map(whitened_block), block_rows, kept, n_blocks * block_rows, kept)
    covariance = product(result.transpose(), result, parts).toLocalMatrix().toArray() / n
    error = float(np.abs(covariance - np.eye(kept)).max())
    shares = [float(share) for share in variance[:kept] / variance.sum()]
    return (blocks.join(whitened, "block").select(F.explode(F.arrays_zip("members", F.slice("rows", 1, F.size("members")).alias("rows"))).alias("v"))
            .select("v.members.*", F.posexplode("v.rows").alias("place", "whitened"))
            .select(F.col("id").alias(id_column), (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                    F.element_at(F.lit(shares), F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error")))
