"""Relational operators: enrichment join, key comparisons across tables, lookups, preview.

Joins are declared, not forced: Spark broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks it at run time) and
otherwise sort-merge joins, splitting skewed partitions such as a project holding a tenth of all
facts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(fact: DataFrame, dim: DataFrame, on: str, rename: Mapping[str, str] | None = None,
           columns: Sequence[str] | None = None) -> DataFrame:
    """Left join ``dim`` to ``fact`` on equal ``on`` (NULL matches nothing). Unmatched facts stay
    with NULL dimension columns; a key repeated in ``dim`` repeats its facts. Dimension columns
    are renamed by ``rename``; the dimension's join column is not repeated."""
    rename = dict(rename or {})
    key = f"__dim_{on}"
    dim_cols = [F.col(c).alias(rename.get(c, c)) for c in dim.columns if c != on]
    right = dim.select(F.col(on).alias(key), *dim_cols)
    clash = set(fact.columns) & {rename.get(c, c) for c in dim.columns if c != on}
    if clash:
        raise ValueError(f"dimension columns clash with fact columns: {sorted(clash)}")
    joined = fact.join(right, fact[on] == right[key], "left").drop(key)
    return joined.select(*columns) if columns else joined


def orphan_keys(left: DataFrame, right: DataFrame, on: str,
                left_label: str = "left_only", right_label: str = "right_only") -> DataFrame:
    """Distinct non-NULL values of ``on`` found on exactly one side, with that side's label.
    One shuffle: both sides are tagged, unioned and grouped, with map-side pre-aggregation."""
    tagged = (left.select(F.col(on), F.lit(1).alias("__l"), F.lit(0).alias("__r"))
              .unionByName(right.select(F.col(on), F.lit(0).alias("__l"), F.lit(1).alias("__r")))
              .where(F.col(on).isNotNull()))
    sides = tagged.groupBy(on).agg(F.max("__l").alias("__l"), F.max("__r").alias("__r"))
    return (sides.where(F.col("__l") + F.col("__r") == 1)
            .select(on, F.when(F.col("__l") == 1, F.lit(left_label)).otherwise(F.lit(right_label)).alias("side")))


def match_rate(left: DataFrame, right: DataFrame, key_sets: Sequence[Sequence[str]]) -> DataFrame:
    """For each candidate key set: (key_columns, n_rows, n_matched), n_matched counting left rows
    that equal at least one right row in every key column (NULL matches nothing). The right side
    is reduced to distinct keys, so left rows are never multiplied; the left side is read once."""
    flagged = left
    flags = []
    for i, keys in enumerate(key_sets):
        flag = f"__m{i}"
        complete = F.lit(True)
        for k in keys:
            complete = complete & F.col(f"__k{i}_{k}").isNotNull()
        right_keys = (right.select(*[F.col(k).alias(f"__k{i}_{k}") for k in keys]).where(complete)
                      .distinct().withColumn(flag, F.lit(1)))
        cond = None
        for k in keys:
            term = flagged[k] == right_keys[f"__k{i}_{k}"]
            cond = term if cond is None else cond & term
        flagged = flagged.join(right_keys, cond, "left").drop(*[f"__k{i}_{k}" for k in keys])
        flags.append((",".join(keys), flag))
    totals = flagged.agg(F.count(F.lit(1)).alias("__rows"),
                         *[F.count(F.col(flag)).alias(flag) for _, flag in flags])
    rows = [F.struct(F.lit(name).alias("key_columns"), F.col("__rows").cast("bigint").alias("n_rows"),
                     F.col(flag).cast("bigint").alias("n_matched")) for name, flag in flags]
    return totals.select(F.explode(F.array(*rows)).alias("__r")).select("__r.*")


def lookup(df: DataFrame, values: Mapping[str, Sequence]) -> DataFrame:
    """Rows whose value in every listed column is in that column's list (any combination)."""
    cond = F.lit(True)
    for column, allowed in values.items():
        cond = cond & F.col(column).isin(list(allowed))
    return df.where(cond)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (ascending, NULL last); a top-n, not a sort."""
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in (order_by or df.columns)]
    return df.orderBy(*order).limit(n)
