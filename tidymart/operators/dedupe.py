"""Keep one whole row per key.

All three operators rank rows inside each key with ``row_number`` and keep rank 1. Spark turns
that filter into a window group limit that also runs before the shuffle, so every input
partition sends at most one row per key: a key holding a third of all rows costs one row per
partition across the network, not a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymart.operators.key_lists import KEY_HASHES, list_keys, rows_listed, with_hashes

_RANK = "__rank_in_key"


def _keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    window = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One whole row per distinct key (NULL equal to NULL), never a mix of rows.

    Without ``order_by`` the survivor is the row that sorts first on the non-key columns
    (ascending, NULL last), so the result does not depend on input order or partitioning.
    """
    if order_by is None:
        order_by = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    return _keep_first(df, keys, order_by)


def latest_row_per_key(df: DataFrame, keys: Sequence[str], stamp: str,
                       tie_columns: Sequence[str] | None = None) -> DataFrame:
    """The most recently stamped row of each key; ties go to the row that sorts first on
    ``tie_columns`` (default: all other columns), ascending by code point with NULL last."""
    ties = tie_columns if tie_columns is not None else [c for c in df.columns if c != stamp]
    order = [F.col(stamp).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ties]
    return _keep_first(df, keys, order)


def latest_where_repeated(df: DataFrame, keys: Sequence[str], stamp: str,
                          tie_columns: Sequence[str] | None = None) -> DataFrame:
    """The rows of ``latest_row_per_key`` for a large table in which few keys repeat: the repeated keys are
    listed first, and only their rows are shuffled whole. The table is read three times."""
    repeated = with_hashes(df, keys).groupBy(*KEY_HASHES).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*KEY_HASHES)
    repeated = list_keys(repeated, "repeated-keys")
    latest = latest_row_per_key(rows_listed(df, keys, repeated), keys, stamp, tie_columns)
    return rows_listed(df, keys, repeated, "left_anti").unionByName(latest)


def first_row_per_key(df: DataFrame, keys: Sequence[str], stamp: str,
                      tie_columns: Sequence[str] | None = None) -> DataFrame:
    """The earliest stamped row of each key, ties broken as in ``latest_row_per_key``."""
    ties = tie_columns if tie_columns is not None else [c for c in df.columns if c != stamp]
    order = [F.col(stamp).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ties]
    return _keep_first(df, keys, order)
