"""Profiling operators: keys, duplicates, value shapes, missing values, category distances.

The operators aggregate with partial (map-side) aggregation, so only per-partition partial counts
cross the network, however skewed the values are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.functions.categories import nearest_category


def _all_null(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return cond


def repeated_keys(df: DataFrame, keys: Sequence[str], skip_all_null: bool = True) -> DataFrame:
    """Key values held by two or more rows, with ``n_rows``. Keys compare exactly, NULL equal
    to NULL; rows whose key is wholly NULL are left out unless ``skip_all_null`` is False."""
    rows = df.where(~_all_null(keys)) if skip_all_null else df
    return (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def key_profile(df: DataFrame, key_sets: Sequence[Sequence[str]]) -> DataFrame:
    """How close each candidate column set is to a key: (key_columns, n_rows, n_keys,
    n_duplicate_keys). NULL counts as one value. All candidates share one scan and one shuffle
    through grouping sets."""
    columns = sorted({c for ks in key_sets for c in ks})
    grouped = df.groupingSets([[F.col(c) for c in ks] for ks in key_sets], *columns)
    per_key = grouped.agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    label = None
    for ks in key_sets:
        gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in ks)
        name = F.lit(",".join(ks))
        label = F.when(F.col("gid") == gid, name) if label is None else label.when(F.col("gid") == gid, name)
    return (per_key.groupBy(label.alias("key_columns"))
            .agg(F.sum("n").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).cast("bigint").alias("n_keys"),
                 F.count_if(F.col("n") > 1).cast("bigint").alias("n_duplicate_keys")))


def _rows_of_repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key (NULL equal to NULL) is held by two or more rows. Keys are counted with
    a hash aggregation on the key columns alone; the rows are then picked by a semi-join."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).drop("__n")
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(repeated[k])
        cond = term if cond is None else cond & term
    return df.join(repeated, cond, "left_semi")


def duplicate_conflicts(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each key held by two or more rows, with n_rows, kind ('exact' or 'conflict') and
    ``differing``: the columns, in the given order, whose values are not all the same (NULL and a
    value count as different). min/max equality tests sameness exactly; that text aggregation is
    sort-based, so it runs only on the rows of repeated keys, found first by a cheap key count."""
    df = _rows_of_repeated_keys(df.select(*dict.fromkeys([*keys, *columns])), keys)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs += [F.min(col).alias(f"__min{i}"), F.max(col).alias(f"__max{i}"),
                 F.count(col).alias(f"__cnt{i}")]
    grouped = df.groupBy(*keys).agg(*aggs).where(F.col("n_rows") > 1)
    flags = []
    for i, c in enumerate(columns):
        differs = ((F.col(f"__cnt{i}") > 0) & (F.col(f"__cnt{i}") < F.col("n_rows"))) | \
                  (F.col(f"__min{i}") != F.col(f"__max{i}"))
        flags.append(F.when(differs, F.lit(c)))
    differing = F.array_compact(F.array(*flags))
    return grouped.select(
        *keys, F.col("n_rows").cast("bigint").alias("n_rows"),
        F.when(F.size(differing) == 0, F.lit("exact")).otherwise(F.lit("conflict")).alias("kind"),
        differing.alias("differing"))


def labelled_counts(df: DataFrame, labels: Mapping[str, Column]) -> DataFrame:
    """Count rows per (column_name, label) for each labelling expression; one scan in total."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), expr.cast("string").alias("value"))
        for name, expr in labels.items()])).alias("__v"))
    return (stacked.groupBy(F.col("__v.column_name").alias("column_name"),
                            F.col("__v.value").alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n_rows) for every value of each column, NULL included."""
    return labelled_counts(df, {c: F.col(c) for c in columns})


_BLANK = r"\A\p{IsWhite_Space}+\z"


def missing_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: n_rows, n_null, n_empty (''), n_blank (only Unicode white space). One pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs += [F.count_if(col.isNull()).alias(f"__null{i}"),
                 F.count_if(col == F.lit("")).alias(f"__empty{i}"),
                 F.count_if(col.rlike(_BLANK)).alias(f"__blank{i}")]
    totals = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("n_rows"),
                     F.col(f"__null{i}").alias("n_null"), F.col(f"__empty{i}").alias("n_empty"),
                     F.col(f"__blank{i}").alias("n_blank"))
            for i, c in enumerate(columns)]
    out = totals.select(F.explode(F.array(*rows)).alias("__r")).select("__r.*")
    return out.select("column_name", *[F.col(c).cast("bigint") for c in ("n_rows", "n_null", "n_empty", "n_blank")])


def category_distance_profile(df: DataFrame, vocabularies: Mapping[str, Sequence[str]]) -> DataFrame:
    """For every distinct non-NULL value of each column: the nearest category of that column's
    vocabulary, its Levenshtein distance (ties to the earlier category) and n_rows. Distances are
    computed once per distinct value, after the counting shuffle."""
    counts = labelled_counts(df, {c: F.col(c) for c in vocabularies}).where(F.col("value").isNotNull())
    nearest = None
    for column, categories in vocabularies.items():
        hit = F.col("column_name") == F.lit(column)
        best = nearest_category(F.col("value"), categories)
        nearest = F.when(hit, best) if nearest is None else nearest.when(hit, best)
    return counts.select("column_name", "value", nearest.alias("__best"), "n_rows").select(
        "column_name", "value", F.col("__best.category").alias("nearest"),
        F.col("__best.distance").cast("int").alias("distance"), "n_rows")
