"""Snap misspelt category values to a vocabulary by edit distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidymart.functions._util import as_column, check_column_arg


def repair_category(col: str | Column, categories: Sequence[str], max_distance: int = 2) -> Column:
    """Return the first category, in list order, whose Levenshtein distance to the value is
    strictly below ``max_distance``; otherwise the value unchanged. Matching is case-sensitive.

    With the default bound one edit is repaired ('Desgn' gives 'Design') and two are not. An
    exact match can lose to an earlier category within the bound. The bounded form of
    ``levenshtein`` stops counting past the bound, so each comparison stays cheap.
    """
    check_column_arg(col)
    c = as_column(col)
    if max_distance < 1 or not categories:
        return c
    result = None
    for category in categories:
        close = F.levenshtein(c, F.lit(category), max_distance - 1) >= 0
        result = F.when(close, F.lit(category)) if result is None else result.when(close, F.lit(category))
    return result.otherwise(c)


def nearest_category(col: str | Column, categories: Sequence[str]) -> Column:
    """A struct (distance, position, category) for the closest category; ties go to the earlier
    position. NULL input gives a NULL distance."""
    c = as_column(col)
    candidates = [
        F.struct(F.levenshtein(c, F.lit(cat)).alias("distance"), F.lit(pos).alias("position"),
                 F.lit(cat).alias("category"))
        for pos, cat in enumerate(categories, start=1)
    ]
    return candidates[0] if len(candidates) == 1 else F.least(*candidates)
