"""Find the entries of a large vocabulary that are within a few edits of a value.

Comparing every value with every entry is out of the question for large lists. Two texts within d edits of
each other have a text in common that both become when up to d characters are deleted, so values and
entries are joined on these shortened forms, and only the pairs that meet are compared by distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(text: Column, deletions: int) -> Column:
    """``text`` and every form of it with up to ``deletions`` characters left out, without repeats."""
    forms = F.array(text)
    for _ in range(deletions):
        drop_one = lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
                                         lambda at: F.concat(F.substring(t, F.lit(1), at - 1), F.substring(t, at + 1, F.length(t))))
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, drop_one))))
    return forms


def nearby(values: DataFrame, entries: DataFrame, max_distance: int = 1) -> DataFrame:
    """Pairs (``value``, ``entry``, ``distance``) within ``max_distance`` edits, equal texts included.

    ``values`` has the column ``value`` and ``entries`` the column ``entry``, both distinct; NULL is near nothing.
    An edit inserts, deletes or substitutes one character. The forms of a text grow with its length to the
    power of ``max_distance``, which suits names, ids and categories.
    """
    left = values.where("value IS NOT NULL").select("value", F.explode(shortened(F.col("value"), max_distance)).alias("form"))
    right = entries.where("entry IS NOT NULL").select("entry", F.explode(shortened(F.col("entry"), max_distance)).alias("form"))
    distance = F.levenshtein("value", "entry")
    return (left.join(right, "form").select("value", "entry", distance.alias("distance"))
            .where(F.col("distance") <= max_distance).distinct())


def nearest_entry(values: DataFrame, entries: DataFrame, max_distance: int = 2) -> DataFrame:
    """``value`` and the ``entry`` that repair puts in its place: the first within ``max_distance`` edits, by ``position``.

    ``entries`` has ``entry`` and ``position``. Values without an entry nearby are left out.
    """
    first = entries.groupBy("entry").agg(F.min("position").alias("position"))
    found = nearby(values, first, max_distance).join(first, "entry")
    return found.groupBy("value").agg(F.min_by("entry", F.struct("position", "entry")).alias("entry"))
