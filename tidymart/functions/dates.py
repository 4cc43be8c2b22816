"""Parse date text written in several shapes, choosing the format by the shape of the value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidymart.functions._util import as_column, fail_or_null

# The date shapes the engagement feed uses, in the order they are tried (D is an ASCII digit),
# each with its Spark datetime pattern. The whole value must match; nothing is trimmed.
DATE_SHAPES = [
    ("MM/DD/YYYY", r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"),
    ("YYYY/MM/DD", r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z", "yyyy/MM/dd"),
    ("YYYY-MM-DD", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    ("DD-MM-YYYY", r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z", "dd-MM-yyyy"),
    ("DD.MM.YYYY", r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z", "dd.MM.yyyy"),
    ("YYYY.MM.DD", r"\A[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z", "yyyy.MM.dd"),
]
# Month/day/two-digit year; 00-69 are read as 2000-2069 and 70-99 as 1970-1999.
SHORT_YEAR_SHAPE = ("MM/DD/YY", r"\A[0-9]{2}/[0-9]{2}/[0-9]{2}\z")
CENTURY_PIVOT = "70"


def _with_full_year(c: Column) -> Column:
    yy = F.substring(c, 7, 2)
    century = F.when(yy < F.lit(CENTURY_PIVOT), F.lit("20")).otherwise(F.lit("19"))
    return F.concat(F.substring(c, 1, 6), century, yy)


def parse_mixed_date(col: str | Column, on_error: str = "raise") -> Column:
    """Parse date text by the first shape in ``DATE_SHAPES`` (then MM/DD/YY) that matches the
    whole value. An unknown shape gives NULL. A known shape holding an impossible date (month 13,
    February 30) is an error and never falls through to a later shape."""
    c = as_column(col)
    branches = [(shape, F.try_to_date(c, pattern)) for _, shape, pattern in DATE_SHAPES]
    branches.append((SHORT_YEAR_SHAPE[1], F.try_to_date(_with_full_year(c), "MM/dd/yyyy")))
    result = None
    for shape, value in branches:
        item = F.struct(F.lit(True).alias("known"), value.alias("date"))
        result = F.when(c.rlike(shape), item) if result is None else result.when(c.rlike(shape), item)
    result = result.otherwise(
        F.struct(F.lit(False).alias("known"), F.lit(None).cast("date").alias("date")))
    return fail_or_null(result["known"] & result["date"].isNull(), result["date"],
                        F.concat(F.lit("impossible date: "), c), on_error)


def date_shape(col: str | Column) -> Column:
    """Label date text with the first shape it matches: 'null', a shape name, or 'other'."""
    c = as_column(col)
    label = F.when(c.isNull(), F.lit("null"))
    for name, shape, _ in DATE_SHAPES:
        label = label.when(c.rlike(shape), F.lit(name))
    return label.when(c.rlike(SHORT_YEAR_SHAPE[1]), F.lit(SHORT_YEAR_SHAPE[0])).otherwise(F.lit("other"))
