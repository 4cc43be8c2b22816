"""Load a dimension from a header CSV file with a declared type per column.

Columns are matched by header name, so a file with its columns in another order loads the same
table. Every value is read as text and cast to its declared type; a value that does not cast is
an error that fails the load (or NULL with ``on_error="null"``). An unquoted empty field is NULL
and a quoted empty field is empty text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidymart.functions._util import fail_or_null
from tidymart.functions.text import canonical_uuid
from tidymart.sources.csv_files import csv_header, read_csv_text


def cast_strict(col: Column, dtype: T.DataType, name: str, on_error: str = "raise") -> Column:
    """Cast text to ``dtype``; text that does not cast is an error (or NULL)."""
    value = col.try_cast(dtype)
    message = F.concat(F.lit(f"cannot cast {name} to {dtype.simpleString()}: "), col)
    return fail_or_null(col.isNotNull() & value.isNull(), value, message, on_error)


def holds_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of the CSV file runs over several lines, so that some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_seed(spark: SparkSession, path: str, schema: T.StructType, uuid_columns: Sequence[str] = (),
              on_error: str = "raise", multi_line: bool | None = None) -> DataFrame:
    """The seed file at ``path`` with ``schema``'s columns, order and types.

    ``uuid_columns`` must hold UUIDs and come out lower-case hyphenated. A declared column the
    header lacks is an error; header columns not declared are ignored. The file is read by many tasks.
    If a field holds a line break, which is looked up first when ``multi_line`` isn't given, records are put together from lines.
    """
    if multi_line is None:
        multi_line = holds_line_breaks(spark, path)
    header = csv_header(spark, path)
    by_name = {c.lower(): c for c in header}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_name]
    if missing:
        raise ValueError(f"seed file lacks declared columns: {missing}")
    text = read_csv_text(spark, path, header, multi_line=multi_line)
    columns = []
    for f in schema.fields:
        raw = F.col(f"`{by_name[f.name.lower()]}`")
        if f.name in uuid_columns:
            value = canonical_uuid(raw, on_error)
        elif isinstance(f.dataType, T.StringType):
            value = raw
        else:
            value = cast_strict(raw, f.dataType, f.name, on_error)
        columns.append(value.alias(f.name))
    return text.select(*columns)
