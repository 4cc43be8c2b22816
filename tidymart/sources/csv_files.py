"""Read header CSV files into a fixed schema with Spark's CSV reader.

Quoting doubles the quote character; an unquoted empty field is NULL and a quoted empty field is
empty text; nothing is trimmed. With ``strict`` (the default) any malformed record (unbalanced
quoting, too few or too many fields) fails the job; otherwise such fields are NULL-filled.
Files are split across tasks. Spark's reader gives a file whose fields hold line breaks (``multi_line``)
to one task, so the records of such a file are first put together from its lines (``read_records``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidymart.functions.csv import WELL_QUOTED_PART
from tidymart.operators.materialize import materialize
from tidymart.sources.csv_extract import read_lines

# A character that never appears in the data, used as the reader's NULL marker so that
# unquoted empty fields (NULL) and quoted empty fields (empty text) stay apart.
NULL_MARKER = "\u0000"
SLICE = 20_000  # lines whose quotes are counted together in one task


def _options(multi_line: bool, strict: bool) -> dict[str, str]:
    return {"quote": '"', "escape": '"', "nullValue": NULL_MARKER, "multiLine": str(multi_line).lower(),
            "mode": "FAILFAST" if strict else "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of the CSV file(s) at ``path``."""
    return spark.read.option("header", True).option("enforceSchema", False).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False,
             strict: bool = True) -> DataFrame:
    """The CSV file(s) at ``path``, with a header line, read into ``schema`` by position."""
    return spark.read.schema(schema).option("header", True).options(**_options(multi_line, strict)).csv(path)


def read_records(spark: SparkSession, path: str) -> DataFrame | None:
    """The data records of the CSV file(s) at ``path`` as text (``record``), line breaks inside quoted fields kept.

    A line with an odd number of quotes opens or closes a field that runs over several lines. Such lines
    are counted slice by slice, so many tasks share a file, and only the lines of one record meet.
    As in Spark's reader, the first line tells whether lines end in a carriage return and a line feed; these then count as a
    line feed everywhere. None if a quote stays open, or stands where it neither encloses a field nor is doubled; their number then says nothing.
    """
    lines = read_lines(spark, path, line_sep="\n", named_by="file_path")
    odd = (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2
    lines = lines.withColumns({"odd": odd, "slice": F.floor(F.col("line_number") / SLICE)})
    slices = lines.groupBy("file_name", "slice").agg(
        F.sum("odd").alias("n"), F.min(F.when(~F.col("line").isin("", "\r"), F.col("line_number"))).alias("first"),
        F.bool_or((F.col("line_number") == 1) & F.col("line").endswith("\r")).alias("returns"))
    file = Window.partitionBy("file_name")
    slices = materialize(slices.select("file_name", "slice", F.min("first").over(file).alias("header"), F.sum("n").over(file).alias("all"),
                                       F.bool_or("returns").over(file).alias("returns"), (F.sum("n").over(file.orderBy("slice")) - F.col("n")).alias("before")), "csv-slices")
    if not slices.where("all % 2 = 1").isEmpty():
        return None
    so_far = F.col("before") + F.sum("odd").over(Window.partitionBy("file_name", "slice").orderBy("line_number"))
    lines = lines.join(slices, ["file_name", "slice"]).withColumn("so_far", so_far)
    line = F.when(F.col("returns"), F.regexp_replace("line", r"\r\z", "")).otherwise(F.col("line")).alias("line")
    lines = materialize(lines.where("line_number != header").select("file_name", "line_number", line, "odd", "so_far"), "csv-lines")

    begins_inside = (F.col("so_far") - F.col("odd")) % 2 == 1
    if not lines.where(~F.concat(F.when(begins_inside, F.lit('"')).otherwise(F.lit("")), F.col("line")).rlike(WELL_QUOTED_PART)).isEmpty():
        return None
    part_of_several = (F.col("odd") == 1) | (F.col("so_far") % 2 == 1)
    several = (lines.where(part_of_several).groupBy("file_name", F.floor((F.col("so_far") + 1) / 2))
               .agg(F.sort_array(F.collect_list(F.struct("line_number", "line"))).alias("parts"))
               .select(F.array_join("parts.line", "\n").alias("record")))
    return lines.where(~part_of_several & (F.col("line") != "")).select(F.col("line").alias("record")).unionByName(several)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool = False,
                  strict: bool = True) -> DataFrame:
    """The CSV file(s) at ``path`` as text columns named by ``columns`` (the header order)."""
    records = read_records(spark, path) if multi_line else None
    if records is None:
        return read_csv(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in columns]), multi_line, strict)
    schema = ", ".join(f"c{n} string" for n in range(len(columns)))
    fields = records.select(F.from_csv("record", schema, _options(multi_line, strict)).alias("f"))
    return fields.select(*[F.col(f"f.c{n}").alias(c) for n, c in enumerate(columns)])
