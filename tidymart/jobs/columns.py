"""Column jobs over the whole landing feed: every input row in, one row out, repeats kept.

Each job applies one cleaning rule of the engagement models to the raw landing rows, so a
reader can see exactly what that rule does to the feed. They are single projections over the
scan: no shuffle, and only the columns they use are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart import schemas as S
from tidymart.functions.categories import repair_category
from tidymart.functions.dates import parse_mixed_date
from tidymart.functions.numbers import cast_int, parse_amount, parse_count
from tidymart.functions.text import lower_text, normalize_customer_name, title_case
from tidymart.jobs import duckdb_rules as R
from tidymart.operators.profile import labelled_counts
from tidymart.sources import tables

_IDS = ["project_id", "engagement_id", S.SYNC_STAMP]


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.landing(spark, data_dir)


def normalize_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_name lower-cased and service title-cased on every landing row."""
    return _landing(spark, data_dir).select(
        *_IDS, lower_text("customer_name").alias("customer_name"), title_case("service").alias("service"))


def normalize_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names rewritten as ``customer_<digits>`` (NULL when no digits are found)."""
    return _landing(spark, data_dir).select(
        *_IDS, F.col("customer_name").alias("customer_name_raw"),
        normalize_customer_name(lower_text("customer_name")).alias("customer_name"))


def parse_engagement_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement date text parsed by its shape; an impossible date fails the job."""
    return _landing(spark, data_dir).select(
        *_IDS, F.col("engagement_date").alias("engagement_date_raw"),
        parse_mixed_date("engagement_date").alias("engagement_date"))


def parse_employee_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee counts from digits and the words fifty and hundred; other text is NULL."""
    return _landing(spark, data_dir).select(
        *_IDS, F.col("employee_count").alias("employee_count_raw"),
        parse_count("employee_count").alias("employee_count"))


def parse_money_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three money columns stripped of '$', 'USD' and 'k' and cast to decimal(12,2)."""
    return _landing(spark, data_dir).select(
        *_IDS, *[parse_amount(c).alias(c) for c in S.MONEY_COLUMNS])


def customer_id_strict_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id cast to a 32-bit int; any text that is not an integer fails the job."""
    return _landing(spark, data_dir).select(
        *_IDS, F.col("customer_id").alias("customer_id_raw"), cast_int("customer_id").alias("customer_id"))


def _category_inputs(df: DataFrame) -> dict[str, Column]:
    """The five category columns as repair sees them: service title-cased first."""
    return {c: (title_case(c) if c == "service" else F.col(c)) for c in S.CATEGORY_COLUMNS}


def repair_categories(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """The five category columns snapped to their vocabularies by edit distance."""
    vocab = S.column_vocabularies(tables.vocabularies(spark, data_dir))
    df = _landing(spark, data_dir)
    inputs = _category_inputs(df)
    return df.select(*_IDS, *[repair_category(inputs[c], vocab[c], max_distance).alias(c)
                              for c in S.CATEGORY_COLUMNS])


def _outside(value: Column, categories: list[str]) -> Column:
    return value.isNotNull() & ~value.isin(categories)


def _category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column_name, value, n_rows) over the five category columns as repair sees them. Repair
    rules depend only on the value, so the jobs below repair each distinct value once instead of
    every row; the counting is a partial aggregation."""
    df = _landing(spark, data_dir)
    return labelled_counts(df, _category_inputs(df))


def _repair_by_column(value: Column, vocab: dict[str, list[str]], max_distance: int) -> Column:
    """Repair ``value`` against the vocabulary of the row's ``column_name``."""
    fixed = None
    for c in S.CATEGORY_COLUMNS:
        hit = F.col("column_name") == F.lit(c)
        repaired = repair_category(value, vocab[c], max_distance)
        fixed = F.when(hit, repaired) if fixed is None else fixed.when(hit, repaired)
    return fixed


def _outside_by_column(value: Column, vocab: dict[str, list[str]]) -> Column:
    outside = None
    for c in S.CATEGORY_COLUMNS:
        hit = F.col("column_name") == F.lit(c)
        outside = F.when(hit, _outside(value, vocab[c])) if outside is None else outside.when(hit, _outside(value, vocab[c]))
    return outside


def out_of_vocabulary_values(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Category values still outside their vocabulary after repair, per column, with row counts."""
    vocab = S.column_vocabularies(tables.vocabularies(spark, data_dir))
    counts = _category_value_counts(spark, data_dir).where(F.col("value").isNotNull())
    fixed = counts.select("column_name", _repair_by_column(F.col("value"), vocab, max_distance).alias("value"), "n_rows")
    return (fixed.where(_outside_by_column(F.col("value"), vocab))
            .groupBy("column_name", "value").agg(F.sum("n_rows").cast("bigint").alias("n_rows")))


def category_repair_threshold_sweep(spark: SparkSession, data_dir: str,
                                    bounds: tuple[int, ...] = (1, 2, 3, 4)) -> DataFrame:
    """For each edit-distance bound and category column: values present, values repair
    changes, and values left outside the vocabulary. Distinct values are counted first (a
    partial aggregation), so repairs run once per distinct value and bound, not once per row."""
    vocab = S.column_vocabularies(tables.vocabularies(spark, data_dir))
    counts = _category_value_counts(spark, data_dir).where(F.col("value").isNotNull())
    swept = counts.select("column_name", "value", "n_rows",
                          F.explode(F.array(*[F.lit(b) for b in bounds])).alias("max_distance"))
    fixed = None
    for b in bounds:
        hit = F.col("max_distance") == F.lit(b)
        repaired = _repair_by_column(F.col("value"), vocab, b)
        fixed = F.when(hit, repaired) if fixed is None else fixed.when(hit, repaired)
    swept = swept.withColumn("fixed", fixed)
    n = F.col("n_rows")
    sums = (swept.groupBy(F.col("max_distance").cast("int").alias("max_distance"), "column_name")
            .agg(F.sum(n).alias("n_values"),
                 F.sum(F.when(F.col("fixed") != F.col("value"), n).otherwise(0)).alias("n_changed"),
                 F.sum(F.when(_outside_by_column(F.col("fixed"), vocab), n).otherwise(0)).alias("n_unrepaired")))
    # Every bound and column gets a line, also when a column holds no values at all.
    grid = spark.createDataFrame([(b, c) for b in bounds for c in S.CATEGORY_COLUMNS],
                                 "max_distance int, column_name string")
    return grid.join(sums, ["max_distance", "column_name"], "left").select(
        "max_distance", "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_values", "n_changed", "n_unrepaired")])


_PARSED = ["customer_name", "engagement_date", "employee_count", "revenue", "revenue_usd", "client_revenue"]


def parse_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed column: rows, raw NULLs, and text values that cleaning turns into NULL.
    Strict rules apply, so a value that is an error fails the job instead."""
    df = _landing(spark, data_dir)
    cleaned = {
        "customer_name": normalize_customer_name(lower_text("customer_name")),
        "engagement_date": parse_mixed_date("engagement_date"),
        "employee_count": parse_count("employee_count"),
        **{c: parse_amount(c) for c in S.MONEY_COLUMNS},
    }
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(_PARSED):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"__null{i}"),
                 F.count_if(F.col(c).isNotNull() & cleaned[c].isNull()).alias(f"__lost{i}")]
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("__rows").cast("bigint").alias("n_rows"),
                     F.col(f"__null{i}").cast("bigint").alias("n_raw_null"),
                     F.col(f"__lost{i}").cast("bigint").alias("n_lost")) for i, c in enumerate(_PARSED)]
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("__r")).select("__r.*")


# --- Reference SQL (DuckDB) for the jobs above ------------------------------------------------

_KEEP = "project_id, engagement_id, _synced_at"
NORMALIZE_CASE_SQL = (f"SELECT {_KEEP}, lower(customer_name) AS customer_name, {R.title('service')} AS service "
                      "FROM engagement_metrics")
NORMALIZE_CUSTOMER_NAMES_SQL = (f"SELECT {_KEEP}, customer_name AS customer_name_raw, "
                                f"{R.customer_name('lower(customer_name)')} AS customer_name FROM engagement_metrics")
PARSE_ENGAGEMENT_DATES_SQL = (f"SELECT {_KEEP}, engagement_date AS engagement_date_raw, "
                              f"{R.date('engagement_date')} AS engagement_date FROM engagement_metrics")
PARSE_EMPLOYEE_COUNTS_SQL = (f"SELECT {_KEEP}, employee_count AS employee_count_raw, "
                             f"{R.count('employee_count')} AS employee_count FROM engagement_metrics")
PARSE_MONEY_AMOUNTS_SQL = (f"SELECT {_KEEP}, " + ", ".join(f"{R.money(c)} AS {c}" for c in S.MONEY_COLUMNS)
                           + " FROM engagement_metrics")
CUSTOMER_ID_STRICT_CAST_SQL = (f"SELECT {_KEEP}, customer_id AS customer_id_raw, "
                               f"{R.integer('customer_id')} AS customer_id FROM engagement_metrics")

_RAW_CATEGORY = {c: (R.title(c) if c == "service" else c) for c in S.CATEGORY_COLUMNS}
_REPAIRED = ", ".join(f"{R.repair_from_table(_RAW_CATEGORY[c], S.CATEGORY_VOCABULARY_OF[c])} AS {c}"
                      for c in S.CATEGORY_COLUMNS)
REPAIR_CATEGORIES_SQL = f"SELECT {_KEEP}, {_REPAIRED} FROM engagement_metrics"
OUT_OF_VOCABULARY_VALUES_SQL = f"WITH r AS ({REPAIR_CATEGORIES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n_rows FROM r WHERE {c} IS NOT NULL "
    f"AND NOT {R.in_vocabulary(c, S.CATEGORY_VOCABULARY_OF[c])} GROUP BY {c}" for c in S.CATEGORY_COLUMNS)
CATEGORY_REPAIR_THRESHOLD_SWEEP_SQL = (
    "WITH b AS (SELECT unnest([1, 2, 3, 4]) AS max_distance), v AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, '{S.CATEGORY_VOCABULARY_OF[c]}' AS vocabulary, "
                         f"{_RAW_CATEGORY[c]} AS value FROM engagement_metrics" for c in S.CATEGORY_COLUMNS)
    + "), r AS (SELECT b.max_distance, v.column_name, v.vocabulary, v.value, coalesce((SELECT c.category "
    "FROM category_vocabulary c WHERE c.vocabulary = v.vocabulary AND levenshtein(v.value, c.category) < b.max_distance "
    "ORDER BY c.position LIMIT 1), v.value) AS fixed FROM b, v) "
    "SELECT CAST(max_distance AS INTEGER) AS max_distance, column_name, count(value) AS n_values, "
    "count(*) FILTER (WHERE fixed <> value) AS n_changed, count(*) FILTER (WHERE fixed IS NOT NULL AND fixed NOT IN "
    "(SELECT category FROM category_vocabulary c WHERE c.vocabulary = r.vocabulary)) AS n_unrepaired "
    "FROM r GROUP BY ALL")
_CLEANED_RULES = {"customer_name": R.customer_name("lower(customer_name)"), "engagement_date": R.date("engagement_date"),
                  "employee_count": R.count("employee_count"), **{c: R.money(c) for c in S.MONEY_COLUMNS}}
PARSE_LOSS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_raw_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {rule} IS NULL) AS n_lost FROM engagement_metrics"
    for c, rule in _CLEANED_RULES.items())
