"""Profiling jobs: keys, duplicates, shapes, missing values, schemas and cross-table keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidymart import schemas as S
from tidymart.functions.dates import date_shape, parse_mixed_date
from tidymart.functions.text import title_case
from tidymart.jobs import duckdb_rules as D
from tidymart.jobs import models, publishing
from tidymart.operators import profile as P
from tidymart.operators import relational as R
from tidymart.plans import engagement as E
from tidymart.sources import tables


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (project_id, engagement_id) held by two or more landing rows, with its row count."""
    return P.repeated_keys(tables.landing(spark, data_dir).select(*S.KEY), S.KEY)


def null_counts_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, empty and white-space-only counts for each of the 17 source columns."""
    return P.missing_value_counts(tables.landing(spark, data_dir), S.SOURCE_COLUMNS)


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected 17 source columns against the columns of the landing table and the re-sync."""
    rows = []
    expected = [c.lower() for c in S.SOURCE_COLUMNS]
    for name in ("engagement_metrics", "engagement_metrics_resync"):
        present = [c.lower() for c in tables.read_table(spark, data_dir, name).columns]
        for column in expected + [c for c in present if c not in expected]:
            rows.append((name, column, column in expected, column in present))
    schema = "table_name string, column_name string, in_expected boolean, in_table boolean"
    return spark.createDataFrame(rows, schema)


# Candidate keys of the landing table, as column lists.
CANDIDATE_KEYS = [["project_id", "engagement_id"], ["engagement_id"], ["project_id"]]


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys and repeated keys for each candidate key of the landing table."""
    return P.key_profile(tables.landing(spark, data_dir), CANDIDATE_KEYS)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys classified as exact copies or conflicts, naming the differing columns."""
    return P.duplicate_conflicts(tables.landing(spark, data_dir), S.KEY, S.SOURCE_COLUMNS)


_DIGITS = r"\A[0-9]+\z"


def _count_shape(c: str):
    col = F.col(c)
    return (F.when(col.isNull(), F.lit("null")).when(col.rlike(_DIGITS), F.lit("digits"))
            .when(col == F.lit("fifty"), F.lit("fifty")).when(col == F.lit("hundred"), F.lit("hundred"))
            .otherwise(F.lit("other")))


def _money_shape(c: str):
    col = F.col(c)
    return (F.when(col.isNull(), F.lit("null")).when(col.contains("$"), F.lit("dollar"))
            .when(col.contains("USD"), F.lit("usd")).when(col.contains("k"), F.lit("k"))
            .otherwise(F.lit("plain")))


def format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the text shapes in the date, count and money columns."""
    labels = {"engagement_date": date_shape("engagement_date"),
              "employee_count": _count_shape("employee_count"),
              **{c: _money_shape(c) for c in S.MONEY_COLUMNS}}
    counts = P.labelled_counts(tables.landing(spark, data_dir), labels)
    return counts.select("column_name", F.col("value").alias("format"), "n_rows")


def category_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw category value's nearest vocabulary entry and edit distance, with row counts."""
    vocab = S.column_vocabularies(tables.vocabularies(spark, data_dir))
    df = tables.landing(spark, data_dir)
    inputs = df.select(*[(title_case(c) if c == "service" else F.col(c)).alias(c) for c in S.CATEGORY_COLUMNS])
    return P.category_distance_profile(inputs, vocab)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values left in each category column of the cleaned engagements, NULL included."""
    return P.value_counts(models.cleaned_rows(spark, data_dir), S.CATEGORY_COLUMNS)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects found in the facts but not the dimension ('fact_only'), and the reverse."""
    facts = E.standardize(tables.landing(spark, data_dir)).select("project_id")
    return R.orphan_keys(facts, tables.projects(spark, data_dir).select("project_id"), "project_id",
                         "fact_only", "dim_only")


def join_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows matching a project under each candidate join key."""
    facts = models.cleaned_rows(spark, data_dir)
    return R.match_rate(facts, tables.projects(spark, data_dir),
                        [["project_id"], ["project_id", "customer_id"]])


def date_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagements dated after the end of their project (one row per fact and dimension row)."""
    facts = models.cleaned_rows(spark, data_dir).select("project_id", "engagement_id", "engagement_date")
    dim = tables.projects(spark, data_dir).select(
        F.col("project_id").alias("__pid"), F.col("id").alias("dim_project_id"), "date_project_ended")
    joined = facts.join(dim, (facts["project_id"] == dim["__pid"])
                        & (facts["engagement_date"].cast("timestamp_ntz") > dim["date_project_ended"]))
    return joined.select("project_id", "engagement_id", "dim_project_id", "engagement_date", "date_project_ended")


def engagement_key_lookup(spark: SparkSession, data_dir: str, projects: list[str] | None = None,
                          engagements: list[str] | None = None) -> DataFrame:
    """Landing rows whose project is in one list and engagement in another.

    The default lists pick the two projects with the most rows and, within them, the two
    smallest engagement ids among repeated keys (else the smallest engagement ids). The lists
    are short parameters; the lookup itself is a filter pushed to the scan.
    """
    df = tables.landing(spark, data_dir)
    if projects is None:
        top = (df.where(F.col("project_id").isNotNull()).groupBy("project_id").count()
               .orderBy(F.col("count").desc(), F.col("project_id").asc()).limit(2))
        projects = [r["project_id"] for r in top.collect()]
    if engagements is None:
        in_projects = df.where(F.col("project_id").isin(projects) & F.col("engagement_id").isNotNull())
        repeated = (in_projects.groupBy("project_id", "engagement_id").count().where(F.col("count") > 1)
                    .select("engagement_id").distinct().orderBy("engagement_id").limit(2))
        engagements = [r["engagement_id"] for r in repeated.collect()]
        if len(engagements) < 2:
            more = in_projects.select("engagement_id").distinct().orderBy("engagement_id").limit(2)
            engagements = sorted(set(engagements) | {r["engagement_id"] for r in more.collect()})[:2]
    return R.lookup(df, {"project_id": projects, "engagement_id": engagements})


def dim_project_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects held by two or more dimension rows, with their ids in code-point order."""
    dim = tables.projects(spark, data_dir).where(F.col("project_id").isNotNull())
    grouped = dim.groupBy("project_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                                            F.sort_array(F.collect_list("id")).alias("ids"))
    return grouped.where(F.col("n_rows") > 1)


def resync_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys inserted, deleted or updated between the landing table and a later re-sync.

    Rows of each side are counted per (key, whole 17-column row); a key is unchanged when both
    sides hold the same rows the same number of times. One union, two aggregations.
    """
    old = tables.landing(spark, data_dir).select(*S.SOURCE_COLUMNS)
    new = tables.landing(spark, data_dir, "engagement_metrics_resync").select(*S.SOURCE_COLUMNS)
    tagged = (old.withColumn("__old", F.lit(1)).withColumn("__new", F.lit(0))
              .unionByName(new.withColumn("__old", F.lit(0)).withColumn("__new", F.lit(1))))
    per_row = (tagged.groupBy(*S.SOURCE_COLUMNS)
               .agg(F.sum("__old").alias("__o"), F.sum("__new").alias("__n")))
    per_key = per_row.groupBy(*S.KEY).agg(
        F.sum("__o").cast("bigint").alias("n_old"), F.sum("__n").cast("bigint").alias("n_new"),
        F.count_if(F.col("__o") != F.col("__n")).alias("__diff"))
    change = (F.when(F.col("n_old") == 0, F.lit("inserted")).when(F.col("n_new") == 0, F.lit("deleted"))
              .otherwise(F.lit("updated")))
    return per_key.where(F.col("__diff") > 0).select(*S.KEY, change.alias("change"), "n_old", "n_new")


# Lag buckets in whole days between engagement date and sync date: (label, lowest, highest).
LAG_BUCKETS = [("negative", None, -1), ("0-1", 0, 1), ("2-7", 2, 7), ("8-30", 8, 30),
               ("31-90", 31, 90), ("91+", 91, None)]


def sync_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows per lag bucket between the engagement date and the UTC sync date."""
    df = tables.landing(spark, data_dir)
    sync_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(S.SYNC_STAMP)) / 86400).cast("int"))
    lag = F.datediff(sync_day, parse_mixed_date("engagement_date"))
    bucket = F.when(lag.isNull(), F.lit("unknown"))
    for label, low, high in LAG_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (lag >= low)
        if high is not None:
            cond = cond & (lag <= high)
        bucket = bucket.when(cond, F.lit(label))
    return (df.groupBy(bucket.alias("lag_bucket"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def model_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each built model's columns, order and types against its declared schema."""
    built = {
        "staged": models.staged_rows(spark, data_dir),
        "cleaned": models.cleaned_rows(spark, data_dir),
        "facts": publishing.engagement_facts(spark, data_dir),
        "mart": models.mart_rows(spark, data_dir),
    }
    declared = {"staged": S.STAGED_SCHEMA, "cleaned": S.CLEANED_SCHEMA, "facts": S.FACT_SCHEMA,
                "mart": S.mart_schema()}
    rows = []
    for model, df in built.items():
        actual = {f.name: (i, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, start=1)}
        expected = {f.name: (i, f.dataType.simpleString()) for i, f in enumerate(declared[model].fields, start=1)}
        for name in list(expected) + [n for n in actual if n not in expected]:
            exp, act = expected.get(name), actual.get(name)
            position = exp[0] if exp else act[0]
            ok = bool(exp and act and exp[1] == act[1] and exp[0] == act[0])
            rows.append((model, name, position, exp[1] if exp else None, act[1] if act else None, ok))
    schema = T.StructType([T.StructField("model", T.StringType()), T.StructField("column_name", T.StringType()),
                           T.StructField("position", T.IntegerType()), T.StructField("expected_type", T.StringType()),
                           T.StructField("actual_type", T.StringType()), T.StructField("ok", T.BooleanType())])
    return spark.createDataFrame(rows, schema)



# --- Reference SQL (DuckDB) for the jobs above ------------------------------------------------

UNIQUE_KEY_VIOLATIONS_SQL = (
    "SELECT project_id, engagement_id, count(*) AS n_rows FROM engagement_metrics "
    "WHERE project_id IS NOT NULL OR engagement_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1")
_WHITE = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"
NULL_COUNTS_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} = '') AS n_empty, count(*) FILTER (WHERE regexp_full_match({c}, '{_WHITE}')) AS n_blank "
    "FROM engagement_metrics" for c in S.SOURCE_COLUMNS)
_EXPECTED = ", ".join(f"'{c}'" for c in S.SOURCE_COLUMNS)
REQUIRED_COLUMNS_CHECK_SQL = (
    "WITH t AS (SELECT unnest(['engagement_metrics', 'engagement_metrics_resync']) AS table_name), "
    f"e AS (SELECT unnest([{_EXPECTED}]) AS column_name), "
    "p AS (SELECT table_name, lower(column_name) AS column_name FROM information_schema.columns "
    "WHERE table_name IN ('engagement_metrics', 'engagement_metrics_resync')) "
    "SELECT t.table_name, e.column_name, true AS in_expected, "
    "EXISTS (SELECT 1 FROM p WHERE p.table_name = t.table_name AND p.column_name = e.column_name) AS in_table "
    "FROM t, e UNION ALL SELECT table_name, column_name, false, true FROM p "
    "WHERE column_name NOT IN (SELECT column_name FROM e)")
KEY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{','.join(ks)}' AS key_columns, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_keys, "
    f"count(*) FILTER (WHERE n > 1) AS n_duplicate_keys FROM (SELECT {', '.join(ks)}, count(*) AS n "
    "FROM engagement_metrics GROUP BY ALL)" for ks in CANDIDATE_KEYS)
_DIFFERS = ", ".join(
    f"CASE WHEN min({c}) <> max({c}) OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
    for c in S.SOURCE_COLUMNS)
DUPLICATE_CONFLICTS_SQL = (
    "SELECT project_id, engagement_id, n_rows, CASE WHEN len(d) = 0 THEN 'exact' ELSE 'conflict' END AS kind, "
    "d AS differing FROM (SELECT project_id, engagement_id, count(*) AS n_rows, "
    f"list_filter([{_DIFFERS}], lambda x: x IS NOT NULL) AS d FROM engagement_metrics GROUP BY ALL "
    "HAVING count(*) > 1)")
_DATE_LABEL = ("CASE WHEN engagement_date IS NULL THEN 'null' " + " ".join(
    f"WHEN regexp_full_match(engagement_date, '{shape}') THEN '{name}'"
    for name, shape in [("MM/DD/YYYY", r"[0-9]{2}/[0-9]{2}/[0-9]{4}"), ("YYYY/MM/DD", r"[0-9]{4}/[0-9]{2}/[0-9]{2}"),
                        ("YYYY-MM-DD", r"[0-9]{4}-[0-9]{2}-[0-9]{2}"), ("DD-MM-YYYY", r"[0-9]{2}-[0-9]{2}-[0-9]{4}"),
                        ("DD.MM.YYYY", r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}"), ("YYYY.MM.DD", r"[0-9]{4}\.[0-9]{2}\.[0-9]{2}"),
                        ("MM/DD/YY", r"[0-9]{2}/[0-9]{2}/[0-9]{2}")]) + " ELSE 'other' END")
_COUNT_LABEL = ("CASE WHEN employee_count IS NULL THEN 'null' WHEN regexp_full_match(employee_count, '[0-9]+') "
                "THEN 'digits' WHEN employee_count = 'fifty' THEN 'fifty' WHEN employee_count = 'hundred' "
                "THEN 'hundred' ELSE 'other' END")


def _money_label(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'null' WHEN contains({c}, '$') THEN 'dollar' WHEN contains({c}, 'USD') "
            f"THEN 'usd' WHEN contains({c}, 'k') THEN 'k' ELSE 'plain' END")


FORMAT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {label} AS format, count(*) AS n_rows FROM engagement_metrics GROUP BY 2"
    for c, label in [("engagement_date", _DATE_LABEL), ("employee_count", _COUNT_LABEL)]
    + [(m, _money_label(m)) for m in S.MONEY_COLUMNS])
_RAW_CATEGORY = {c: (D.title(c) if c == "service" else c) for c in S.CATEGORY_COLUMNS}
CATEGORY_DISTANCE_PROFILE_SQL = (
    "WITH v AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{S.CATEGORY_VOCABULARY_OF[c]}' AS vocabulary, {_RAW_CATEGORY[c]} AS value "
        "FROM engagement_metrics" for c in S.CATEGORY_COLUMNS)
    + "), n AS (SELECT column_name, vocabulary, value, count(*) AS n_rows FROM v WHERE value IS NOT NULL GROUP BY ALL) "
    "SELECT n.column_name, n.value, arg_min(c.category, levenshtein(n.value, c.category) * 1000 + c.position) AS nearest, "
    "CAST(min(levenshtein(n.value, c.category)) AS INTEGER) AS distance, any_value(n.n_rows) AS n_rows "
    "FROM n JOIN category_vocabulary c ON c.vocabulary = n.vocabulary GROUP BY n.column_name, n.value")
CATEGORY_COUNTS_SQL = f"WITH f AS ({D.cleaned()}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n_rows FROM f GROUP BY {c}" for c in S.CATEGORY_COLUMNS)
ORPHAN_KEYS_SQL = (
    f"WITH f AS (SELECT DISTINCT {D.uuid('project_id')} AS p FROM engagement_metrics), "
    "d AS (SELECT DISTINCT project_id AS p FROM dim_project) "
    "SELECT p AS project_id, 'fact_only' AS side FROM f WHERE p IS NOT NULL AND p NOT IN (SELECT p FROM d WHERE p IS NOT NULL) "
    "UNION ALL SELECT p, 'dim_only' FROM d WHERE p IS NOT NULL AND p NOT IN (SELECT p FROM f WHERE p IS NOT NULL)")
JOIN_MATCH_RATE_SQL = (
    f"WITH f AS ({D.cleaned()}) "
    "SELECT 'project_id' AS key_columns, count(*) AS n_rows, count(*) FILTER (WHERE EXISTS "
    "(SELECT 1 FROM dim_project d WHERE d.project_id = f.project_id)) AS n_matched FROM f "
    "UNION ALL SELECT 'project_id,customer_id', count(*), count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_project d "
    "WHERE d.project_id = f.project_id AND d.customer_id = f.customer_id)) FROM f")
DATE_ORDER_VIOLATIONS_SQL = (
    f"SELECT f.project_id, f.engagement_id, d.id AS dim_project_id, f.engagement_date, d.date_project_ended "
    f"FROM ({D.cleaned()}) f JOIN dim_project d ON f.project_id = d.project_id "
    "WHERE CAST(f.engagement_date AS TIMESTAMP) > d.date_project_ended")
ENGAGEMENT_KEY_LOOKUP_SQL = (
    "WITH p AS (SELECT project_id FROM engagement_metrics WHERE project_id IS NOT NULL GROUP BY 1 "
    "ORDER BY count(*) DESC, project_id LIMIT 2), "
    "m AS (SELECT * FROM engagement_metrics WHERE project_id IN (SELECT project_id FROM p) AND engagement_id IS NOT NULL), "
    "r AS (SELECT engagement_id FROM (SELECT project_id, engagement_id FROM m GROUP BY ALL HAVING count(*) > 1) "
    "GROUP BY 1 ORDER BY 1 LIMIT 2), "
    "e AS (SELECT engagement_id FROM r UNION SELECT engagement_id FROM (SELECT DISTINCT engagement_id FROM m "
    "ORDER BY 1 LIMIT 2) WHERE (SELECT count(*) FROM r) < 2), "
    "e2 AS (SELECT engagement_id FROM e ORDER BY 1 LIMIT 2) "
    f"SELECT {D.landing_columns()} FROM engagement_metrics WHERE project_id IN (SELECT project_id FROM p) "
    "AND engagement_id IN (SELECT engagement_id FROM e2)")
DIM_PROJECT_DUPLICATE_KEYS_SQL = (
    "SELECT project_id, count(*) AS n_rows, list_sort(list(id)) AS ids FROM dim_project "
    "WHERE project_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1")
_SRC = D.cols(S.SOURCE_COLUMNS)
RESYNC_CHANGE_REPORT_SQL = (
    f"WITH t AS (SELECT {_SRC}, 1 AS o, 0 AS n FROM engagement_metrics UNION ALL "
    f"SELECT {_SRC}, 0, 1 FROM engagement_metrics_resync), "
    f"r AS (SELECT {_SRC}, sum(o) AS so, sum(n) AS sn FROM t GROUP BY ALL) "
    "SELECT project_id, engagement_id, CASE WHEN sum(so) = 0 THEN 'inserted' WHEN sum(sn) = 0 THEN 'deleted' "
    "ELSE 'updated' END AS change, CAST(sum(so) AS BIGINT) AS n_old, CAST(sum(sn) AS BIGINT) AS n_new FROM r "
    "GROUP BY project_id, engagement_id HAVING count(*) FILTER (WHERE so <> sn) > 0")
SYNC_LAG_DISTRIBUTION_SQL = (
    f"SELECT CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'negative' WHEN lag <= 1 THEN '0-1' "
    "WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' WHEN lag <= 90 THEN '31-90' ELSE '91+' END AS lag_bucket, "
    f"count(*) AS n_rows FROM (SELECT date_diff('day', {D.date('engagement_date')}, "
    "CAST(timezone('UTC', _synced_at) AS DATE)) AS lag FROM engagement_metrics) GROUP BY 1")


def _declared_rows() -> str:
    declared = {"staged": S.STAGED_SCHEMA, "cleaned": S.CLEANED_SCHEMA, "facts": S.FACT_SCHEMA, "mart": S.mart_schema()}
    return ", ".join(f"('{model}', '{f.name}', {i}, '{f.dataType.simpleString()}', '{f.dataType.simpleString()}', true)"
                     for model, schema in declared.items() for i, f in enumerate(schema.fields, start=1))


# Correct models have exactly their declared columns, in order, with their declared types.
MODEL_SCHEMA_CHECK_SQL = ("SELECT model, column_name, CAST(position AS INTEGER) AS position, expected_type, actual_type, ok "
                          f"FROM (VALUES {_declared_rows()}) t(model, column_name, position, expected_type, actual_type, ok)")
