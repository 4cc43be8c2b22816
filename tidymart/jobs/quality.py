"""Data-quality analyses: customer identities, near-duplicate engagements, revenue anomalies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart import schemas as S
from tidymart.functions.numbers import cast_int
from tidymart.jobs import duckdb_rules as D
from tidymart.functions.text import lower_text, normalize_customer_name
from tidymart.operators.graph import component_sizes, connected_components
from tidymart.operators.materialize import materialize
from tidymart.plans import engagement as E
from tidymart.sources import tables


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids and normalised customer names that appear on the same landing rows
    into connected identities: (node, component, component_size), where a node is 'id:<n>' or
    'name:customer_<digits>' and the component is named by its smallest node."""
    rows = tables.landing(spark, data_dir).select(
        F.concat(F.lit("id:"), cast_int("customer_id").cast("string")).alias("id_node"),
        F.concat(F.lit("name:"), normalize_customer_name(lower_text("customer_name"))).alias("name_node"))
    edges = (rows.where(F.col("id_node").isNotNull() & F.col("name_node").isNotNull())
             .select(F.col("id_node").alias("src"), F.col("name_node").alias("dst")).distinct())
    nodes = rows.select(F.col("id_node").alias("node")).unionByName(rows.select(F.col("name_node").alias("node")))
    return component_sizes(connected_components(edges, nodes))


def _key_hash(cols: Sequence[str], salt: str) -> Column:
    """A hash of ``cols`` that is NULL unless every column is set."""
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return F.when(complete, F.xxhash64(F.lit(salt), *cols))


# Engagements of one customer, at most a week apart, that agree on every field of one set are copies.
# The fields of a set hardly ever agree by chance, so a copy is found whichever other fields were changed.
NEAR_DUPLICATE_FIELDS = {
    "amounts": ["revenue", "client_revenue"],
    "text_revenue": ["comments_key", "revenue"],
    "text_client_revenue": ["comments_key", "client_revenue"],
    "text_usd": ["comments_key", "revenue_usd", "employee_count"],
    "usd_amounts": ["revenue_usd", "client_revenue", "employee_count"],
    "revenue_details": ["revenue", "revenue_usd", "employee_count", "sub_service", "detailed_sub_service", "engagement_type"],
}
# One source prints amounts and categories alike in every row, so its copies need fewer fields in common:
# two of the comment and amounts, or one of them and three details.
_STRONG = ["comments_key", "revenue", "revenue_usd", "client_revenue"]
_DETAILS = [["sub_service", "detailed_sub_service", "service_type"], ["employee_count", "service", "engagement_type"]]
SAME_SOURCE_FIELDS = {"+".join(fields): fields for fields in
                      [*map(list, combinations(_STRONG, 2)), *([one, *details] for one in _STRONG for details in _DETAILS)]}
APART_DAYS = 7  # a booking repeated after a month is an engagement of its own
NO_DATE = -(1 << 40)  # stands for the fortnight of engagements without a date; no date is so early


def near_duplicate_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of landing engagements with different keys and nearly the same contents."""
    return near_duplicate_clusters(E.latest_facts(tables.landing(spark, data_dir)), field_sets=SAME_SOURCE_FIELDS, match_undated=True)


def engagement_name() -> Column:
    """The key of an engagement as one text."""
    return F.concat_ws("/", F.coalesce("project_id", F.lit("")), F.coalesce("engagement_id", F.lit("")))


def near_duplicate_clusters(facts: DataFrame, keep: Sequence[str] = (), *, match_undated: bool = False,
                            field_sets: Mapping[str, Sequence[str]] = NEAR_DUPLICATE_FIELDS) -> DataFrame:
    """One row per engagement that has re-keyed copies: project_id, engagement_id, cluster_id (the
    cluster's smallest engagement key) and cluster_size, then the ``keep`` columns.

    Each engagement gets a hash for every set of cleaned fields that it has in full, with the
    fortnight of its date. There are two calendars of fortnights, half of one apart, so dates up to a
    week apart always share one. Engagements that share a hash are linked to the first of them, so no
    pairs are ever listed, and clusters are the connected components. Two hashes of 64 bits stand for a set;
    the second is only looked at where the first repeats. An engagement without a date joins one other that
    agrees on all fields; with ``match_undated`` those without a date are also compared with each other by
    the ``field_sets``.
    """
    day, span = F.datediff("engagement_date", F.lit("1970-01-01")), 2 * APART_DAYS
    no_date = F.lit(NO_DATE if match_undated else None).cast("bigint")
    text = F.lower(F.trim(F.regexp_replace("comments", r"\s+", " ")))
    fields = sorted({c for some in field_sets.values() for c in some} | {"comments_key", "revenue", "client_revenue"})
    # Everything below reads the facts, so they are stored once, with a digest for the comment.
    facts = (facts.withColumn("comments_key", F.unhex(F.md5(text)))
             .withColumn("customer", F.coalesce("customer_id", F.regexp_substr("customer_name", F.lit("[0-9]+")).try_cast("int")))
             .withColumn("fortnight_0", F.coalesce(F.floor(day / span), no_date))
             .withColumn("fortnight_1", F.floor((day + APART_DAYS) / span))
             .withColumn("undated", F.col("engagement_date").isNull()))
    facts = materialize(facts.select(F.xxhash64(engagement_name()).alias("node"), *S.KEY, *keep, "customer", "fortnight_0", "fortnight_1", "undated",
                                     *[c for c in fields if c not in keep]), "near-duplicate-facts")

    def hashes(*salts: str) -> DataFrame:
        """``node`` and, for each set and calendar that it has in full, a hash for each salt."""
        found = F.array(*[F.struct(*[_key_hash(["customer", calendar, *some], f"{salt}:{name}:{calendar}").alias(salt) for salt in salts])
                          for name, some in field_sets.items() for calendar in ("fortnight_0", "fortnight_1")])
        return facts.select("node", F.explode(found).alias("h")).select("node", "h.*").where(F.col(salts[0]).isNotNull())

    repeated = materialize(hashes("first").groupBy("first").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("first"), "repeated-hashes")
    sharing = materialize(hashes("first", "second").join(repeated, "first"), "sharing")
    heads = sharing.groupBy("first", "second").agg(F.min("node").alias("head"))
    links = sharing.join(heads, ["first", "second"]).where("node != head").select(F.col("node").alias("src"), F.col("head").alias("dst"))

    same = ["customer", "comments_key", "revenue", "client_revenue"]
    wanted = materialize(facts.where("undated").select(*same).dropna().distinct(), "undated")
    others = (facts.join(wanted, same, "left_semi").groupBy(*same)
              .agg(F.min_by("node", F.struct("undated", engagement_name())).alias("head")))
    undated = facts.where("undated").join(others, same).select(F.col("node").alias("src"), F.col("head").alias("dst"))

    components = materialize(connected_components(links.unionByName(undated)), "components")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size")).where("cluster_size > 1")
    members = materialize(facts.select("node", *S.KEY, *keep).join(components, "node"), "members")
    names = members.groupBy("component").agg(F.min(engagement_name()).alias("cluster_id"))
    return members.join(sizes, "component").join(names, "component").select(*S.KEY, "cluster_id", "cluster_size", *keep)


# From the widest group to the closest one; ``product_id`` comes from the project dimension.
SCORE_LEVELS = ["service", "product_id", "customer_id", "project_id"]
PRIOR_ROWS = 5  # a group's own amounts outweigh those of the wider group from so many on
FLAG_ABOVE = 3.5  # standard deviations


def revenue_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each landing engagement's revenue is for its service, product, customer and project."""
    return score_revenue(E.latest_facts(tables.landing(spark, data_dir)), tables.projects(spark, data_dir))


def score_revenue(facts: DataFrame, projects: DataFrame) -> DataFrame:
    """Score each engagement's revenue against what its groups suggest.

    Amounts are compared as logarithms. The expected one is the mean of the *other* engagements of
    the service, refined by those of the project's product, the customer and the project; a small
    group moves it little and a large one much, so every amount gets a score whatever the size of its
    groups. ``score`` is the distance in standard deviations of all amounts, and ``flagged`` marks
    scores above 3.5. Engagements without a revenue have no score.
    """
    amount = F.signum("revenue") * F.log1p(F.abs(F.col("revenue").cast("double")))
    products = projects.groupBy("project_id").agg(F.min("product_id").alias("product_id"))
    # Each level reads the facts once more; compute the narrow projection once.
    facts = materialize(facts.select(*S.KEY, "customer_id", "service", "revenue", amount.alias("amount"))
                        .join(products, "project_id", "left"), "anomaly-facts")
    overall = facts.agg(F.avg("amount").alias("mean"), F.stddev_pop("amount").alias("spread")).first()
    scored = facts.withColumn("expected", F.lit(overall["mean"]).cast("double"))
    for level in SCORE_LEVELS:
        sums = (facts.where(F.col("amount").isNotNull() & F.col(level).isNotNull()).groupBy(level)
                .agg((F.count(F.lit(1)) - 1).alias("others"), F.sum("amount").alias("total")))
        own = F.coalesce((F.col("total") - F.col("amount") + PRIOR_ROWS * F.col("expected")) / (F.col("others") + PRIOR_ROWS),
                         F.col("expected"))
        scored = scored.join(sums, level, "left").withColumn("expected", own).drop("others", "total")
    score = F.abs(F.col("amount") - F.col("expected")) / F.lit(overall["spread"] or 1.0)
    return scored.select(*S.KEY, "customer_id", "service", "revenue", F.expm1("expected").alias("expected_revenue"),
                         score.alias("score"), F.coalesce(score > F.lit(FLAG_ABOVE), F.lit(False)).alias("flagged"))


# --- Reference SQL (DuckDB) --------------------------------------------------------------------

# Components by recursive reachability: quadratic in component size, so only a check on small
# tables, where it states the result exactly.
CUSTOMER_IDENTITY_RESOLUTION_SQL = (
    f"WITH RECURSIVE r AS (SELECT 'id:' || CAST({D.integer('customer_id')} AS VARCHAR) AS i, "
    f"'name:' || {D.customer_name('lower(customer_name)')} AS n FROM engagement_metrics), "
    "nodes AS (SELECT i AS node FROM r WHERE i IS NOT NULL UNION SELECT n FROM r WHERE n IS NOT NULL), "
    "edges AS (SELECT i AS a, n AS b FROM r WHERE i IS NOT NULL AND n IS NOT NULL "
    "UNION SELECT n, i FROM r WHERE i IS NOT NULL AND n IS NOT NULL), "
    "reach(node, other) AS (SELECT node, node FROM nodes UNION "
    "SELECT reach.node, edges.b FROM reach JOIN edges ON edges.a = reach.other) "
    "SELECT node, min(other) AS component, count(*) AS component_size FROM reach GROUP BY node")
