"""Jobs without reference SQL, checked against plain-Python versions of their rules or against
exact answers (for the sketches), on the sf0.01 tables."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from tidymart import schemas as S
from tidymart.jobs import  profiling, quality
from tidymart.operators.materialize import materialize
from tidymart.sources import tables

# --- Plain-Python versions of the rules -------------------------------------------------------


def py_fields(line):
    """Split a CSV line: (fields or None, problem) with NULL for unquoted empty fields."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None, "bad_quoting"
                buf.append(line[j:k])
                if k + 1 < n and line[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append("".join(buf))
        else:
            k = line.find(",", i)
            token = line[i:] if k < 0 else line[i:k]
            if '"' in token:
                return None, "bad_quoting"
            fields.append(token if token != "" else None)
            i = n if k < 0 else k
        if i >= n:
            break
        if line[i] != ",":
            return None, "bad_quoting"
        i += 1
        if i == n:
            fields.append(None)
            break
    if len(fields) < 17:
        return None, "too_few_fields"
    if len(fields) > 17:
        return None, "too_many_fields"
    return fields, None


_NUM = r"-?[0-9]+(?:\.[0-9]+)?"


def py_amount_thousands(text):
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(rf"\$({_NUM})|({_NUM}) *USD|({_NUM})k|({_NUM})", t)
    if not m:
        return None
    number = next(g for g in m.groups() if g is not None)
    value = Decimal(number) * (1000 if m.group(3) else 1)
    try:
        rounded = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return rounded if abs(rounded) < Decimal("1e10") else None


_UUID = re.compile(r"\{([0-9A-Fa-f]{32}|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})\}|"
                   r"([0-9A-Fa-f]{32}|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})")


def py_uuid(text):
    if text is None or not _UUID.fullmatch(text):
        return None
    h = re.sub(r"[{}-]", "", text).lower()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def py_name(raw):
    if raw is None:
        return None
    s = raw.lower()
    field = (s.split("_")[1] if len(s.split("_")) > 1 else "") if "_" in s else \
        (s.split("customer")[1] if len(s.split("customer")) > 1 else "")
    m = re.search(r"[0-9]+", field)
    return "customer_" + m.group(0) if m else None


def components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    return {n: (min(members[find(n)]), len(members[find(n)])) for n in nodes}


# --- Tests ------------------------------------------------------------------------------------


def test_identity_resolution_matches_union_find(spark, medium_dir):
    raw = tables.landing(spark, medium_dir).select("customer_id", "customer_name").collect()
    nodes, pairs = set(), set()
    for r in raw:
        i = f"id:{int(r['customer_id'])}" if r["customer_id"] is not None else None
        n = py_name(r["customer_name"])
        n = f"name:{n}" if n is not None else None
        nodes.update(x for x in (i, n) if x)
        if i and n:
            pairs.add((i, n))
    expected = components(pairs, nodes)
    got = {r["node"]: (r["component"], r["component_size"]) for r in
           quality.customer_identity_resolution(spark, medium_dir).collect()}
    assert got == expected


def test_near_duplicates_are_the_copies_put_in(spark, medium_dir):
    from tidymart.plans import engagement as E
    facts = E.latest_facts(tables.landing(spark, medium_dir)).dropna(
        subset=["customer_id", "engagement_date", "revenue", "client_revenue", "comments"]).cache()
    assert quality.near_duplicate_clusters(facts).count() == 0
    # Copies made up for the test: new engagement ids, and either the text or the date and an amount changed.
    chosen = facts.orderBy("engagement_id").limit(10)
    renamed = chosen.withColumn("engagement_id", F.concat(F.lit("copy-"), "engagement_id")).withColumn("comments", F.lit("typed in again"))
    moved = (chosen.withColumn("engagement_id", F.concat(F.lit("moved-"), "engagement_id"))
             .withColumn("engagement_date", F.date_add("engagement_date", 3)).withColumn("client_revenue", F.lit(1).cast("decimal(12,2)")))
    found = quality.near_duplicate_clusters(facts.unionByName(renamed).unionByName(moved)).collect()
    assert len(found) == 30 and {r["cluster_size"] for r in found} == {3} and len({r["cluster_id"] for r in found}) == 10


def test_near_duplicates_with_up_to_four_changed_fields_are_found(spark, medium_dir):
    from tidymart.plans import engagement as E
    facts = E.latest_facts(tables.landing(spark, medium_dir)).cache()
    search = lambda rows: quality.near_duplicate_clusters(rows, field_sets=quality.SAME_SOURCE_FIELDS, match_undated=True)
    assert search(facts).count() <= facts.count() / 1000  # no copies are known among these
    # Copies made up for the test: a tenth of all engagements each with one, two, three or four changed fields.
    changes = {"comments": F.lit("typed in again"), "engagement_date": F.date_add("engagement_date", 3)}
    changes |= {c: F.lit("Other") for c in ("service", "service_type", "sub_service", "detailed_sub_service", "engagement_type")}
    changes |= {c: (F.coalesce(c, F.lit(0)) + 7).cast(facts.schema[c].dataType) for c in ("revenue", "revenue_usd", "client_revenue", "employee_count")}
    shuffled = F.array_sort(F.array(*[F.struct(F.xxhash64("engagement_id", F.lit(c)).alias("order"), F.lit(c).alias("field")) for c in changes]))
    n_changed = F.pmod(F.xxhash64("engagement_id"), F.lit(10)).cast("int")
    chosen = facts.withColumn("n", n_changed).where("n between 1 and 4").withColumn("changed", F.slice(shuffled["field"], 1, F.col("n")))
    copies = (chosen.withColumns({c: F.when(F.array_contains("changed", c), new).otherwise(F.col(c)) for c, new in changes.items()})
              .withColumn("engagement_id", F.concat(F.lit("copy-"), "n", F.lit("-"), "engagement_id")))
    planted = {r["n"]: r["count"] for r in copies.groupBy("n").count().collect()}
    found = search(facts.unionByName(copies.select(facts.columns))).where("engagement_id like 'copy-%'")
    caught = {r["n"]: r["count"] for r in found.groupBy(F.substring("engagement_id", 6, 1).cast("int").alias("n")).count().collect()}
    assert all(caught[n] >= 0.9 * planted[n] > 250 for n in (1, 2, 3, 4)), (caught, planted)


def test_model_schemas_are_as_declared(spark, small_dir):
    assert all(r["ok"] for r in profiling.model_schema_check(spark, small_dir).collect())


def test_anomaly_scores_find_the_amounts_put_in(spark, medium_dir):
    from tidymart.plans import engagement as E
    facts = E.latest_facts(tables.landing(spark, medium_dir)).cache()
    chosen = {r["engagement_id"] for r in facts.where("revenue > 5000").orderBy("engagement_id").limit(8).collect()}
    # Amounts made up for the test: a few engagements at a hundred-thousandth of their revenue.
    spoilt = facts.withColumn("revenue", F.when(F.col("engagement_id").isin(chosen), F.lit("-900.00").cast("decimal(12,2)")).otherwise(F.col("revenue")))
    rows = quality.score_revenue(spoilt, tables.projects(spark, medium_dir)).collect()
    assert len(rows) == facts.count()
    assert all((r["score"] is None) == (r["revenue"] is None) for r in rows)
    flagged = {r["engagement_id"] for r in rows if r["flagged"]}
    assert chosen <= flagged and len(flagged) < 0.02 * len(rows)


def test_key_lookup_with_explicit_lists(spark, small_dir):
    rows = tables.landing(spark, small_dir).select("project_id", "engagement_id").collect()
    projects = sorted({r["project_id"] for r in rows if r["project_id"]})[:3]
    engagements = sorted({r["engagement_id"] for r in rows if r["project_id"] in projects})[:4]
    expected = sum(1 for r in rows if r["project_id"] in projects and r["engagement_id"] in engagements)
    got = profiling.engagement_key_lookup(spark, small_dir, projects, engagements)
    assert got.count() == expected > 0 and len(got.columns) == 18


def test_the_search_for_near_duplicates_stores_no_lists_of_hashes(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(quality, "materialize", lambda df, label: stored.append(df) or materialize(df, label))
    # Made-up engagements: the first two are copies under different keys.
    facts = spark.range(3).selectExpr("'p' AS project_id", "concat('e', id) AS engagement_id", "7 AS customer_id", "'customer_7' AS customer_name",
                                      "date'2024-03-01' AS engagement_date", "concat('text ', id div 2) AS comments", "5 AS employee_count",
                                      *[f"cast(100 + id div 2 AS decimal(12,2)) AS {c}" for c in S.MONEY_COLUMNS],
                                      *[f"concat('c', id div 2) AS {c}" for c in S.CATEGORY_COLUMNS])
    found = quality.near_duplicate_clusters(facts).collect()
    assert sorted((r.engagement_id, r.cluster_id, r.cluster_size) for r in found) == [("e0", "p/e0", 2), ("e1", "p/e0", 2)]
    assert not [c for df in stored for c, kind in df.dtypes if kind.startswith("array") or c == "comments"]
