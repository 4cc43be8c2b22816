"""Table operators on small hand-made tables, including NULLs, repeats and empty inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidymart import schemas as S
from tidymart.operators import checks as C
from tidymart.operators import profile as P
from tidymart.operators import relational as R
from tidymart.operators.dedupe import dedupe_by_key, latest_row_per_key, latest_where_repeated
from tidymart.operators.graph import component_sizes, connected_components


def rows_of(df, order=None):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_dedupe_keeps_one_whole_row_and_ignores_order(spark):
    data = [("k1", "a", "x"), ("k1", "b", "y"), ("k1", "a", "x"), ("k2", None, "z"), (None, "n", "1"),
            (None, "m", "2")]
    results = set()
    for seed in range(4):
        shuffled = data[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "k string, a string, b string").repartition(3)
        out = rows_of(dedupe_by_key(df, ["k"]))
        results.add(tuple(out))
        assert len(out) == 3
        assert ("k1", "a", "x") in out  # a whole input row, never a mix
    assert len(results) == 1


def test_latest_row_per_key_breaks_ties_by_columns(spark):
    df = spark.createDataFrame([("k", "b", 2), ("k", "a", 2), ("k", "c", 1), ("j", None, 5), ("j", "z", 5)],
                               "k string, v string, t int")
    out = rows_of(latest_row_per_key(df, ["k"], "t", ["k", "v"]))
    assert out == [("j", "z", 5), ("k", "a", 2)]


def test_dedupe_plan_limits_before_the_shuffle(spark):
    df = spark.createDataFrame([("k", "a")], "k string, v string")
    plan = dedupe_by_key(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 1


@pytest.mark.parametrize("nulls,status", [(1000, "pass"), (1001, "warn"), (5000, "warn"), (5001, "error")])
def test_threshold_grading(spark, nulls, status):
    df = spark.range(nulls).select(F.lit(None).cast("string").alias("customer_id"))
    report = C.run_checks(df, [C.not_null("customer_id", warn_above=1000, error_above=5000)]).collect()
    assert report[0]["failures"] == nulls and report[0]["status"] == status


def test_unique_key_counts_keys_not_rows(spark):
    df = spark.createDataFrame([("p", "e")] * 3 + [("p", "f"), (None, None), (None, None), (None, "g"), (None, "g")],
                               "project_id string, engagement_id string")
    report = {r["check_name"]: (r["failures"], r["status"]) for r in
              C.run_checks(df, [C.unique_key(S.KEY), C.not_null("project_id")]).collect()}
    assert report["unique_key"] == (2, "error")
    assert report["not_null:project_id"] == (4, "error")


def test_missing_column_and_empty_table(spark):
    no_engagement = spark.createDataFrame([("p",)], "project_id string")
    report = {r["check_name"]: r for r in C.run_checks(no_engagement, [C.has_columns(S.KEY), C.not_null("engagement_id")]).collect()}
    assert report["has_columns"]["failures"] == 1
    assert report["not_null:engagement_id"]["status"] == "error"
    empty = spark.createDataFrame([], "project_id string, engagement_id string, service string")
    checks = [C.has_columns(S.KEY), C.unique_key(S.KEY), C.not_null("project_id"), C.in_set("service", ["A"])]
    assert {r["status"] for r in C.run_checks(empty, checks).collect()} == {"pass"}


def test_in_set_is_exact_and_skips_null(spark):
    df = spark.createDataFrame([("Design",), ("design",), (None,), ("Desing",)], "service string")
    report = C.run_checks(df, [C.in_set("service", S.SERVICE_CATEGORIES)]).collect()
    assert report[0]["failures"] == 2


def test_duplicate_conflicts(spark):
    df = spark.createDataFrame([
        ("p", "e", "Design", "UX/UI", "x"), ("p", "e", "Design", "UX/UI", "x"),
        ("p", "f", "Design", "Backend", "x"), ("p", "f", "Support", "Frontend", "x"),
        ("q", "g", None, "a", "x"), ("q", "g", "Design", "a", "x"), ("q", "h", "one", "b", "c"),
    ], "project_id string, engagement_id string, service string, sub_service string, comments string")
    out = {(r["project_id"], r["engagement_id"]): (r["n_rows"], r["kind"], r["differing"]) for r in
           P.duplicate_conflicts(df, S.KEY, ["project_id", "engagement_id", "service", "sub_service", "comments"]).collect()}
    assert out == {("p", "e"): (2, "exact", []), ("p", "f"): (2, "conflict", ["service", "sub_service"]),
                   ("q", "g"): (2, "conflict", ["service"])}


def test_key_profile_counts_null_as_a_value(spark):
    df = spark.createDataFrame([("p", "e"), ("p", "e"), ("p", None), (None, None)], "project_id string, engagement_id string")
    out = {r["key_columns"]: (r["n_rows"], r["n_keys"], r["n_duplicate_keys"]) for r in
           P.key_profile(df, [["project_id", "engagement_id"], ["project_id"]]).collect()}
    assert out == {"project_id,engagement_id": (4, 3, 1), "project_id": (4, 2, 1)}


def test_missing_value_counts(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t",), (" ",), ("x",), (" x ",)], "c string")
    out = P.missing_value_counts(df, ["c"]).collect()[0]
    assert (out["n_rows"], out["n_null"], out["n_empty"], out["n_blank"]) == (6, 1, 1, 2)


def test_enrich_left_join(spark):
    facts = spark.createDataFrame([("p1", 1), ("p2", 2), (None, 3)], "project_id string, customer_id int")
    dim = spark.createDataFrame([("d1", "p1", 10), ("d2", "p1", 11), ("d3", "p3", 12)],
                                "id string, project_id string, customer_id int")
    out = rows_of(R.enrich(facts, dim, "project_id", {"id": "dim_project_id", "customer_id": "dim_customer_id"}))
    assert out == [(None, 3, None, None), ("p1", 1, "d1", 10), ("p1", 1, "d2", 11), ("p2", 2, None, None)]


def test_orphan_keys_and_match_rate(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 1)], "k string, c int")
    right = spark.createDataFrame([("a", 1), ("a", 1), ("c", 9), (None, None)], "k string, c int")
    assert rows_of(R.orphan_keys(left, right, "k", "fact_only", "dim_only")) == [("b", "fact_only"), ("c", "dim_only")]
    rate = {r["key_columns"]: (r["n_rows"], r["n_matched"]) for r in R.match_rate(left, right, [["k"], ["k", "c"]]).collect()}
    assert rate == {"k": (4, 2), "k,c": (4, 1)}


def test_lookup_matches_any_combination(spark):
    df = spark.createDataFrame([("p1", "e1"), ("p1", "e2"), ("p2", "e1"), ("p3", "e1")], "project_id string, engagement_id string")
    assert len(R.lookup(df, {"project_id": ["p1", "p2"], "engagement_id": ["e1", "e2"]}).collect()) == 3


def test_preview_orders_nulls_last(spark):
    df = spark.createDataFrame([(None, "x"), ("b", "y"), ("a", "z")], "k string, v string")
    assert [r["k"] for r in R.preview(df, 2, ["k"]).collect()] == ["a", "b"]


def test_connected_components_against_brute_force(spark):
    rng = random.Random(7)
    edges = [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(35)]
    nodes = [f"n{i}" for i in range(45)]
    # Brute force: union-find in plain Python.
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expected = {n: (min(members[find(n)]), len(members[find(n)])) for n in nodes}
    got = component_sizes(connected_components(
        spark.createDataFrame(edges, "src string, dst string"),
        spark.createDataFrame([(n,) for n in nodes], "node string")))
    assert {r["node"]: (r["component"], r["component_size"]) for r in got.collect()} == expected


def test_labelled_counts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "x string, y int")
    out = rows_of(P.labelled_counts(df, {"x": F.col("x")}))
    assert out == [("x", None, 1), ("x", "a", 2)]


def test_materialize_writes_once_under_the_checkpoint_folder(spark):
    from tidymart.operators.materialize import materialize
    df = spark.range(5).withColumn("sq", F.col("id") * F.col("id"))
    kept = materialize(df, "squares")
    assert sorted(r["sq"] for r in kept.collect()) == [0, 1, 4, 9, 16]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "squares-" in plan and "Range" not in plan


def test_dedupe_and_latest_are_idempotent(spark):
    df = spark.createDataFrame([("k", "b", 2), ("k", "a", 2), ("j", None, 1), ("j", None, 1), (None, "x", 3)],
                               "k string, v string, t int")
    once = dedupe_by_key(df, ["k"])
    assert rows_of(dedupe_by_key(once, ["k"])) == rows_of(once)
    latest = latest_row_per_key(df, ["k"], "t")
    assert rows_of(latest_row_per_key(latest, ["k"], "t")) == rows_of(latest)


def test_command_line_runs_a_job(spark, small_dir, scratch):
    from tidymart.__main__ import available_jobs, main
    assert {"project_engagement_mart", "engagement_end_to_end", "key_profile"} <= set(available_jobs())
    main(["key_profile", small_dir, "--output", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() == 3


def test_checks_taken_while_writing_equal_those_of_a_pass(spark, scratch):
    rows = [("a", 1, "x"), ("a", 1, "y"), (None, None, "x"), (None, None, None), ("b", None, "z")]
    df = spark.createDataFrame(rows, "k string, n int, v string")
    suite = [C.has_columns(["k", "missing"]), C.unique_key(["k", "n"]), C.not_null("n", warn_above=1, error_above=9), C.in_set("v", ["x", "y"]), C.not_null("missing")]
    for some in (df, df.limit(0)):
        for checks in (suite, suite[2:]):
            watched, judge = C.watch(some, checks)
            watched.write.mode("overwrite").parquet(f"{scratch}/stored")
            assert judge(spark.read.parquet(f"{scratch}/stored")).collect() == C.run_checks(some, checks).collect()


def test_latest_rows_are_the_same_when_only_repeated_keys_are_shuffled(spark):
    rows = [(f"k{n % 50}" if n % 9 else None, n % 4 or None, n % 3, n) for n in range(70)]
    df = spark.createDataFrame(rows, "k string, part int, stamp int, v int")
    expected = latest_row_per_key(df, ["k", "part"], "stamp").collect()
    assert sorted(map(str, latest_where_repeated(df, ["k", "part"], "stamp").collect())) == sorted(map(str, expected))
