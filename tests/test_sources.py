"""Readers and writers: CSV extract lines, seed files, JDBC, table swaps, merges and syncs."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidymart import schemas as S
from tidymart.operators.checks import not_null
from tidymart.plans import pipeline
from tidymart.sources import  landing, merge, seed
from tidymart.sources import publish as P
from tidymart.sources.merge import copy_differences, merge_by_key, read_by_key, store_by_key

HEADER = ",".join(S.SOURCE_COLUMNS)


def _line(fields):
    def q(v):
        if v is None:
            return ""
        if v == "" or any(ch in v for ch in ',"') or v != v.strip():
            return '"' + v.replace('"', '""') + '"'
        return v
    return ",".join(q(v) for v in fields)


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


# Made-up extract rows for the tests, including quoting, empty text, NULLs and non-ASCII text.
GOOD = [
    ["a" * 32, "b" * 32, "42", "Customer_42", "03/04/2024", "$10", "10 USD", "Design", "UX/UI", "New",
     "fifty", 'said "hi", then left', "c" * 32, "ENG-1-1", "1.5k", "Support", "Backend"],
    ["A" * 32, "{" + "b" * 32 + "}", None, "", "2024-03-04", None, "", "design", None, "Recurring",
     " 40", "Ünïcode  ", None, "eng-2-2", "12", None, "Strategy"],
]


def test_seed_matches_columns_by_name_and_keeps_empty_text(spark, scratch):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.IntegerType()),
                           T.StructField("flag", T.BooleanType()), T.StructField("at", T.TimestampNTZType()),
                           T.StructField("note", T.StringType()), T.StructField("amount", S.ESTIMATE_TYPE)])
    _write(scratch, "seed.csv", ['note,amount,at,flag,n,id',
                                 '"",1.50,2024-01-02 03:04:05,true,7,' + "A" * 32,
                                 ',,,,,' + "b" * 32,
                                 '"multi\nline",2,2024-01-02 03:04:05.5,false,-1,' + "c" * 32])
    out = sorted(seed.read_seed(spark, f"{scratch}/seed.csv", schema, ["id"]).collect(), key=lambda r: r["id"])
    assert out[0]["id"] == "aaaaaaaa-aaaa-aaaa-aaaa-aaaaaaaaaaaa" and out[0]["note"] == "" and out[0]["n"] == 7
    assert out[0]["at"] == dt.datetime(2024, 1, 2, 3, 4, 5) and out[0]["flag"] is True
    assert out[1]["note"] is None and out[1]["n"] is None
    assert out[2]["note"] == "multi\nline"
    _write(scratch, "bad.csv", ['id,n', "a" * 32 + ",seven"])
    bad_schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.IntegerType())])
    with pytest.raises(Exception):
        seed.read_seed(spark, f"{scratch}/bad.csv", bad_schema, ["id"]).collect()


def test_swap_keeps_old_table_when_the_rebuild_fails(spark):
    env = f"t{uuid.uuid4().hex[:6]}"
    old = spark.createDataFrame([("1",), ("2",)], "v string")
    name = P.publish_table(spark, old.select(F.col("v").cast("int").alias("v")), "numbers", "marts", env)
    bad = spark.createDataFrame([("3",), ("x",)], "v string").select(
        F.when(F.col("v").try_cast("int").isNull(), F.raise_error(F.lit("bad value"))).otherwise(F.col("v").cast("int")).alias("v"))
    with pytest.raises(Exception):
        P.publish_table(spark, bad, "numbers", "marts", env)
    assert sorted(r["v"] for r in spark.table(name).collect()) == [1, 2]
    P.publish_table(spark, spark.createDataFrame([(5,)], "v int"), "numbers", "marts", env)
    assert [r["v"] for r in spark.table(name).collect()] == [5]
    leftovers = [t.name for t in spark.catalog.listTables(f"{env}_marts") if "__" in t.name and not t.isTemporary]
    assert leftovers == []


def test_gate_keeps_old_table_on_error(spark):
    env = f"t{uuid.uuid4().hex[:6]}"
    P.publish_table(spark, spark.createDataFrame([("a",)], "project_id string"), "m", "marts", env)
    new = spark.createDataFrame([("b",), (None,)], "project_id string")
    report, ok = pipeline.publish_checked(spark, new, "m", "marts", env, [not_null("project_id")])
    assert not ok and report.collect()[0]["published"] is False
    assert [r[0] for r in spark.table(P.quote(f"{env}_marts", "m")).collect()] == ["a"]
    report, ok = pipeline.publish_checked(spark, new.where(F.col("project_id").isNotNull()), "m", "marts", env,
                                          [not_null("project_id")])
    assert ok and [r[0] for r in spark.table(P.quote(f"{env}_marts", "m")).collect()] == ["b"]


def test_schema_name_rule():
    assert P.schema_name("staging", "dev") == "dev_staging"
    assert P.schema_name(" marts ", "prod") == "marts"
    assert P.schema_name(None, "dev") == "dev"


def test_merge_by_key_updates_inserts_deletes_and_adds_columns(spark):
    schema = f"t{uuid.uuid4().hex[:6]}"
    P.publish_table(spark, spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int"), "f", None, schema)
    source = spark.createDataFrame([("k2", 20, "Plus"), ("k3", 3, None), (None, 4, "x")], "k string, v int, tier string")
    rows = lambda: sorted(map(tuple, read_by_key(spark, schema, "f").collect()), key=str)
    expected = sorted(map(tuple, source.collect()), key=str)
    assert merge_by_key(spark, source, schema, "f", ["k"]) and rows() == expected
    assert merge_by_key(spark, source, schema, "f", ["k"]) == [] and rows() == expected
    more = spark.createDataFrame([("k4", 4, "x")], "k string, v int, tier string")
    merge_by_key(spark, more, schema, "f", ["k"], delete_missing=False)
    assert rows() == sorted([*expected, ("k4", 4, "x")], key=str)
    merge_by_key(spark, more, schema, "f", ["k"])
    assert rows() == [("k4", 4, "x")]


def test_a_merge_rewrites_only_partitions_of_changed_keys(spark):
    schema = f"t{uuid.uuid4().hex[:6]}"
    facts = spark.createDataFrame([(f"k{n}", n) for n in range(300)], "k string, v int")
    store_by_key(spark, facts, schema, "f", ["k"], parts=8)
    files = lambda: {r[0]: r[1] for r in spark.table(P.quote(schema, "f")).select("key_part", F.input_file_name()).distinct().collect()}
    before = files()
    changed = facts.withColumn("v", F.when(F.col("k") == "k7", 70).otherwise(F.col("v")))
    touched = merge_by_key(spark, changed, schema, "f", ["k"])
    after = files()
    assert len(touched) == 1 and {part for part in after if after[part] != before[part]} == set(touched)
    assert sorted(map(tuple, read_by_key(spark, schema, "f").collect())) == sorted(map(tuple, changed.collect()))
    # A small update of one key leaves the others of its partition as they are.
    assert merge_by_key(spark, changed.where("k = 'k7'").withColumn("v", F.lit(7)), schema, "f", ["k"], delete_missing=False) == touched
    assert sorted(map(tuple, read_by_key(spark, schema, "f").collect())) == sorted(map(tuple, facts.collect()))


def test_full_refresh_drift_and_cursor(spark):
    schema = f"t{uuid.uuid4().hex[:6]}"
    first = spark.createDataFrame([("a", 1), ("a", 1)], "k string, v int")
    landing.full_refresh(spark, first, schema, "land")
    second = spark.createDataFrame([("b", 2, "x")], "k string, v int, extra string")
    drift = landing.full_refresh(spark, second, schema, "land")
    assert drift.added == ("extra",) and spark.table(P.quote(schema, "land")).columns == ["k", "v"]
    landing.full_refresh(spark, second, schema, "land", propagate_drift=True)
    assert [tuple(r) for r in spark.table(P.quote(schema, "land")).collect()] == [("b", 2, "x")]

    t0 = dt.datetime(2024, 7, 1)
    src = spark.createDataFrame([("a", t0), ("b", t0 + dt.timedelta(hours=6)), ("c", t0 + dt.timedelta(days=1))],
                                "k string, _synced_at timestamp")
    rows, cursor = landing.incremental_append(spark, src, schema, "inc", "_synced_at", t0)
    assert sorted(r["k"] for r in rows.collect()) == ["b", "c"] and cursor == t0 + dt.timedelta(days=1)
    rows, again = landing.incremental_append(spark, src, schema, "inc", "_synced_at", t0)
    assert rows.count() == 0 and again == cursor
    assert spark.table(P.quote(schema, "inc")).count() == 2


def test_pipeline_from_raw_files(spark, scratch):
    env = f"t{uuid.uuid4().hex[:6]}"
    from tidymart.jobs import publishing
    extracts = f"{scratch}/extracts"
    _write(extracts, "e1.csv", [HEADER, _line(GOOD[0]), _line(GOOD[1]), _line(GOOD[0])])
    dim_columns = [f.name for f in S.DIM_PROJECT_SCHEMA.fields]
    # A made-up project row for the test, matching the first extract row's project.
    project = {c: "" for c in dim_columns}
    project.update({"id": "d" * 32, "project_id": "a" * 32, "customer_id": "42", "product_id": "1",
                    "project_service_id": "2", "team_id": "e" * 32, "cpm_id": "f" * 32, "dim_cpm_id": "f" * 32,
                    "rate": "1.5", "is_critical_delivery": "true", "date_project_created": "2024-01-01 00:00:00"})
    for c in dim_columns:
        if project[c] == "" and S.DIM_PROJECT_SCHEMA[c].dataType != T.StringType():
            project[c] = None
    _write(scratch, "dim.csv", [",".join(dim_columns), _line([project[c] for c in dim_columns])])
    report = publishing.engagement_pipeline_from_files(spark, extracts, f"{scratch}/dim.csv", env)
    rows = {(r["model"], r["check_name"]): (r["failures"], r["status"]) for r in report.collect()}
    assert len(rows) == 32
    assert rows[("staged", "unique_key")] == (0, "pass")
    assert rows[("mart", "not_null:project_id")] == (0, "pass")
    mart = spark.table(P.quote(f"{env}_marts", "project_engagement")).collect()
    assert len(mart) == 1 and mart[0]["dim_project_id"] == "dddddddd-dddd-dddd-dddd-dddddddddddd"


def test_pipeline_stops_after_a_staged_error(spark):
    env = f"t{uuid.uuid4().hex[:6]}"
    rows = [dict(zip(S.SOURCE_COLUMNS, GOOD[0])), {**dict(zip(S.SOURCE_COLUMNS, GOOD[0])), "project_id": None}]
    landing_df = spark.createDataFrame([tuple(r[c] for c in S.SOURCE_COLUMNS) for r in rows], S.SOURCE_SCHEMA)
    projects = spark.createDataFrame([], S.DIM_PROJECT_SCHEMA)
    report = {(r["model"], r["check_name"]): (r["failures"], r["status"]) for r in
              pipeline.run_pipeline(spark, P.publish_table(spark, landing_df, "feed", "landing", env), projects, env).collect()}
    assert report[("staged", "not_null:project_id")] == (1, "error")
    assert {v for k, v in report.items() if k[0] != "staged"} == {(None, "skipped")}
    assert not P.table_exists(spark, f"{env}_marts", pipeline.FACT_TABLE)
    assert [t.name for t in spark.catalog.listTables(f"{env}_marts") if not t.isTemporary] == []


def test_sql_view_shows_the_table_after_a_swap(spark):
    env = f"t{uuid.uuid4().hex[:6]}"
    table = P.publish_table(spark, spark.createDataFrame([(1,), (2,)], "v int"), "numbers", "marts", env)
    view = P.publish_sql_view(spark, f"SELECT v * 10 AS v FROM {table}", "tens", "marts", env)
    assert sorted(r["v"] for r in spark.table(view).collect()) == [10, 20]
    P.publish_table(spark, spark.createDataFrame([(3,)], "v int"), "numbers", "marts", env)
    assert [r["v"] for r in spark.table(view).collect()] == [30]


def test_read_csv_fails_fast_and_keeps_empty_text(spark, scratch):
    from tidymart.sources.csv_files import read_csv
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])
    _write(scratch, "ok.csv", ["a,b,c", '1,"x, y",3', ',"",z'])
    assert [tuple(r) for r in read_csv(spark, f"{scratch}/ok.csv", schema).collect()] == \
        [("1", "x, y", "3"), (None, "", "z")]
    _write(scratch, "bad.csv", ["a,b,c", "1,2"])
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/bad.csv", schema).collect()
    assert [tuple(r) for r in read_csv(spark, f"{scratch}/bad.csv", schema, strict=False).collect()] == [("1", "2", None)]


def test_schema_drift_reports_dropped_columns(spark):
    schema = f"t{uuid.uuid4().hex[:6]}"
    landing.full_refresh(spark, spark.createDataFrame([("a", 1, "x")], "k string, v int, old string"), schema, "land")
    drift = landing.full_refresh(spark, spark.createDataFrame([("b", 2)], "k string, v int"), schema, "land",
                                 propagate_drift=True)
    assert drift.dropped == ("old",) and drift.added == ()
    assert spark.table(P.quote(schema, "land")).columns == ["k", "v"]


def test_cursor_sync_repeats_a_stopped_run_without_doubling_rows(spark, monkeypatch):
    schema, t0 = f"t{uuid.uuid4().hex[:6]}", dt.datetime(2024, 7, 1)
    rows = [(str(n), t0 + dt.timedelta(hours=n)) for n in range(1, 5)]
    source = lambda n: spark.createDataFrame(rows[:n], "k string, _synced_at timestamp")
    landing.incremental_append(spark, source(2), schema, "inc", "_synced_at", t0)
    with monkeypatch.context() as stopped:  # ends after the rows are written, before the cursor is
        stopped.setattr(landing.P, "swap_in", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            landing.incremental_append(spark, source(3), schema, "inc", "_synced_at", t0)
    landing.incremental_append(spark, source(4), schema, "inc", "_synced_at", t0)
    assert sorted(r["k"] for r in spark.table(P.quote(schema, "inc")).collect()) == ["1", "2", "3", "4"]
    assert landing.stored_cursor(spark, schema, "inc") == rows[3][1]


def test_a_swap_that_stopped_between_its_renames_is_recovered(spark):
    schema = f"t{uuid.uuid4().hex[:6]}"
    P.swap_in(spark, P.write_side_table(spark, spark.createDataFrame([(1,)], "v int"), schema, "kept"))
    spark.sql(f"ALTER TABLE {P.quote(schema, 'kept')} RENAME TO {P.quote(schema, 'kept__old_abc')}")
    side = P.write_side_table(spark, spark.createDataFrame([(2, "x")], "v int, w string"), schema, "kept")
    assert [r["v"] for r in spark.table(P.quote(schema, "kept")).collect()] == [1]
    P.swap_in(spark, side)
    assert [tuple(r) for r in spark.table(P.quote(schema, "kept")).collect()] == [(2, "x")]
    assert [t.name for t in spark.catalog.listTables(schema) if not t.isTemporary] == ["kept"]


def test_pipeline_reports_a_staged_error_beside_a_value_that_cannot_be_cast(spark):
    good = dict(zip(S.SOURCE_COLUMNS, GOOD[0]))
    rows = [good, {**good, "project_id": None, "customer_id": "N/A"}]
    feed = spark.createDataFrame([tuple(r[c] for c in S.SOURCE_COLUMNS) for r in rows], S.SOURCE_SCHEMA)
    env = f"t{uuid.uuid4().hex[:6]}"
    landed = P.publish_table(spark, feed, "feed", "landing", env)
    report = pipeline.run_pipeline(spark, landed, spark.createDataFrame([], S.DIM_PROJECT_SCHEMA), env).collect()
    assert len(report) == 32 and sum(r["status"] == "skipped" for r in report) == 27
    assert {r["check_name"] for r in report if r["status"] == "error"} == {"not_null:project_id"}


def test_cursor_decides_what_is_new_not_the_target(spark, monkeypatch):
    schema, t0 = f"t{uuid.uuid4().hex[:6]}", dt.datetime(2024, 7, 1)
    stamped = lambda hours: spark.createDataFrame([(f"r{h}", t0 + dt.timedelta(hours=h)) for h in hours], "k string, _synced_at timestamp")
    P.publish_table(spark, stamped([9]), "inc", None, schema)  # from elsewhere, later than the rows to come
    held = lambda: sorted(r["k"] for r in spark.table(P.quote(schema, "inc")).collect())
    sync = lambda hours: landing.incremental_append(spark, stamped(hours), schema, "inc", "_synced_at", t0)
    rows, cursor = sync([0, 1, 2])
    assert held() == ["r1", "r2", "r9"] and rows.count() == 2 and cursor == t0 + dt.timedelta(hours=2)
    swap = P.swap_in
    for stop_at, hours, later in ((1, [2, 3, 10], 20), (2, [2, 3, 10, 20, 30], 40)):  # stopped before and after its rows are copied
        saves = []

        def save(*args):
            saves.append(args)
            if len(saves) == 2:
                raise RuntimeError("stopped")
            return swap(*args)

        def copy(*args, **options):
            raise RuntimeError("stopped")

        with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
            if stop_at == 1:
                stopped.setattr(DataFrameWriter, "insertInto", copy)
            else:
                stopped.setattr(P, "swap_in", save)
            sync(hours)
        sync([*hours, later])
        assert held() == sorted(["r1", "r9", *[f"r{h}" for h in [*hours, later]]])


def test_only_partitions_that_differ_are_copied(spark):
    schema = f"t{uuid.uuid4().hex[:6]}"
    rows = [(f"k{n % 90}", n // 3 if n % 4 else None) for n in range(200)] + [(None, 1), (None, 1)]
    changes = [rows, rows, rows[::-1], [*rows, rows[5]], [r for r in rows if r[0] != "k7"], [(k, 5 if k == "k8" else v) for k, v in rows], rows[:1], []]
    copied = []
    for some in changes:
        source = spark.createDataFrame(some, "k string, v int")
        copied.append(len(copy_differences(spark, source, schema, "land", ["k"])))
        assert sorted(map(tuple, read_by_key(spark, schema, "land").collect()), key=str) == sorted(some, key=str)
    assert copied[1:3] == [0, 0] and copied[3:5] == [1, 2] and copied[5] <= 2
    copy_differences(spark, spark.createDataFrame([("a", 1, "x")], "k string, v int, more string"), schema, "land", ["k"])
    assert read_by_key(spark, schema, "land").columns == ["k", "v", "more"]


def test_rows_change_place_in_one_shuffle(spark):
    held = spark.range(60).selectExpr("cast(id % 3 AS int) AS key_part", "id", "'old' AS value")
    new = spark.createDataFrame([(0, 3, "new"), (1, 100, "new"), (1, None, "new")], "key_part int, id long, value string")
    gone = spark.createDataFrame([(2, 5)], "key_part int, id long")
    merged = merge._in_place_of(new, held, ["id"], [0, 1, 2], gone)
    expected = [(n, "new" if n == 3 else "old") for n in range(60) if n != 5] + [(100, "new"), (None, "new")]
    assert sorted(map(str, ((r.id, r.value) for r in merged.collect()))) == sorted(map(str, expected))
    assert merged._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1


def test_stored_rows_are_not_shuffled_when_others_change(spark, scratch):
    spark.range(60).selectExpr("cast(id % 3 AS int) AS key_part", "id", "'old' AS value").write.parquet(f"{scratch}/held")
    new = spark.createDataFrame([(0, 3, "new")], "key_part int, id long, value string")
    merged = merge._in_place_of(new, spark.read.parquet(f"{scratch}/held"), ["id"], [0, 1, 2], new.select("key_part", "id"))
    assert merged.where("value = 'new'").count() == 1 and merged.count() == 60
    assert "hashpartitioning" not in merged._jdf.queryExecution().executedPlan().toString()


def test_new_keys_are_added_beside_the_stored_files(spark):
    schema = f"t{uuid.uuid4().hex[:6]}"
    rows = lambda *numbers: spark.createDataFrame([(f"k{n}", n) for n in numbers], "k string, v int")
    store_by_key(spark, rows(*range(40)), schema, "f", ["k"], parts=2)
    files = lambda: {r[0] for r in spark.table(P.quote(schema, "f")).select(F.input_file_name()).distinct().collect()}
    before = files()
    assert merge_by_key(spark, rows(5, *range(40, 60)), schema, "f", ["k"], delete_missing=False) == [0, 1]
    assert before < files() and sorted(r["v"] for r in read_by_key(spark, schema, "f").collect()) == list(range(60))


@pytest.mark.parametrize("text, breaks", [("plain", False), ('a "" b', False), ("two\nlines", True)])
def test_seed_files_are_split_unless_a_field_holds_a_line_break(spark, scratch, text, breaks):
    with open(f"{scratch}/seed.csv", "w") as f:
        f.write(f'id,name\n1,"{text}"\n2,x\n')
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("id", T.IntegerType())])
    assert seed.holds_line_breaks(spark, f"{scratch}/seed.csv") == breaks
    assert {tuple(r) for r in seed.read_seed(spark, f"{scratch}/seed.csv", schema).collect()} == {(text.replace('""', '"'), 1), ("x", 2)}


# Fields made up for the test: line breaks, quotes and empty values in every place.
@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("slice_lines", [1, 3, 1000])
def test_records_with_line_breaks_are_put_together_by_many_tasks(spark, scratch, monkeypatch, end, slice_lines):
    from tidymart.sources import csv_files
    monkeypatch.setattr(csv_files, "SLICE", slice_lines)
    texts = ['"two\nlines"', '"a ""quoted"" word"', '', '""', '"\n"', '"""\n\n"""', 'plain', '"x,\ny"', '"kept\r\nbreak"', ' spaced ']
    rows = [f"{n},{one},{other}" for n, (one, other) in enumerate((a, b) for a in texts for b in texts)]
    path = f"{scratch}/seed.csv"
    with open(path, "w", newline="") as f:
        f.write(end.join(["id,one,other", *rows[:50], "", *rows[50:]]) + end)
    names = ["id", "one", "other"]
    whole = csv_files.read_csv(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in names]), multi_line=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        split = csv_files.read_csv_text(spark, path, names, multi_line=True)
        assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str) and split.count() == 100
        assert csv_files.read_records(spark, path).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("row", ['1,12" pipe', '1,"never closed'])
def test_records_with_stray_quotes_are_left_to_the_reader(spark, scratch, row):
    from tidymart.sources import csv_files
    _write(scratch, "stray.csv", ["id,name", row])
    assert csv_files.read_records(spark, f"{scratch}/stray.csv") is None
    assert csv_files.read_csv_text(spark, f"{scratch}/stray.csv", ["id", "name"], multi_line=True).count() == 1


def test_the_project_seed_is_read_by_many_tasks_despite_line_breaks(spark, scratch):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("id", T.IntegerType())])
    _write(scratch, "seed.csv", ["id,name", *[f'{n},"two\nlines"' if n % 5 == 0 else f"{n},one line" for n in range(200)]])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        read = seed.read_seed(spark, f"{scratch}/seed.csv", schema)
        assert read.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, read.collect()), key=lambda r: r[1]) == [("one line" if n % 5 else "two\nlines", n) for n in range(200)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
