"""Plan shape of the models, and the streaming jobs with restarts on hand-made inputs."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import uuid

import pytest

from tidymart import schemas as S
from tidymart.jobs import models
from tidymart.plans import engagement as E
from tidymart.sources import tables
from tidymart.streaming import extracts as XS
from tidymart.streaming import landing as LS


@pytest.fixture()
def schema() -> str:
    return f"s{uuid.uuid4().hex[:8]}"


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_one_shuffle_and_no_python(spark, small_dir):
    plan = _physical(models.cleaned_engagements(spark, small_dir))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_staging_reads_only_the_columns_it_needs(spark, small_dir):
    plan = _physical(models.staged_engagements(spark, small_dir))
    scanned = re.search(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan).group(1)
    assert "project_id" in scanned and "_synced_at" not in scanned


def test_mart_keeps_fact_rows_when_dimension_key_is_unique(spark, small_dir):
    facts = models.cleaned_engagements(spark, small_dir)
    dim = tables.projects(spark, small_dir).dropDuplicates(["project_id"])
    assert E.project_mart(facts, dim).count() == facts.count()


def _landing_rows():
    # Made-up engagement rows for the stream tests: one key with three copies over three syncs,
    # a copy arriving late with an older stamp, and a key whose UUIDs differ only in spelling.
    t = dt.datetime(2024, 1, 1)
    p, e = "a" * 32, "b" * 32
    base = dict(zip(S.SOURCE_COLUMNS, [p, e, "7", "Customer_7", "2024-01-01", "$10", "10", "design", "UX/UI",
                                       "New", "3", None, "c" * 32, "ENG-1", "5", "Design", "Backend"]))
    rows = [
        [{**base, "revenue": "$10"}, t],
        [{**base, "revenue": "$30", "project_id": p.upper()}, t + dt.timedelta(days=2)],
        [{**base, "engagement_id": "d" * 32, "revenue": "1k"}, t + dt.timedelta(days=1)],
    ]
    late = [[{**base, "revenue": "$20"}, t + dt.timedelta(days=1)],
            [{**base, "engagement_id": "d" * 32, "revenue": "2k"}, t]]
    to_tuple = (lambda r: tuple(r[0][c] for c in S.SOURCE_COLUMNS) + (r[1],))
    return [to_tuple(r) for r in rows], [to_tuple(r) for r in late]


def _run_twice(spark, scratch, start, output=None):
    first, late = _landing_rows()
    folder = f"{scratch}/watched"
    spark.createDataFrame(first, S.LANDING_SCHEMA).write.parquet(f"{folder}/part=1")
    start(LS.landing_stream(spark, folder), output or f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    spark.createDataFrame(late, S.LANDING_SCHEMA).write.parquet(f"{folder}/part=2")
    start(LS.landing_stream(spark, folder), output or f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    return spark.createDataFrame(first + late, S.LANDING_SCHEMA)


def test_stream_dedupe_keeps_first_arrival_across_restarts(spark, scratch):
    everything = _run_twice(spark, scratch, LS.start_staged_dedupe)
    got = sorted(tuple(r) for r in LS.read_staged(spark, f"{scratch}/out").collect())
    expected = sorted(tuple(r) for r in E.first_arrivals(everything).collect())
    assert got == expected and len(got) == 2


def test_copies_that_change_nothing_are_not_written_again(spark, scratch):
    first, _ = _landing_rows()
    for part in (1, 2, 3):  # the same rows delivered three times
        spark.createDataFrame(first, S.LANDING_SCHEMA).write.parquet(f"{scratch}/watched/part={part}")
        LS.start_staged_dedupe(LS.landing_stream(spark, f"{scratch}/watched"), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def test_stream_upsert_equals_batch_latest(spark, scratch, schema):
    everything = _run_twice(spark, scratch, LS.start_fact_upsert, schema)
    got = sorted(tuple(r) for r in LS.read_facts(spark, schema).collect())
    expected = sorted(tuple(r) for r in E.latest_facts(everything).collect())
    assert got == expected
    assert {r[S.CLEANED_COLUMNS.index("revenue")] for r in got} == {30, 1000}


def _days(spark, schema):
    return {r["engagement_date"]: (r["n_engagements"], r["revenue_sum"]) for r in LS.read_daily_revenue(spark, schema).collect()}


def test_stream_daily_revenue_updates_old_days(spark, scratch, schema):
    _run_twice(spark, scratch, LS.start_daily_revenue, schema)
    assert _days(spark, schema) == {dt.date(2024, 1, 1): (2, 2010)}


def test_daily_revenue_is_right_after_every_batch_and_repeat(spark, scratch, schema, monkeypatch):
    # Made-up engagements: later batches take over keys with older rows, move days and bring rows without revenue.
    rng, t = random.Random(3), dt.datetime(2024, 1, 1)
    first = dict(zip([*S.SOURCE_COLUMNS, S.SYNC_STAMP], _landing_rows()[0][0]))
    seen, merge = [], LS.merge_by_key
    for batch in range(4):
        rows = [{**first, "engagement_id": f"{rng.randrange(6):032x}", "engagement_date": f"2024-01-0{rng.randrange(1, 4)}",
                 "revenue": rng.choice([None, "$5", "1k"]), S.SYNC_STAMP: t + dt.timedelta(hours=rng.randrange(99))} for _ in range(4)]
        seen += rows
        frame = spark.createDataFrame([tuple(r[c] for c in [*S.SOURCE_COLUMNS, S.SYNC_STAMP]) for r in rows], S.LANDING_SCHEMA)
        frame.coalesce(1).write.parquet(f"{scratch}/watched/part={batch}")
        run = lambda: LS.start_daily_revenue(LS.landing_stream(spark, f"{scratch}/watched"), schema, f"{scratch}/ck").awaitTermination()
        if batch:  # stop after a different one of the batch's two merges each time
            calls = []

            def stop(*args, **options):
                merge(*args, **options)
                calls.append(args)
                if len(calls) == 1 + batch % 2:
                    raise RuntimeError("stopped")

            monkeypatch.setattr(LS, "merge_by_key", stop)
            with pytest.raises(Exception, match="stopped"):
                run()
            monkeypatch.setattr(LS, "merge_by_key", merge)
        run()
        everything = spark.createDataFrame([tuple(r[c] for c in [*S.SOURCE_COLUMNS, S.SYNC_STAMP]) for r in seen], S.LANDING_SCHEMA)
        expected = {}
        for row in E.clean(E.first_arrivals(everything).drop(S.SYNC_STAMP)).collect():
            n, total = expected.get(row["engagement_date"], (0, None))
            expected[row["engagement_date"]] = (n + 1, total if row["revenue"] is None else (total or 0) + row["revenue"])
        assert _days(spark, schema) == expected


def test_stream_csv_ingest_reads_each_file_once(spark, scratch):
    header = ",".join(S.SOURCE_COLUMNS)
    good = ",".join(["a" * 32] * 2 + ["1"] * 15)
    watched = f"{scratch}/watched"
    os.makedirs(watched)

    def deliver(name, lines):
        with open(f"{watched}/{name}", "w") as fh:
            fh.write("\n".join(lines) + "\n")

    def run():
        XS.start_csv_ingest(spark, watched, f"{scratch}/landing", f"{scratch}/quarantine", f"{scratch}/ck").awaitTermination()

    deliver("e1.csv", [header, good, "x,y"])
    run()
    deliver("e2.csv", [header, good, good])
    run()
    deliver("e1.csv", [header, good, good, good])
    run()
    out = sorted((r["file_name"], r["line_number"], r["status"], r["reason"]) for r in
                 XS.read_ingested(spark, f"{scratch}/landing", f"{scratch}/quarantine").collect())
    assert out == [("e1.csv", 2, "ok", None), ("e1.csv", 3, "quarantined", "too_few_fields"),
                   ("e2.csv", 2, "ok", None), ("e2.csv", 3, "ok", None)]


def _age(folder, days):
    """Date every file in ``folder`` so many days back."""
    import pathlib
    import time
    for path in pathlib.Path(folder).rglob("*"):
        if path.is_file():
            os.utime(path, (time.time() - days * 86400,) * 2)


def test_streams_read_files_that_are_older_than_those_before(spark, scratch, schema):
    first, late = _landing_rows()
    spark.createDataFrame(first, S.LANDING_SCHEMA).write.parquet(f"{scratch}/rows/part=1")
    LS.start_fact_upsert(LS.landing_stream(spark, f"{scratch}/rows"), schema, f"{scratch}/ck").awaitTermination()
    spark.createDataFrame(late, S.LANDING_SCHEMA).write.parquet(f"{scratch}/rows/part=2")
    _age(f"{scratch}/rows/part=2", 30)
    LS.start_fact_upsert(LS.landing_stream(spark, f"{scratch}/rows"), schema, f"{scratch}/ck").awaitTermination()
    everything = spark.createDataFrame(first + late, S.LANDING_SCHEMA)
    assert sorted(map(tuple, LS.read_facts(spark, schema).collect())) == sorted(map(tuple, E.latest_facts(everything).collect()))

    lines = [",".join(S.SOURCE_COLUMNS), ",".join(["a" * 32] * 2 + ["1"] * 15)]
    for name, days in (("new", 0), ("old", 30)):
        os.makedirs(f"{scratch}/files", exist_ok=True)
        with open(f"{scratch}/files/{name}.csv", "w") as file:
            file.write("\n".join(lines) + "\n")
        if days:
            import time
            os.utime(f"{scratch}/files/{name}.csv", (time.time() - days * 86400,) * 2)
        XS.start_csv_ingest(spark, f"{scratch}/files", f"{scratch}/l", f"{scratch}/q", f"{scratch}/ck2").awaitTermination()
    assert sorted(r["file_name"] for r in spark.read.parquet(f"{scratch}/l").collect()) == ["new.csv", "old.csv"]
