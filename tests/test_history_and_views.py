"""Engagement history against a plain retelling, catalog views, and the run from raw files."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
import uuid

import pytest

from tidymart import schemas as S
from tidymart.jobs import history, publishing
from tidymart.operators.materialize import materialize
from tidymart.plans import engagement as E
from tidymart.plans import model_sql, pipeline
from tidymart.sources import tables
from tidymart.sources import publish as P

DAY = dt.datetime(2024, 1, 1)
# Made-up engagement for the tests.
BASE = dict(zip(S.SOURCE_COLUMNS, ["a" * 32, "b" * 32, "7", "Customer_7", "2024-01-01", "$10", "10", "design", "UX/UI",
                                   "New", "3", None, "c" * 32, "ENG-1", "5", "Design", "Backend"]))


def _told(landing: list[tuple], resync: list[tuple]) -> list[tuple]:
    """Versions of (key, value, day) rows, walking through each key's syncs in turn."""
    last = lambda v: (v is None, v or "")
    end = max((day for _, _, day in resync), default=None)
    out = []
    for key in {row[0] for row in landing + resync}:
        seen = sorted({(day, last(value), value) for k, value, day in landing if k == key and day is not None and (end is None or day < end)},
                      key=lambda x: x[:2])
        states = [(day, next(group)[2]) for day, group in itertools.groupby(seen, key=lambda x: x[0])]
        new = [value for k, value, _ in resync if k == key]
        if new:
            states.append((end, states[-1][1] if states and states[-1][1] in new else min(new, key=last)))
        runs = [next(group) for _, group in itertools.groupby(states, key=lambda x: x[1])]
        for n, (day, value) in enumerate(runs):
            until = runs[n + 1][0] if n + 1 < len(runs) else None if new else end
            out.append((key, value, day, until))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", range(4))
def test_history_equals_a_walk_through_the_syncs(spark, seed):
    pick = random.Random(seed)
    row = lambda last_day: (pick.choice(["k1", "k2", "k3", None]), pick.choice(["x", "y", None]), last_day)
    landing = [row(pick.choice([None, *(DAY + dt.timedelta(days=n) for n in range(8))])) for _ in range(40)]
    resync = [row(DAY + dt.timedelta(days=pick.choice([5, 6]))) for _ in range(4 * seed)]
    wide = lambda rows: spark.createDataFrame(
        [tuple({**BASE, "engagement_id": key, "comments": value}[c] for c in S.SOURCE_COLUMNS) + (day,) for key, value, day in rows], S.LANDING_SCHEMA)
    found = history.version_history(wide(landing), wide(resync)).collect()
    assert sorted(((r["engagement_id"], r["comments"], r["valid_from"], r["valid_to"]) for r in found), key=repr) == _told(landing, resync)
    assert all(r["is_current"] == (r["valid_to"] is None) for r in found)


def test_view_text_gives_the_rows_of_the_models(spark, medium_dir):
    staged = spark.sql(model_sql.staged(tables.relation(medium_dir, "engagement_metrics")))
    expected = E.stage(tables.landing(spark, medium_dir))
    assert staged.schema == expected.schema and staged.exceptAll(expected).isEmpty() and expected.exceptAll(staged).isEmpty()
    staged = materialize(staged, "staged")
    staged.createOrReplaceTempView("staged_rows_of_test")
    cleaned, expected = spark.sql(model_sql.cleaned("staged_rows_of_test")), E.clean(staged)
    assert cleaned.schema == expected.schema and cleaned.exceptAll(expected).isEmpty() and expected.exceptAll(cleaned).isEmpty()


@pytest.mark.parametrize("column, value", [("customer_id", "N/A"), ("engagement_date", "02/30/2024"), ("revenue", "1,234"),
                                           ("employee_count", "99999999999"), ("project_ref", "TBD")])
def test_view_text_fails_on_values_that_cannot_be_read(spark, column, value):
    spark.createDataFrame([tuple({**BASE, column: value}[c] for c in S.SOURCE_COLUMNS)], S.SOURCE_SCHEMA).createOrReplaceTempView("bad_row_of_test")
    with pytest.raises(Exception, match="invalid UUID|not a|impossible date|out of int range"):
        spark.sql(model_sql.cleaned(f"({model_sql.staged('bad_row_of_test')})")).collect()


def test_layer_views_stand_in_their_schemas_and_follow_the_landing_table(spark):
    env = f"t{uuid.uuid4().hex[:6]}"
    rows = lambda *ids: spark.createDataFrame([tuple({**BASE, "engagement_id": i * 32}[c] for c in S.SOURCE_COLUMNS) for i in ids], S.SOURCE_SCHEMA)
    landed = P.publish_table(spark, rows("b"), "feed", "landing", env)
    pipeline.publish_layers(spark, landed, spark.createDataFrame([], S.DIM_PROJECT_SCHEMA), env).collect()
    for schema, view in ((f"{env}_staging", pipeline.STAGED_VIEW), (f"{env}_intermediate", pipeline.CLEANED_VIEW)):
        assert [t.name for t in spark.catalog.listTables(schema) if not t.isTemporary and t.tableType == "VIEW"] == [view]
    P.publish_table(spark, rows("b", "d"), "feed", "landing", env)
    assert spark.table(P.quote(f"{env}_intermediate", pipeline.CLEANED_VIEW)).count() == 2
    assert spark.table(P.quote(f"{env}_marts", pipeline.FACT_TABLE)).count() == 1


def _csv(values: dict) -> str:
    return ",".join("" if values[c] is None else f'"{values[c]}"' for c in S.SOURCE_COLUMNS)


def test_files_to_mart_lands_or_quarantines_every_line(spark, scratch):
    bad = {"customer_id": "N/A", "engagement_id": None, "project_ref": "TBD", "engagement_date": "02/30/2024", "revenue": "$5k",
           "employee_count": "99999999999", "service": "Catering"}
    lines = [_csv(BASE), _csv({**BASE, "comments": "newer"}), *[_csv({**BASE, c: value}) for c, value in bad.items()], "a,b"]
    with open(f"{scratch}/e1.csv", "w") as file:
        file.write("\n".join([",".join(S.SOURCE_COLUMNS), *lines]) + "\n")
    with open(f"{scratch}/projects", "w") as file:
        file.write(",".join(f.name for f in S.DIM_PROJECT_SCHEMA) + "\n")
    env = f"t{uuid.uuid4().hex[:6]}"
    for _ in range(2):
        mart = publishing.raw_files_to_mart(spark, scratch, f"{scratch}/projects", env).collect()
        assert [(r["engagement_id"].replace("-", ""), r["comments"]) for r in mart] == [("b" * 32, "newer")]
        held = spark.table(P.quote(f"{env}_landing", "engagement_extract_quarantine")).orderBy("line_number").collect()
        assert [r["line_number"] for r in held] == list(range(4, 12)) and all(r["reason"] for r in held)
