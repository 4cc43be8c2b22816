"""Refreshing the stored mart from changes, against building it anew."""

from __future__ import annotations

import datetime as dt
import random
import uuid

from pyspark.sql import functions as F

from tidymart import schemas as S
from tidymart.plans import engagement as E
from tidymart.plans import refresh
from tidymart.sources import publish as P
from tidymart.sources.merge import read_by_key

T = dt.datetime(2024, 1, 1)


def _key(row):
    return row["project_id"], row["engagement_id"], row["dim_project_id"]


def test_a_refreshed_mart_equals_one_built_anew(spark):
    # Made-up engagements and projects, changed at random between the refreshes.
    rng, schema = random.Random(6), f"r{uuid.uuid4().hex[:8]}"
    uid = lambda n: str(uuid.UUID(int=n))
    base = dict(zip(S.SOURCE_COLUMNS, [uid(1), uid(2), "7", "Customer_7", "2024-01-01", "$10", "10", "design", "UX/UI", "New", "3", None,
                                       uid(3), "ENG-1", "5", "Design", "Backend"]))
    facts = {n: {**base, "engagement_id": uid(n), "project_id": uid(n % 5)} for n in range(12)}
    projects = {n: {"id": uid(100 + n), "project_id": uid(n % 4), "name": f"p{n}"} for n in range(6)}  # projects 0 and 1 have two rows
    before, gone = {}, set()
    for turn in range(4):
        if turn in (1, 2):
            facts.pop(rng.choice(list(facts)))
            facts[rng.choice(list(facts))]["revenue"] = f"${turn}00"
            facts[20 + turn] = {**base, "engagement_id": uid(20 + turn), "project_id": uid(turn)}
            projects[rng.choice([2, 3])]["name"] = f"renamed {turn}"
            projects.pop(turn - 1)
        rows = [tuple(f[c] for c in S.SOURCE_COLUMNS) + (T,) for f in facts.values()]
        landing = spark.createDataFrame(rows + rows[:2], S.LANDING_SCHEMA)
        dimension = spark.createDataFrame([tuple(p.get(c) for c in S.DIM_PROJECT_SCHEMA.fieldNames()) for p in projects.values()], S.DIM_PROJECT_SCHEMA)
        got = refresh.refresh_mart(spark, landing, dimension, schema).collect()
        built = {_key(r): tuple(r) for r in E.project_mart(E.latest_facts(landing).drop(S.SYNC_STAMP), dimension).collect()}
        expected = {k: (*row, "inserted" if k not in before else "unchanged" if before[k] == row else "updated") for k, row in built.items()}
        assert {_key(r): tuple(r) for r in got} == expected and len(got) == len(built)
        gone = (gone | set(before)) - set(built)
        assert {tuple(r) for r in read_by_key(spark, schema, refresh.DELETED).collect()} == gone
        before = built
    files = lambda: set(spark.table(P.quote(schema, refresh.MART_TABLE)).select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
    stored = files()
    refresh.refresh_mart(spark, landing, dimension, schema)
    assert files() == stored  # nothing changed, so nothing is written
