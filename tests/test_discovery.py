"""Found keys, join columns, formats and categories against plain-Python versions of their rules."""

from __future__ import annotations

import random
import re

import pytest

from tidymart import schemas as S
from tidymart.operators.nearby import nearby, nearest_entry


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, tables_root):
    return f"{tables_root}/{request.param}"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_nearby_entries_are_all_found(spark):
    rng = random.Random(1)
    texts = {"".join(rng.choice("abé𝒳") for _ in range(rng.randrange(7))) for _ in range(150)}
    frame = lambda name: spark.createDataFrame([(t,) for t in [*sorted(texts), None]], f"{name} string")
    for distance in (0, 1, 2):
        expected = sorted(((a, b, edits(a, b)) for a in texts for b in texts if edits(a, b) <= distance), key=str)
        assert rows(nearby(frame("value"), frame("entry"), distance)) == expected


def test_large_vocabularies_repair_by_list_order(spark):
    # Made-up entries, a hundred thousand of them.
    entries = spark.range(100_000).selectExpr("concat('part-', lpad(id, 6, '0')) AS entry", "cast(id AS int) AS position")
    values = spark.createDataFrame([("part-00123",), ("part-001234",), ("prt-099999",), ("bolt",), (None,)], "value string")
    got = {r.value: r.entry for r in nearest_entry(values, entries, 1).collect()}
    exact = lambda value: min((f"part-{n:06d}" for n in range(100_000) if value in {f"part-{n:06d}"[:k] + f"part-{n:06d}"[k + 1:] for k in range(11)}), default=None)
    # The first entry in the list within one edit wins, also over an equal one.
    assert got == {"part-00123": exact("part-00123"), "part-001234": "part-000234", "prt-099999": "part-099999"}
