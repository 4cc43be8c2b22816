"""Round trips: clean values are made dirty in the ways the feed is dirty, cleaned again, and
must come back unchanged. Each property runs its generated cases in one Spark job."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidymart import functions as TF
from tidymart import schemas as S
from tidymart.sources import landing
from tidymart.sources import publish as P

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r["y"] for r in sorted(df.select("i", expr(F.col("x")).alias("y")).collect(), key=lambda r: r["i"])]


# Every date shape the parser knows, as a function of a date.
SHAPES = [
    lambda d: d.strftime("%m/%d/%Y"), lambda d: d.strftime("%Y/%m/%d"), lambda d: d.strftime("%Y-%m-%d"),
    lambda d: d.strftime("%d-%m-%Y"), lambda d: d.strftime("%d.%m.%Y"), lambda d: d.strftime("%Y.%m.%d"),
]
dates = st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31))


@SETTINGS
@given(st.lists(st.tuples(dates, st.integers(0, len(SHAPES) - 1)), min_size=50, max_size=200),
       st.lists(st.dates(min_value=dt.date(1970, 1, 1), max_value=dt.date(2069, 12, 31)), min_size=20, max_size=60))
def test_dates_round_trip(spark, cases, short_dates):
    texts = [SHAPES[k](d) for d, k in cases] + [d.strftime("%m/%d/%y") for d in short_dates]
    assert _run(spark, texts, TF.parse_mixed_date) == [d for d, _ in cases] + short_dates


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 99), st.integers(0, 3)), min_size=50, max_size=200))
def test_amounts_round_trip(spark, cases):
    texts, expected = [], []
    for whole, cents, form in cases:
        amount = Decimal(whole) + Decimal(cents) / 100
        if form == 0:
            texts.append(f"${amount}")
        elif form == 1:
            texts.append(f"{amount} USD")
        elif form == 2:
            texts.append(f"{amount}")
        else:
            amount = Decimal(whole // 1000 * 1000)
            texts.append(f"{whole // 1000}k")
        expected.append(amount.quantize(Decimal("0.01")))
    assert _run(spark, texts, TF.parse_amount) == expected


@SETTINGS
@given(st.lists(st.tuples(st.uuids(), st.integers(0, 3)), min_size=50, max_size=200))
def test_uuids_round_trip(spark, cases):
    def spell(u: uuid.UUID, form: int) -> str:
        return [str(u).upper(), u.hex, "{" + str(u) + "}", "{" + u.hex.upper() + "}"][form]
    texts = [spell(u, f) for u, f in cases]
    assert _run(spark, texts, TF.canonical_uuid) == [str(u) for u, _ in cases]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 4)), min_size=50, max_size=200))
def test_customer_names_round_trip(spark, cases):
    def dirty(n: int, form: int) -> str:
        return [f"Customer_{n}", f"CUSTOMER{n}", f"Custmer_{n}", f"customer_{n} (old)", f"Customer {n}"][form]
    texts = [dirty(n, f) for n, f in cases]
    assert _run(spark, texts, lambda c: TF.normalize_customer_name(TF.lower_text(c))) == \
        [f"customer_{n}" for n, _ in cases]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 30), st.sampled_from("abcdefghijklmnopqrstuvwxyz")),
                min_size=50, max_size=200))
def test_one_typo_is_repaired(spark, cases):
    words = S.SERVICE_CATEGORIES
    texts, expected = [], []
    for w, pos, letter in cases:
        word = words[w]
        p = pos % len(word)
        typo = [word[:p] + word[p + 1:], word[:p] + letter + word[p + 1:], word[:p] + letter + word[p:]][pos % 3]
        texts.append(typo)
        # The first category within one edit wins, which need not be the word the typo came from.
        close = [c for c in words if _distance(typo, c) < 2]
        expected.append(close[0] if close else typo)
    assert _run(spark, texts, lambda c: TF.repair_category(c, words)) == expected


def _distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_full_refresh_is_idempotent(spark):
    schema = f"t{uuid.uuid4().hex[:6]}"
    source = spark.createDataFrame([("a", 1), ("a", 1), ("b", None)], "k string, v int")
    landing.full_refresh(spark, source, schema, "land")
    first = sorted(map(tuple, spark.table(P.quote(schema, "land")).collect()), key=str)
    landing.full_refresh(spark, source, schema, "land")
    assert sorted(map(tuple, spark.table(P.quote(schema, "land")).collect()), key=str) == first == \
        sorted(map(tuple, source.collect()), key=str)
