"""Facts, mart and customers from every source, and the revenue bridge, against plain-Python versions."""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tidymart import schemas as S
from tidymart.jobs import all_sources, reports
from tidymart.plans import engagement as E
from tidymart.sources import publish as P
from tidymart.sources import tables


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, tables_root):
    return f"{tables_root}/{request.param}"


def _key(row):
    return row["project_id"], row["engagement_id"]


def test_customers_of_all_sources(spark, small_dir):
    env = f"c{uuid.uuid4().hex[:6]}"
    got = {r.customer_id: r for r in all_sources.customer_dimension(spark, small_dir, env).collect()}
    facts = [r for r in spark.table(P.quote(f"{env}_marts", "fct_engagement_metrics")).collect() if r.customer_id is not None]
    projects = tables.projects(spark, small_dir).collect()
    assert set(got) == {r.customer_id for r in [*facts, *projects]} - {None}
    top = lambda values: min(Counter(values).items(), key=lambda v: (-v[1], v[0].encode()), default=(None,))[0]
    for customer, row in got.items():
        own = [r for r in facts if r.customer_id == customer]
        names = [r.customer_name for r in own if r.customer_name is not None]
        tiers = [r.contract_tier.strip(" ").capitalize() for r in own if r.source == "landing" and r.contract_tier is not None]
        dates = [r.engagement_date for r in own if r.engagement_date is not None]
        assert tuple(row) == (customer, top(names), top(tiers), len(set(names)), len(own), min(dates, default=None), max(dates, default=None),
                              len({p.project_id for p in projects if p.customer_id == customer} - {None}))


def test_revenue_bridge_explains_every_amount(spark, data_dir):
    old, new = ({_key(r): ((r.service, r.engagement_date and r.engagement_date.replace(day=1)), r.revenue or Decimal(0))
                 for r in E.latest_facts(tables.landing(spark, data_dir, t)).collect()} for t in ("engagement_metrics", "engagement_metrics_resync"))
    expected = defaultdict(lambda: [Decimal(0)] * 7)

    def add(group, place, amount):
        expected[group][place] += amount

    for key, (group, revenue) in old.items():
        add(group, 0, revenue)
        if key not in new:
            add(group, 1, revenue)
        elif new[key][0] != group:
            add(group, 2, revenue)
    for key, (group, revenue) in new.items():
        add(group, 6, revenue)
        if key not in old:
            add(group, 5, revenue)
            continue
        add(group, 4, revenue - old[key][1])
        if old[key][0] != group:
            add(group, 3, old[key][1])
    got = {(r.service, r.month): list(r)[2:] for r in reports.resync_revenue_bridge(spark, data_dir).collect()}
    assert got == dict(expected)
    assert all(r[0] - r[1] - r[2] + r[3] + r[4] + r[5] == r[6] for r in got.values())
