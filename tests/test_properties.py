"""Compaction and upsert invariants on generated histories."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricetide.operators import history
from tests.conftest import prices_df, quotes_df

BASE = dt.datetime(2024, 1, 15, 9, 0)
price = st.one_of(st.none(), st.just(math.nan), st.integers(-3, 5).map(float))
row = st.tuples(st.integers(1, 2), st.integers(0, 2), st.integers(0, 20), price)


def _rows(draws):
    seen = {}
    for sec, day, minute, p in draws:
        seen[(sec, BASE + dt.timedelta(days=day, minutes=minute))] = p
    return [(s, t, p, "CHF", "x") for (s, t), p in seen.items()]


def _key(p):
    return (0, 0.0) if p is None else ((2, 0.0) if math.isnan(p) else (1, p))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=25))
def test_compaction_invariants(spark, draws):
    rows = _rows(draws)
    out = history.compact_prices(prices_df(spark, rows)).collect()
    again = history.compact_prices(prices_df(spark, [tuple(r) for r in out])).collect()
    def norm(rs):
        return sorted((r[0], r[1]) for r in rs)
    assert norm(out) == norm(again)
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1].date()), []).append(r)
    kept = {(r.security_id, r.value_ts) for r in out}
    assert kept <= {(r[0], r[1]) for r in rows}
    for g in groups.values():
        mine = [r for r in g if (r[0], r[1]) in kept]
        assert 1 <= len(mine) <= 3
        assert max(r[1] for r in g) in {r[1] for r in mine}
        top = max(g, key=lambda r: (_key(r[2]), r[1]))
        low = min(g, key=lambda r: (_key(r[2]), -r[1].timestamp()))
        assert (top[0], top[1]) in kept and (low[0], low[1]) in kept


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=15), st.lists(row, min_size=1, max_size=15))
def test_upsert_keys_unique_and_latest_unchanged_by_compaction(spark, a, b):
    prices = prices_df(spark, _rows(a))
    quotes = quotes_df(spark, [r + (i,) for i, r in enumerate(_rows(b))])
    up = history.upsert_prices(prices, quotes)
    keys = [(r.security_id, r.value_ts) for r in up.collect()]
    assert len(keys) == len(set(keys))
    before = sorted(map(tuple, history.latest_prices(up).collect()), key=repr)
    after = sorted(map(tuple, history.latest_prices(history.compact_prices(up)).collect()), key=repr)
    assert repr(before) == repr(after)
