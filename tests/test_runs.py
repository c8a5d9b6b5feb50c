"""Run-by-run application against a brute-force replay."""

import datetime as dt
import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricetide.operators.runs import apply_runs
from tests.conftest import prices_df


def _top3(state):
    def key(p):
        if p is None:
            return (0, 0.0)
        if math.isnan(p):
            return (2, 0.0)
        return (1, p)
    if len(state) <= 1:
        return state
    last = max(state)
    high = max(state, key=lambda t: (key(state[t][0]), t))
    low = min(state, key=lambda t: (key(state[t][0]), -t.timestamp()))
    return {t: state[t] for t in {last, high, low}}


def replay(history, quotes):
    """Apply runs one at a time: upsert (within a run the greater price,
    currency, source wins), then compact every day the run touches."""
    table = {(r[0], r[1]): r[2:] for r in history}
    runs = sorted({(q[5], q[6]) for q in quotes})
    for run in runs:
        batch = {}
        for q in quotes:
            if (q[5], q[6]) != run:
                continue
            k = (q[0], q[1])
            cand = q[2:5]
            old = batch.get(k)

            def order(c):
                p = c[0]
                return (0 if p is None else (2 if math.isnan(p) else 1), 0.0 if p is None or math.isnan(p) else p,
                        c[1] is not None, c[1] or "", c[2] is not None, c[2] or "")
            if old is None or order(cand) > order(old):
                batch[k] = cand
        table.update(batch)
        days = {k[1].date() for k in batch}
        for day in days:
            for sec in {k[0] for k in table if k[1].date() == day}:
                group = {k[1]: v for k, v in table.items() if k[0] == sec and k[1].date() == day}
                kept = _top3(group)
                for t in group:
                    if t not in kept:
                        del table[(sec, t)]
    return sorted(((k[0], k[1]) + tuple(v) for k, v in table.items()), key=repr)


def _quotes_df(spark, rows):
    return spark.createDataFrame(rows, "security_id long, value_ts timestamp_ntz, price double, "
                                       "currency string, source string, run_ts long, run_id string")


def _norm(rows):
    return sorted((tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows),
                  key=repr)


def test_rewrite_loses_runner_up(spark):
    t = [dt.datetime(2024, 1, 15, 10, m) for m in range(3)]
    quotes = [(1, t[0], 8.0, None, "s", 1, ""), (1, t[1], 7.0, None, "s", 1, ""),
              (1, t[2], 9.0, None, "s", 1, ""), (1, t[2], 7.5, None, "s", 2, "")]
    out, _ = apply_runs(prices_df(spark, []), _quotes_df(spark, quotes))
    got = sorted((r.value_ts, r.price) for r in out.collect())
    assert got == [(t[1], 7.0), (t[2], 7.5)]


def test_matches_replay_on_random_runs(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 15, 9, 0)
    history = []
    for sec in (1, 2):
        for m in range(0, 40, 3):
            history.append((sec, base + dt.timedelta(minutes=m), float(rng.randint(1, 9)), "CHF", "h"))
    quotes = []
    for run in range(1, 8):
        for _ in range(6):
            sec = rng.choice((1, 2, 3))
            day_shift = rng.choice((0, 0, 1))
            t = base + dt.timedelta(days=day_shift, minutes=rng.randrange(0, 40))
            price = rng.choice([None, math.nan, float(rng.randint(1, 9))])
            quotes.append((sec, t, price, rng.choice([None, "CHF", "EUR"]), rng.choice(["a", "b"]), run * 10, ""))
    quotes += quotes[:3]
    out, days = apply_runs(prices_df(spark, history), _quotes_df(spark, quotes))
    assert _norm(map(tuple, out.collect())) == _norm(replay(history, quotes))
    assert {r.value_day for r in days.collect()} == {q[1].date() for q in quotes}


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_dense_rewrites_match_replay(spark, seed):
    """Many quotes per run in the same security and day, rewriting keys
    often, so the per-run reduction and the tombstones are exercised."""
    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 1, 9, 0)
    history = [(1, base + dt.timedelta(minutes=m), float(rng.randint(1, 20)), "CHF", "h")
               for m in range(0, 12)]
    history += [(2, base + dt.timedelta(days=1, minutes=m), float(rng.randint(1, 20)), None, "h")
                for m in range(0, 6)]
    quotes = []
    for run in range(1, 7):
        for _ in range(rng.randint(2, 10)):
            sec = rng.choice((1, 1, 2))
            t = base + dt.timedelta(days=rng.choice((0, 0, 1)), minutes=rng.randrange(0, 12))
            price = rng.choice([None, math.nan] + [float(rng.randint(1, 20))] * 6)
            quotes.append((sec, t, price, "CHF", "q", run, rng.choice(("", "b"))))
    out, _ = apply_runs(prices_df(spark, history), _quotes_df(spark, quotes))
    assert _norm(map(tuple, out.collect())) == _norm(replay(history, quotes))


def test_untouched_days_pass_through(spark):
    t = dt.datetime(2024, 1, 1, 10, 0)
    history = [(1, t + dt.timedelta(minutes=i), float(i), None, "h") for i in range(5)]
    quotes = [(1, dt.datetime(2024, 1, 2, 10, 0), 1.0, None, "q", 1, "")]
    out, _ = apply_runs(prices_df(spark, history), _quotes_df(spark, quotes))
    assert out.count() == 6


_price = st.one_of(st.none(), st.just(math.nan), st.integers(-2, 6).map(float))
_quote = st.tuples(st.integers(1, 2), st.integers(0, 1), st.integers(0, 6), _price,
                   st.sampled_from([None, "A", "B"]), st.integers(1, 4), st.sampled_from(["", "x"]))
_stored = st.tuples(st.integers(1, 2), st.integers(0, 1), st.integers(0, 6), _price)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_stored, max_size=10), st.lists(_quote, min_size=1, max_size=20))
def test_generated_runs_match_replay(spark, stored, quotes):
    base = dt.datetime(2024, 5, 1, 9, 0)
    hist = {}
    for sec, day, minute, p in stored:
        hist[(sec, base + dt.timedelta(days=day, minutes=minute))] = p
    history = [(s, t, p, "CHF", "h") for (s, t), p in hist.items()]
    rows = [(sec, base + dt.timedelta(days=day, minutes=minute), p, ccy, "q", run, rid)
            for sec, day, minute, p, ccy, run, rid in quotes]
    out, _ = apply_runs(prices_df(spark, history), _quotes_df(spark, rows))
    assert _norm(map(tuple, out.collect())) == _norm(replay(history, rows))
