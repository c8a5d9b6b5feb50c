import datetime as dt
import math

from pricetide.operators import history
from tests.conftest import prices_df, quotes_df, ts

DAY = "2024-01-15"


def _day_rows(prices, day=DAY, sec=1):
    base = dt.datetime.fromisoformat(day + " 10:00:00")
    return [(sec, base + dt.timedelta(minutes=i), p, "CHF", "s") for i, p in enumerate(prices)]


def _kept(spark, prices):
    rows = _day_rows(prices)
    out = history.compact_prices(prices_df(spark, rows)).collect()
    times = sorted(r.value_ts for r in out)
    return [1 + rows.index(next(x for x in rows if x[1] == t)) for t in times]


def test_compaction_keeps_high_low_last(spark):
    assert _kept(spark, [5.0, 9.0, 1.0, 4.0, 6.0]) == [2, 3, 5]
    assert _kept(spark, [1.0, 2.0, 3.0]) == [1, 3]
    assert _kept(spark, [7.0, 7.0, 7.0]) == [3]
    assert _kept(spark, [9.0, 1.0, 9.0, 1.0, 5.0]) == [3, 4, 5]


def test_compaction_null_lowest_nan_highest(spark):
    assert _kept(spark, [5.0, None, 3.0, 4.0]) == [1, 2, 4]
    assert _kept(spark, [5.0, math.nan, 3.0, 4.0]) == [2, 3, 4]
    assert _kept(spark, [None, None, 2.0]) == [2, 3]


def test_compaction_only_given_days_and_idempotent(spark):
    rows = _day_rows([5, 9, 1, 4, 6]) + _day_rows([5, 9, 1, 4, 6], day="2024-01-16")
    rows = [(a, b, float(c), d, e) for a, b, c, d, e in rows]
    df = prices_df(spark, rows)
    once = history.compact_prices(df, [dt.date(2024, 1, 15)])
    assert once.count() == 3 + 5
    twice = history.compact_prices(once, [dt.date(2024, 1, 15)])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    counts = history.compact_and_count(df, [dt.date(2024, 1, 15)])[1].collect()
    assert [(r.value_day, r.deleted) for r in counts] == [(dt.date(2024, 1, 15), 2)]


def test_rank_daily_prices_matches_compaction(spark):
    rows = _day_rows([9.0, 1.0, 9.0, None, 5.0])
    ranks = history.rank_daily_prices(prices_df(spark, rows))
    ones = {r.value_ts for r in ranks.collect() if 1 in (r.rn_high, r.rn_low, r.rn_last)}
    kept = {r.value_ts for r in history.compact_prices(prices_df(spark, rows)).collect()}
    assert ones == kept


def test_upsert_last_write_wins_nulls_included(spark):
    t = ts("2024-01-15 10:00:00")
    prices = prices_df(spark, [(1, t, 10.0, "USD", "a"), (2, t, 5.0, "EUR", "a")])
    quotes = quotes_df(spark, [(1, t, 11.0, None, "b", 1), (1, t, 12.0, "CHF", "b", 0),
                               (3, t, 1.0, "CHF", "c", 0), (3, t, 1.0, "CHF", "c", 0)])
    out = {(r.security_id): (r.price, r.currency, r.source)
           for r in history.upsert_prices(prices, quotes).collect()}
    assert out == {1: (11.0, None, "b"), 2: (5.0, "EUR", "a"), 3: (1.0, "CHF", "c")}


def test_upsert_equal_seq_tie_break(spark):
    t = ts("2024-01-15 10:00:00")
    quotes = quotes_df(spark, [(1, t, 1.0, "A", "x", 5), (1, t, math.nan, None, "x", 5),
                               (1, t, None, "Z", "z", 5)])
    [w] = history.dedupe_quotes(quotes).collect()
    assert math.isnan(w.price)


def test_upsert_is_idempotent(spark):
    t = ts("2024-01-15 10:00:00")
    prices = prices_df(spark, [(1, t, 10.0, "USD", "a")])
    quotes = quotes_df(spark, [(1, t, 11.0, None, "b", 1), (2, t, 3.0, "X", "b", 1)])
    once = history.upsert_prices(prices, quotes)
    twice = history.upsert_prices(once, quotes)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_trailing_prices_cutoff_keeps_time_of_day(spark):
    as_of = ts("2025-02-19 12:00:00")
    rows = [(1, ts("2024-01-16 12:00:00"), 1.0, None, "s"), (1, ts("2024-01-16 11:59:59"), 2.0, None, "s"),
            (1, ts("2026-01-01 00:00:00"), 3.0, None, "s")]
    out = history.trailing_prices(prices_df(spark, rows), as_of, 400).collect()
    assert [r.price for r in out] == [1.0, 3.0]


def test_latest_prices_and_year_end(spark):
    rows = [(1, ts("2023-01-01 10:00:00"), 1.0, "CHF", "s"), (1, ts("2025-03-01 10:00:00"), None, None, "s"),
            (2, ts("2024-12-31 23:59:59.999999"), 4.0, "EUR", "s")]
    df = prices_df(spark, rows)
    latest = {r.security_id: (r.value_ts, r.price) for r in history.latest_prices(df).collect()}
    assert latest[1] == (ts("2025-03-01 10:00:00"), None)
    ye = {r.security_id: (r.price, r.age_days)
          for r in history.year_end_prices(df, ts("2024-12-31 23:59:59.999999")).collect()}
    assert ye == {1: (1.0, 730), 2: (4.0, 0)}


def test_prices_on_day_bounds(spark):
    rows = [(1, ts("2025-01-15 00:00:00"), 1.0, None, "s"), (1, ts("2025-01-16 00:00:00"), 2.0, None, "s"),
            (1, ts("2025-01-14 23:59:59.999999"), 3.0, None, "s")]
    out = history.prices_on_day(prices_df(spark, rows), dt.date(2025, 1, 15)).collect()
    assert [r.price for r in out] == [1.0]


def test_daily_last_returns_skips_null_days_and_zero(spark):
    rows = [(1, ts("2024-01-01 10:00:00"), 0.0, None, "s"), (1, ts("2024-01-02 10:00:00"), None, None, "s"),
            (1, ts("2024-01-03 10:00:00"), 2.0, None, "s"), (1, ts("2024-01-04 09:00:00"), 3.0, None, "s"),
            (1, ts("2024-01-04 10:00:00"), None, None, "s")]
    out = sorted(history.daily_last_returns(prices_df(spark, rows)).collect(), key=lambda r: r.value_day)
    assert [(str(r.value_day), r.prev_day and str(r.prev_day), r.ret) for r in out] == [
        ("2024-01-01", None, None), ("2024-01-03", "2024-01-01", None), ("2024-01-04", "2024-01-03", 0.5)]
