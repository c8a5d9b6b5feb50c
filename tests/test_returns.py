"""Returns and overviews on small rows made up for the test."""

import datetime as dt
import decimal

from pricetide import schemas
from pricetide.operators import parameters, returns
from tests.conftest import prices_df, ts


def prices(spark, *rows):
    """Rows (security, day of January 2024, price, currency), at noon."""
    return prices_df(spark, [(s, dt.datetime(2024, 1, day, 12), None if p is None else float(p), c, "x") for s, day, p, c in rows])


def distributions(spark, *rows):
    return spark.createDataFrame([(i, s, dt.date(2024, 1, day), None, a and decimal.Decimal(a), c, None) for i, (s, day, a, c) in enumerate(rows)],
                                 schemas.DISTRIBUTIONS)


def test_pence_and_pounds_are_one_currency(spark):
    df = prices(spark, (1, 2, 250, "GBp"), (1, 3, 3, "gbp"), (1, 4, 9, None), (1, 5, None, "GBP"), (1, 6, 0, "GBP"), (1, 7, 1, "GBP"))
    got = {(r.currency, r.value_day.day): (r.last_price, r.prev_day and r.prev_day.day, r.ret) for r in returns.daily_returns_by_currency(df).collect()}
    assert got == {("GBP", 2): (2.5, None, None), ("GBP", 3): (3.0, 2, 3 / 2.5 - 1), (None, 4): (9.0, None, None),
                   ("GBP", 6): (0.0, 3, -1.0), ("GBP", 7): (1.0, 6, None)}


def test_an_ex_date_is_no_loss(spark):
    df = prices(spark, (1, 2, 100, "CHF"), (1, 3, 90, "CHF"), (1, 5, 45, "CHF"), (2, 3, 7, "USD"))
    paid = distributions(spark, (1, 3, "10", "CHF"), (1, 4, "45", "CHF"), (1, 4, None, "CHF"),
                         (1, 1, "5", "CHF"), (1, 9, "5", "CHF"), (1, 5, "90", "CHF"), (1, 5, "9", "EUR"), (2, 3, "1", "USD"))
    got = {(r.security_id, r.value_day.day): (round(r.factor, 9), round(r.adjusted_price, 9)) for r in returns.adjusted_prices(df, paid).collect()}
    # Nothing is priced before day 1 or after day 9, and 90 would be all of day 5's price before.
    assert got == {(1, 2): (0.45, 45.0), (1, 3): (0.5, 45.0), (1, 5): (1.0, 45.0), (2, 3): (1.0, 7.0)}


def test_total_return_adds_what_was_paid_in_between(spark):
    df = prices(spark, (1, 2, 100, "CHF"), (1, 8, 110, "CHF"), (2, 2, 5, "CHF"), (3, 8, 5, "CHF"), (1, 2, 1, "USD"), (1, 8, -1, "USD"))
    paid = distributions(spark, (1, 2, "50", "CHF"), (1, 3, "4", "CHF"), (1, 8, "1", "CHF"), (1, 9, "50", "CHF"), (1, 5, "50", "USD"), (1, 6, None, "CHF"))
    [r] = returns.total_returns(df, paid, ts("2024-01-05"), ts("2024-01-31")).collect()
    assert (r.security_id, r.currency, r.distributed) == (1, "CHF", 5)
    assert (round(r.price_return, 9), round(r.total_return, 9)) == (0.1, 0.15)


def test_mortgage_rates_meet_the_newest_earlier_yield(spark):
    series = spark.createDataFrame([("rss", "R10", 1), ("rss", "R5", 9), ("tenor", "12", 2), ("tenor", "60", 2), ("tenor", "120", None)],
                                   "feed string, series_key string, security_id long")
    df = prices(spark, (2, 1, 1.0, None), (1, 2, 0.5, None), (1, 3, None, None), (2, 4, 1.5, None), (1, 5, -0.5, None), (2, 5, 2.0, None), (9, 4, 7, None))
    got = {(r.series_key, r.value_ts.day): (r.yield_ts and r.yield_ts.day, r.bond_yield, r.spread) for r in returns.mortgage_spreads(df, series, "R10").collect()}
    want = {1: (None, None, None), 4: (2, 0.5, 1.0), 5: (5, -0.5, 2.5)}  # a yield of the same moment is known
    assert got == {(key, day): row for key in ("12", "60") for day, row in want.items()}


def test_changes_turn_the_old_export_into_the_new_one(spark):
    nan = float("nan")
    old = prices(spark, (1, 1, 1, "CHF"), (1, 2, nan, None), (1, 3, 3, "CHF"), (1, 4, None, "CHF"))
    new = prices(spark, (1, 1, 1, "CHF"), (1, 2, nan, None), (1, 4, 4, "CHF"), (1, 5, None, None))
    got = {r.value_ts.day: (r.change, r.price, r.source) for r in returns.price_changes(old, new).collect()}
    assert got == {3: ("removed", None, None), 4: ("changed", 4.0, "x"), 5: ("added", None, "x")}


def test_deepest_fall_and_recovery(spark):
    df = prices(spark, *[(1, day, p, "CHF") for day, p in enumerate([10, 12, 12, 6, 9, 12, 6, 13], 1)],
                (2, 1, 5, "CHF"), (2, 2, 5, "CHF"), (3, 1, 8, "CHF"), (3, 2, 4, "CHF"))
    got = {r.security_id: tuple(x.day if isinstance(x, dt.date) else x for x in r[2:]) for r in returns.risk_figures(df, ts("2023-12-31"), ts("2024-01-31")).collect()}
    assert got[1][0] == 8 and got[1][2:] == (-0.5, 3, 4, 6)
    assert got[2] == (2, None, 0.0, None, None, None)
    assert got[3] == (2, None, -0.5, 1, 2, None)


def test_an_older_version_takes_over_again(spark):
    def day(n):
        return n and dt.date(2024, 1, n)

    def flat(rows):
        log = spark.createDataFrame([(1, 20, v, day(a), day(b)) for v, a, b in rows], schemas.PARAMETER_LOG)
        return sorted(((r.parameter_value, r.valid_from.day, r.valid_to and r.valid_to.day) for r in parameters.flatten_parameter_log(log).collect()), key=lambda r: r[1])

    once = flat([("a", 1, None), ("b", 5, 7), ("b", 8, 9), ("c", 5, 6), ("b", 5, 7), ("x", 9, 2), (None, 20, 21)])
    assert once == [("a", 1, 4), ("c", 5, 6), ("b", 7, 9), ("a", 10, 19), (None, 20, 21), ("a", 22, None)]
    assert flat(once) == once
    assert flat([("a", 1, 2), ("a", 3, 4), ("a", 6, 7)]) == [("a", 1, 4), ("a", 6, 7)]
