"""Approximate queries against exact counts and ranks."""

import datetime as dt
import math
import os

from pricetide.config import DEFAULT
from pricetide.plans import jobs
from pricetide.sources.tables import Tables


def test_quantiles_within_rank_tolerance(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, folder)
    lo = DEFAULT.as_of - dt.timedelta(days=30)
    per = {}
    for r in t.prices.select("security_id", "value_ts", "price").collect():
        if r.price is not None and lo < r.value_ts <= DEFAULT.as_of:
            per.setdefault(r.security_id, []).append(r.price)

    def order(p):
        return (1, 0.0) if math.isnan(p) else (0, p)

    got = {r.security_id: r for r in jobs.approx_price_quantiles(spark, folder).collect()}
    assert set(got) == set(per)
    for sec, values in per.items():
        values.sort(key=order)
        n = len(values)
        row = got[sec]
        assert row.n_rows == n
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values)
                     if (math.isnan(v) and math.isnan(est)) or v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= tol + 1, (sec, q)


def test_distinct_securities_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    t = Tables(spark, folder)
    exact = {}
    counts = {}
    epoch = dt.datetime(1970, 1, 1)
    for r in t.quotes.select("security_id", "seq").collect():
        day = (epoch + dt.timedelta(microseconds=r.seq)).date()
        exact.setdefault(day, set()).add(r.security_id)
        counts[day] = counts.get(day, 0) + 1
    got = {r.run_day: r for r in jobs.approx_distinct_securities_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        assert got[day].n_quotes == counts[day]
        assert abs(got[day].n_securities - len(ids)) <= 0.05 * len(ids)
