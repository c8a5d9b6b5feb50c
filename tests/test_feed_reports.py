import datetime as dt
import os

from pricetide.plans import jobs
from pricetide.sources.tables import Tables


def test_quote_arrival_lag_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    epoch = dt.datetime(1970, 1, 1)
    per = {}
    for r in Tables(spark, folder).quotes.collect():
        run = epoch + dt.timedelta(microseconds=r.seq)
        per.setdefault(r.source, []).append((run - r.value_ts, r.value_ts.date() < run.date()))
    got = {r.source: r for r in jobs.quote_arrival_lag(spark, folder).collect()}
    assert set(got) == set(per)
    for src, items in per.items():
        assert got[src].n_quotes == len(items)
        assert abs(got[src].late_share - sum(late for _, late in items) / len(items)) < 1e-9
        lags = sorted(int(d.total_seconds()) / 60.0 for d, _ in items)
        rank = sum(v <= got[src].lag_p50_min for v in lags)
        assert abs(rank - 0.5 * len(lags)) <= max(2, 0.01 * len(lags)) + lags.count(got[src].lag_p50_min)


def test_feed_staleness_agrees_with_series_history(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    stale = jobs.feed_staleness(spark, folder).collect()
    assert len(stale) == Tables(spark, folder).feed_series.count()
    newest = {}
    for r in jobs.feed_series_history(spark, folder).collect():
        newest[r.security_id] = max(newest.get(r.security_id, r.value_ts), r.value_ts)
    for r in stale:
        if r.security_id is None:
            assert r.last_value_ts is None
        elif r.last_value_ts is not None:
            assert r.last_value_ts <= newest[r.security_id]
            assert r.age_days == (dt.date(2025, 1, 15) - r.last_value_ts.date()).days
