"""Collection runs on the sample tables: idempotent reruns and run-day scope."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from pricetide.config import DEFAULT
from pricetide.operators import history
from pricetide.plans import collect
from pricetide.sources.tables import Tables


def _norm(df):
    return sorted((tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r)
                   for r in df.collect()), key=repr)


def test_ticker_run_is_idempotent_and_scoped(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    first = collect.collect_ticker_prices(t.prices, t.parameter_log, t.securities, t.bars, t.symbols, DEFAULT)
    out = first.history.cache()
    again = collect.collect_ticker_prices(out, t.parameter_log, t.securities, t.bars, t.symbols, DEFAULT)
    assert _norm(out) == _norm(again.history)
    quotes = first.quotes.collect()
    assert quotes and all(q.value_ts == DEFAULT.run_minute for q in quotes)
    assert all(q.currency is None or (len(q.currency) <= 3 and q.currency == q.currency.upper()) for q in quotes)
    other = F.col("value_ts").cast("date") != F.lit(DEFAULT.run_date.isoformat()).cast("date")
    assert _norm(out.where(other)) == _norm(t.prices.where(other))
    [rep] = first.report.collect()
    assert rep.attempted == rep.written + rep.warned + rep.failed


def test_feed_run_compacts_run_day_and_reports_every_feed(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    run = collect.collect_feed_prices(t.prices, t.payloads, t.feed_series, t.securities, DEFAULT)
    out = run.history
    day = history.prices_on_day(out, DEFAULT.run_date)
    assert day.groupBy("security_id").count().where("count > 3").count() == 0
    assert [r.feed for r in run.report.collect()] == ["rss", "tenor", "quote", "fund", "coin"]
    assert all(r.accepted + r.rejected == r.series_rows for r in run.report.collect())
    assert DEFAULT.run_date in run.days
    assert all(isinstance(d, dt.date) for d in run.days)
