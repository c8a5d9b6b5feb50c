"""Feed reports against plain-Python readers of every landed payload."""

import datetime as dt
import math
import os
import urllib.parse

import duckdb
import pytest

from pricetide.config import DEFAULT
from pricetide.operators.parameters import ACTIVE_TICKERS_SQL
from pricetide.plans import jobs


def _con(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _minute(t):
    return t.replace(second=0, microsecond=0)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _n(x):
    return "NaN" if isinstance(x, float) and math.isnan(x) else x


def test_ticker_bar_coverage(spark, folder):
    con = _con(folder)
    as_of = DEFAULT.as_of
    lo = as_of - dt.timedelta(days=5)
    bars = con.execute("SELECT symbol, bar_interval, bar_ts, close FROM bars").fetchall()
    want = {}
    for sec, ticker, _ in con.execute(ACTIVE_TICKERS_SQL).fetchall():
        sym = urllib.parse.unquote(ticker)
        mine = [b for b in bars if b[0] == sym]
        window = [b for b in mine if lo < b[2] <= as_of and b[1] in ("1m", "1d")]
        want[sec] = (sym, sum(b[1] == "1m" for b in window), sum(b[1] == "1d" for b in window),
                     sum(b[3] is None or math.isnan(b[3]) for b in window),
                     max((b[2] for b in window), default=None), sum(b[2] > as_of for b in mine))
    got = {r.security_id: tuple(r)[1:] for r in jobs.ticker_bar_coverage(spark, folder).collect()}
    assert got == want
