"""Ticker pricing and the ticker run against a plain-Python reader."""

import datetime as dt
import math
import os
import urllib.parse

import duckdb
import pandas as pd

from pricetide.config import DEFAULT
from pricetide.operators.history import COMPACT_BACKFILL_SQL, UPSERT_PRICES_SQL
from pricetide.operators.parameters import ACTIVE_TICKERS_SQL
from pricetide.plans import jobs


def _con(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def expected_last_close(con):
    tickers = con.execute(ACTIVE_TICKERS_SQL).fetchall()
    as_of = DEFAULT.as_of
    lo = as_of - dt.timedelta(days=5)
    bars = con.execute("SELECT symbol, bar_interval, bar_ts, close FROM bars").fetchall()
    symbols = dict(con.execute("SELECT symbol, currency FROM symbols").fetchall())
    best = {}
    for sym, interval, ts, close in bars:
        if interval not in ("1m", "1d") or not (lo < ts <= as_of):
            continue
        usable = close is not None and not math.isnan(close)
        key = (interval == "1m", ts, usable, close if usable else -math.inf)
        if sym not in best or key > best[sym][0]:
            best[sym] = (key, close)
    out = {}
    for sec, ticker, _ in tickers:
        sym = urllib.parse.unquote(ticker)
        if sym not in best:
            out[sec] = (sym, None, symbols.get(sym), "no_bars")
        elif not best[sym][0][2]:
            out[sec] = (sym, None, symbols.get(sym), "bad_close")
        else:
            out[sec] = (sym, best[sym][1], symbols.get(sym), "ok")
    return out


def test_last_close_matches_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    want = expected_last_close(_con(folder))
    got = {r.security_id: (r.symbol, r.price, r.currency, r.status)
           for r in jobs.last_close(spark, folder).collect()}
    assert got == want


def test_ticker_run_matches_sql_over_python_quotes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = _con(folder)
    minute = DEFAULT.run_minute
    seq = int((DEFAULT.as_of - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    rows = []
    for sec, (_, price, ccy, status) in expected_last_close(con).items():
        if status == "ok":
            c = (ccy or "")[:3].upper() or None
            rows.append((sec, minute, price, c, DEFAULT.ticker_source, seq))
    run_quotes = pd.DataFrame(rows, columns=["security_id", "value_ts", "price", "currency", "source", "seq"])
    con.register("run_quotes", run_quotes)
    upserted = UPSERT_PRICES_SQL.replace("FROM quotes", "FROM run_quotes")
    con.execute(f"CREATE TABLE after_upsert AS {upserted}")
    compacted = COMPACT_BACKFILL_SQL.replace(
        "FROM prices", "FROM after_upsert WHERE CAST(value_ts AS DATE) = DATE '2025-01-15'")
    want = con.execute(f"""
        SELECT * FROM after_upsert WHERE CAST(value_ts AS DATE) <> DATE '2025-01-15'
        UNION ALL {compacted}""").fetchall()
    got = [tuple(r) for r in jobs.collect_ticker_prices(spark, folder).collect()]

    def norm(rs):
        return sorted((tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rs),
                      key=repr)
    assert norm(got) == norm(want)
