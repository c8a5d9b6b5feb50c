"""Queries against their DuckDB SQL over the sf0.01 tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from pricetide.operators import analytics, feeds, history, master, parameters, quality, quotes, returns
from pricetide.plans import collect, jobs
from pricetide.streaming import latest

CASES = {
    "active_securities": (jobs.active_securities, master.ACTIVE_SECURITIES_SQL),
    "active_tickers": (jobs.active_tickers, parameters.ACTIVE_TICKERS_SQL),
    "compact_backfill": (jobs.compact_backfill, history.COMPACT_BACKFILL_SQL),
    "compact_prices": (jobs.compact_prices, history.COMPACT_PRICES_SQL),
    "compaction_report": (jobs.compaction_report, history.COMPACTION_REPORT_SQL),
    "currency_mismatches": (jobs.currency_mismatches, quality.CURRENCY_MISMATCHES_SQL),
    "current_parameter": (jobs.current_parameter, parameters.CURRENT_PARAMETER_SQL),
    "daily_high_low_last": (jobs.daily_high_low_last, history.DAILY_HIGH_LOW_LAST_SQL),
    "daily_last_returns": (jobs.daily_last_returns, history.DAILY_LAST_RETURNS_SQL),
    "daily_price_summary": (jobs.daily_price_summary, history.DAILY_PRICE_SUMMARY_SQL),
    "dedupe_payloads": (jobs.dedupe_payloads, feeds.DEDUPE_PAYLOADS_SQL),
    "dedupe_quotes": (jobs.dedupe_quotes, history.DEDUPE_QUOTES_SQL),
    "distribution_history": (jobs.distribution_history, analytics.DISTRIBUTION_HISTORY_SQL),
    "duplicate_source_rows": (jobs.duplicate_source_rows, parameters.DUPLICATE_SOURCE_ROWS_SQL),
    "expired_tickers": (jobs.expired_tickers, parameters.EXPIRED_TICKERS_SQL),
    "late_quotes": (jobs.late_quotes, quotes.LATE_QUOTES_SQL),
    "latest_metrics": (jobs.latest_metrics, analytics.LATEST_METRICS_SQL),
    "latest_prices": (jobs.latest_prices, history.LATEST_PRICES_SQL),
    "latest_timestamps": (jobs.latest_timestamps, history.LATEST_TIMESTAMPS_SQL),
    "metric_history": (jobs.metric_history, analytics.METRIC_HISTORY_SQL),
    "normalize_quotes": (jobs.normalize_quotes, quotes.NORMALIZE_QUOTES_SQL),
    "orphan_rows": (jobs.orphan_rows, master.ORPHAN_ROWS_SQL),
    "parameter_as_of": (jobs.parameter_as_of, parameters.PARAMETER_AS_OF_SQL),
    "parameter_snapshot": (jobs.parameter_snapshot, parameters.PARAMETER_SNAPSHOT_SQL),
    "parameter_timeline": (jobs.parameter_timeline, parameters.PARAMETER_TIMELINE_SQL),
    "prices_on_day": (jobs.prices_on_day, history.PRICES_ON_DAY_SQL),
    "prices_per_source_day": (jobs.prices_per_source_day, history.PRICES_PER_SOURCE_DAY_SQL),
    "rank_daily_prices": (jobs.rank_daily_prices, history.RANK_DAILY_PRICES_SQL),
    "resolve_names": (jobs.resolve_names, master.RESOLVE_NAMES_SQL),
    "securities_for_source": (jobs.securities_for_source, parameters.SECURITIES_FOR_SOURCE_SQL),
    "stale_securities": (jobs.stale_securities, quality.STALE_SECURITIES_SQL),
    "ticker_changes": (jobs.ticker_changes, parameters.TICKER_CHANGES_SQL),
    "trailing_distributions": (jobs.trailing_distributions, analytics.TRAILING_DISTRIBUTIONS_SQL),
    "trailing_prices": (jobs.trailing_prices, history.TRAILING_PRICES_SQL),
    "upsert_prices": (jobs.upsert_prices, history.UPSERT_PRICES_SQL),
    "valid_parameters": (jobs.valid_parameters, parameters.VALID_PARAMETERS_SQL),
    "validate_price_history": (jobs.validate_price_history, quality.VALIDATE_PRICE_HISTORY_SQL),
    "validate_quotes": (jobs.validate_quotes, quotes.VALIDATE_QUOTES_SQL),
    "write_prices": (jobs.write_prices, history.UPSERT_PRICES_SQL),
    "year_end_prices": (jobs.year_end_prices, history.YEAR_END_PRICES_SQL),
    "backfill_ticker_prices": (jobs.backfill_ticker_prices, collect.BACKFILL_TICKER_PRICES_SQL),
    "daily_returns_by_currency": (jobs.daily_returns_by_currency, returns.DAILY_RETURNS_BY_CURRENCY_SQL),
    "published_overview": (jobs.published_overview, returns.PUBLISHED_OVERVIEW_SQL),
    "total_returns": (jobs.total_returns, returns.TOTAL_RETURNS_SQL),
    "adjusted_prices": (jobs.adjusted_prices, returns.ADJUSTED_PRICES_SQL),
    "mortgage_spreads": (jobs.mortgage_spreads, returns.MORTGAGE_SPREADS_SQL),
    "publish_changes": (jobs.publish_changes, collect.PUBLISH_CHANGES_SQL),
    "flatten_parameter_log": (jobs.flatten_parameter_log, parameters.FLATTEN_PARAMETER_LOG_SQL),
    "risk_figures": (jobs.risk_figures, returns.RISK_FIGURES_SQL),
    "ambiguous_names": (jobs.ambiguous_names, master.AMBIGUOUS_NAMES_SQL),
    "distribution_yield": (jobs.distribution_yield, analytics.DISTRIBUTION_YIELD_SQL),
    "unresolved_series": (jobs.unresolved_series, master.UNRESOLVED_SERIES_SQL),
    "main_security_roots": (jobs.main_security_roots, master.MAIN_SECURITY_ROOTS_SQL),
    "missing_price_days": (jobs.missing_price_days, quality.MISSING_PRICE_DAYS_SQL),
    "stream_latest_prices": (jobs.stream_latest_prices, latest.LATEST_QUOTES_SQL),
    "stream_last_close": (jobs.stream_last_close, latest.LATEST_CLOSES_SQL),
    "rebuild_history_from_quotes": (jobs.rebuild_history_from_quotes, collect.REBUILD_HISTORY_FROM_QUOTES_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    job, sql = CASES[name]
    got = job(spark, folder).collect()
    assert _rows(got) == _rows(_duck(folder, sql))


def test_sorted_exports_keep_order(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = [tuple(r) for r in jobs.trailing_prices(spark, folder).select("security_id", "value_ts").collect()]
    assert got == sorted(got)
    names = [r.name for r in jobs.active_securities(spark, folder).collect()]
    assert names == sorted(names, key=lambda n: (n is not None, n or ""))
