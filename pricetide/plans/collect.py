"""Collection runs: price the ticker-fed securities from bars, or the fed
series from landed payloads, upsert into the history and compact the run
day. Each run is one composed DataFrame plan; failures of single tickers
or payloads are rows in the report, never a failed job."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.config import RunConfig
from pricetide.functions.numbers import is_usable
from pricetide.functions.text import decode_ticker, normalize_currency
from pricetide.functions.times import at_hour, day_of, floor_minute, micros_of, ts_literal, ts_to_micros
from pricetide.operators import extract, feeds, history, master, parameters
from pricetide.operators.quotes import PREPARED_QUOTES_SQL, prepare_quotes, rejection_reason
from pricetide.operators.runs import apply_runs
from pricetide.schemas import PRICE_COLUMNS, QUOTE_COLUMNS
from pricetide.session import ensure_checkpoint_dir
from pricetide.sinks import history_store


ERROR_COLUMNS = "feed string, item string, security_id long, payload_id string, reason string"


@dataclass
class RunResult:
    """What a run did: the history after it, the quotes it wrote, its report,
    the days whose stored files must be replaced, its counts (``part, measure,
    n``) and what it could not price (``ERROR_COLUMNS``)."""
    history: DataFrame
    quotes: DataFrame
    report: DataFrame
    days: list
    counts: DataFrame
    errors: DataFrame


def store_run(prices: DataFrame, runs: RunResult | list[RunResult], folder: str) -> DataFrame:
    """Store what one or several runs in a row did, below ``folder``: the days
    they changed in ``history``, their ``counts`` and their ``errors``. Returns
    the whole history after the last, for which ``prices`` stays in place."""
    runs = runs if isinstance(runs, list) else [runs]
    history_store.write_days(runs[-1].history, f"{folder}/history", sorted({day for run in runs for day in run.days}))
    for name, frames in (("counts", [run.counts for run in runs]), ("errors", [run.errors for run in runs])):
        reduce(DataFrame.unionByName, frames).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")
    return history_store.rewritten_history(prices, f"{folder}/history")


def _counts(part: Column, row: DataFrame, measures: list[str]) -> DataFrame:
    """Count columns as rows ``part, measure, n``."""
    return row.select(part.alias("part"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(m), F.lit(0)).cast("long").alias("n")) for m in measures])))


def _deleted(part: str, compacted: DataFrame) -> DataFrame:
    return _counts(F.lit(part), compacted.agg(F.sum("deleted").alias("deleted")), ["deleted"])


# ---------------------------------------------------------------------------
# Ticker run
# ---------------------------------------------------------------------------

def ticker_quotes(log: DataFrame, securities: DataFrame, bars: DataFrame, symbols: DataFrame,
                  cfg: RunConfig) -> tuple[DataFrame, DataFrame]:
    """(quotes of a ticker run, per-ticker pricing outcome).

    Every security sourced from the ticker feed is priced as in
    :func:`extract.last_close`; one without a usable close gets no quote.
    Quotes carry the run minute, the symbol's currency cut to three
    upper-case characters and the feed's source label.
    """
    tickers = parameters.active_tickers(log, securities, cfg.ticker_source, cfg.run_date)
    priced = _materialized(extract.last_close(tickers, bars, symbols, cfg.as_of, cfg.bar_window_days))
    quotes = (priced.where(F.col("status") == "ok")
              .select("security_id", ts_literal(cfg.run_minute).alias("value_ts"), "price",
                      normalize_currency("currency").alias("currency"),
                      F.lit(cfg.ticker_source).alias("source"),
                      F.lit(micros_of(cfg.as_of)).cast("long").alias("seq")))
    return quotes, priced


def ticker_report(priced: DataFrame) -> DataFrame:
    """Attempted, written, warned (no bars) and failed tickers."""
    return priced.agg(F.count(F.lit(1)).alias("attempted"),
                      F.count_if(F.col("status") == "ok").alias("written"),
                      F.count_if(F.col("status") == "no_bars").alias("warned"),
                      F.count_if(F.col("status") == "bad_close").alias("failed"))


def ticker_errors(priced: DataFrame) -> DataFrame:
    """Tickers without a usable close, with their status as the reason."""
    return priced.where(F.col("status") != "ok").select(
        F.lit("ticker").alias("feed"), F.col("symbol").alias("item"), "security_id",
        F.lit(None).cast("string").alias("payload_id"), F.col("status").alias("reason"))


def collect_ticker_prices(prices: DataFrame, log: DataFrame, securities: DataFrame,
                          bars: DataFrame, symbols: DataFrame, cfg: RunConfig) -> RunResult:
    """One ticker run: upsert the run's quotes, then compact the run day.
    Rerunning with the same inputs on the result changes nothing."""
    quotes, priced = ticker_quotes(log, securities, bars, symbols, cfg)
    out, compacted = history.compact_and_count(history.upsert_prices(prices, quotes), [cfg.run_date])
    report = ticker_report(priced)
    named = report.withColumnsRenamed({"warned": "no_bars", "failed": "bad_close"})
    counts = _counts(F.lit("tickers"), named, ["attempted", "written", "no_bars", "bad_close"]).unionByName(_deleted("tickers", compacted))
    return RunResult(out, quotes, report, [cfg.run_date], counts, ticker_errors(priced))


def backfill_ticker_prices(prices: DataFrame, log: DataFrame, securities: DataFrame,
                           bars: DataFrame, symbols: DataFrame, cfg: RunConfig) -> RunResult:
    """Fill the days before the run date on which a ticker-fed security has bars
    but no stored row, for instance after missed runs.

    The day's newest minute bar counts, without minute bars its newest daily
    bar; among equal times a usable close wins, then the larger one. The row is
    set to 18:00. If that close is unusable, the gap stays and is reported.
    Stored rows never change, so a second run adds nothing.
    """
    day = history.DAY
    tickers = (parameters.active_tickers(log, securities, cfg.ticker_source, cfg.run_date)
               .select("security_id", decode_ticker("ticker").alias("symbol")))
    closes = (bars.where(F.col("bar_interval").isin("1m", "1d") & (F.col("bar_ts") < F.lit(cfg.run_date.isoformat()).cast("timestamp_ntz")))
              .groupBy("symbol", day_of("bar_ts").alias(day))
              .agg(F.max(F.struct((F.col("bar_interval") == "1m").alias("minute"), "bar_ts", is_usable("close").alias("usable"), "close")).alias("b")))
    stored = history.with_value_day(prices).select("security_id", day)
    gaps = _materialized(tickers.join(closes, "symbol").join(stored, ["security_id", day], "left_anti")
                         .join(symbols.select("symbol", "currency"), "symbol", "left")
                         .select("security_id", "symbol", day, "currency", "b.usable", "b.close"))
    quotes = gaps.where("usable").select(
        "security_id", at_hour(day, 18).alias("value_ts"), F.col("close").alias("price"), normalize_currency("currency").alias("currency"),
        F.lit(cfg.ticker_source).alias("source"), F.lit(micros_of(cfg.as_of)).cast("long").alias("seq"))
    report = gaps.agg(F.count_if("usable").alias("gaps_filled"), F.count_if(~F.col("usable")).alias("gaps_left"))
    errors = gaps.where("not usable").select(
        F.lit("ticker").alias("feed"), F.col("symbol").alias("item"), "security_id", F.lit(None).cast("string").alias("payload_id"),
        F.concat(F.lit("bad_close on "), F.col(day).cast("string")).alias("reason"))
    return RunResult(prices.select(*PRICE_COLUMNS).unionByName(quotes.select(*PRICE_COLUMNS)), quotes, report,
                     history_store.collect_days(history.touched_days(quotes)),
                     _counts(F.lit("tickers"), report, ["gaps_filled", "gaps_left"]), errors)


BACKFILL_TICKER_PRICES_SQL = """
WITH t AS (""" + parameters.ACTIVE_TICKERS_SQL + """),
b AS (SELECT * FROM (SELECT symbol, CAST(bar_ts AS DATE) AS d, close, row_number() OVER (
          PARTITION BY symbol, CAST(bar_ts AS DATE) ORDER BY bar_interval = '1m' DESC, bar_ts DESC,
          (close IS NOT NULL AND NOT isnan(close)) DESC, close DESC NULLS LAST) AS rn
        FROM bars WHERE bar_interval IN ('1m', '1d') AND bar_ts < TIMESTAMP '2025-01-15') WHERE rn = 1)
SELECT security_id, value_ts, price, currency, source FROM prices
UNION ALL
SELECT t.security_id, b.d + INTERVAL 18 HOUR, b.close,
  (SELECT nullif(upper(substring(s.currency, 1, 3)), '') FROM symbols s WHERE s.symbol = b.symbol), 'Yahoo Finance'
FROM t JOIN b ON b.symbol = url_decode(t.ticker)
WHERE b.close IS NOT NULL AND NOT isnan(b.close)
  AND NOT EXISTS (SELECT 1 FROM prices p WHERE p.security_id = t.security_id AND CAST(p.value_ts AS DATE) = b.d)
"""


# ---------------------------------------------------------------------------
# Feed run
# ---------------------------------------------------------------------------

def writable_feed_rows(resolved: DataFrame, cfg: RunConfig) -> DataFrame:
    """Accepted extracted rows that also pass the quote rules."""
    return resolved.where(F.col("reason").isNull() & rejection_reason(cfg.positive_sources).isNull())


def _materialized(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small intermediate result (extracted rows carry
    no bodies) so the extraction runs once per job, not once per action."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def feed_quotes(payloads: DataFrame, feed_series: DataFrame, securities: DataFrame,
                cfg: RunConfig) -> tuple[DataFrame, DataFrame]:
    """(quotes of a feed run over the newest payload per feed key, the
    resolved rows with their verdicts)."""
    latest = feeds.newest_payloads(payloads, cfg.as_of)
    resolved = _materialized(feeds.resolved_feeds(latest, feed_series, securities, cfg))
    quotes = (feeds.feed_quotes(writable_feed_rows(resolved, cfg), ts_literal(cfg.run_minute))
              .withColumn("seq", F.lit(micros_of(cfg.as_of)).cast("long"))
              .select(*QUOTE_COLUMNS))
    return quotes, resolved


def feed_report(payloads: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per feed: payloads, NULL bodies, series rows, accepted and rejected."""
    per_payload = (payloads.groupBy("feed")
                   .agg(F.count(F.lit(1)).alias("payloads"),
                        F.count_if(F.col("body").isNull()).alias("null_bodies")))
    per_row = (resolved.groupBy("feed")
               .agg(F.count(F.lit(1)).alias("series_rows"),
                    F.count_if(F.col("reason").isNull()).alias("accepted")))
    return feeds.report_frame(payloads.sparkSession, per_payload, per_row)


def feed_counts(report: DataFrame) -> DataFrame:
    """The extracted series rows of each feed: attempted, accepted, rejected."""
    return _counts(F.col("feed"), report.withColumnRenamed("series_rows", "attempted"), ["attempted", "accepted", "rejected"])


def feed_errors(resolved: DataFrame, feed_series: DataFrame, securities: DataFrame) -> DataFrame:
    """Extracted rows that cannot be written, with their reason, and configured
    series for which there is no extracted row at all ('no_data')."""
    series = _materialized(master.resolve_series(feed_series, securities).withColumnRenamed("series_key", "item"))
    rows = resolved.withColumnRenamed("series_key", "item")
    columns = ["feed", "item", "security_id", "payload_id", "reason"]
    rejected = rows.where(F.col("reason").isNotNull()).select(*columns)
    missing = (series.join(rows.select("feed", "item"), ["feed", "item"], "left_anti")
               .withColumns({"payload_id": F.lit(None).cast("string"), "reason": F.lit("no_data")}).select(*columns))
    return rejected.unionByName(missing)


def collect_feed_prices(prices: DataFrame, payloads: DataFrame, feed_series: DataFrame,
                        securities: DataFrame, cfg: RunConfig) -> RunResult:
    """One feed run: upsert the newest payloads' quotes, then compact the
    run day, even when every feed failed. The days to write are the run day
    and the value days of the quotes (fund and coin pages carry their own
    dates); they are bounded by the calendar and collected."""
    quotes, resolved = feed_quotes(payloads, feed_series, securities, cfg)
    out, compacted = history.compact_and_count(history.upsert_prices(prices, quotes), [cfg.run_date])
    report = feed_report(feeds.newest_payloads(payloads, cfg.as_of).select("feed", "body"), resolved)
    days = sorted({*history_store.collect_days(history.touched_days(quotes)), cfg.run_date})
    return RunResult(out, quotes, report, days, feed_counts(report).unionByName(_deleted("feeds", compacted)),
                     feed_errors(resolved, feed_series, securities))


def collect_all(tables, cfg: RunConfig) -> list[RunResult]:
    """A ticker run and then a feed run on the history that it leaves."""
    tickers = collect_ticker_prices(tables.prices, tables.parameter_log, tables.securities, tables.bars, tables.symbols, cfg)
    return [tickers, collect_feed_prices(tickers.history, tables.payloads, tables.feed_series, tables.securities, cfg)]


# ---------------------------------------------------------------------------
# Whole-table rebuilds
# ---------------------------------------------------------------------------

def rebuild_history_from_quotes(prices: DataFrame, quotes: DataFrame, cfg: RunConfig,
                                days: list) -> DataFrame:
    """All accepted, normalized quotes upserted in one step (the greatest
    ``seq`` wins per key), then every day holding a quote compacted."""
    ready = prepare_quotes(quotes, cfg.positive_sources)
    return history.compact_prices(history.upsert_prices(prices, ready), days)


REBUILD_HISTORY_FROM_QUOTES_SQL = """
WITH q AS (""" + PREPARED_QUOTES_SQL + """),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id, value_ts
        ORDER BY seq DESC, price DESC NULLS LAST, currency DESC NULLS LAST, source DESC NULLS LAST) AS rn
      FROM q) WHERE rn = 1),
u AS (SELECT p.security_id, p.value_ts, p.price, p.currency, p.source FROM prices p
      WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.security_id = p.security_id AND w.value_ts = p.value_ts)
      UNION ALL SELECT security_id, value_ts, price, currency, source FROM w),
days AS (SELECT DISTINCT CAST(value_ts AS DATE) AS d FROM q),
r AS (SELECT *, CAST(value_ts AS DATE) IN (SELECT d FROM days) AS touched,
  row_number() OVER (PARTITION BY security_id, CAST(value_ts AS DATE) ORDER BY price DESC NULLS LAST, value_ts DESC) AS rh,
  row_number() OVER (PARTITION BY security_id, CAST(value_ts AS DATE) ORDER BY price ASC NULLS FIRST, value_ts DESC) AS rl,
  row_number() OVER (PARTITION BY security_id, CAST(value_ts AS DATE) ORDER BY value_ts DESC) AS rt
  FROM u)
SELECT security_id, value_ts, price, currency, source FROM r
WHERE NOT touched OR rh = 1 OR rl = 1 OR rt = 1
"""


_CHANGE = """CASE WHEN o.security_id IS NULL THEN 'added' WHEN n.security_id IS NULL THEN 'removed' ELSE 'changed' END"""
PUBLISH_CHANGES_SQL = """
WITH n AS (SELECT * FROM (""" + REBUILD_HISTORY_FROM_QUOTES_SQL + """) WHERE value_ts >= TIMESTAMP '2023-12-12 16:45:30'),
o AS (SELECT * FROM prices WHERE value_ts >= TIMESTAMP '2023-12-12 16:45:30')
SELECT coalesce(o.security_id, n.security_id) AS security_id, coalesce(o.value_ts, n.value_ts) AS value_ts,
  """ + _CHANGE + """ AS change, n.price, n.currency, n.source
FROM o FULL JOIN n ON o.security_id = n.security_id AND o.value_ts = n.value_ts
WHERE o.security_id IS NULL OR n.security_id IS NULL OR o.price IS DISTINCT FROM n.price
  OR o.currency IS DISTINCT FROM n.currency OR o.source IS DISTINCT FROM n.source
"""


def payload_runs(payloads: DataFrame, feed_series: DataFrame, securities: DataFrame,
                 cfg: RunConfig) -> tuple[DataFrame, DataFrame]:
    """Every payload as one run at its fetch time: (quotes tagged with the
    run order, resolved rows with their verdicts). The run minute is
    ``fetched_at`` floored to the minute."""
    resolved = _materialized(feeds.resolved_feeds(payloads, feed_series, securities, cfg))
    quotes = (feeds.feed_quotes(writable_feed_rows(resolved, cfg), floor_minute("fetched_at"))
              .select("security_id", "value_ts", "price", "currency", "source",
                      ts_to_micros("fetched_at").alias("run_ts"), F.col("payload_id").alias("run_id")))
    return quotes, resolved


def backfill_feed_prices(prices: DataFrame, payloads: DataFrame, feed_series: DataFrame,
                         securities: DataFrame, cfg: RunConfig) -> RunResult:
    """Re-extract every landed payload in fetch order (then payload id),
    each upserting and compacting the days it touches."""
    quotes, resolved = payload_runs(payloads, feed_series, securities, cfg)
    out, days = apply_runs(prices, quotes)
    report = feed_report(payloads, resolved)
    return RunResult(out, quotes, report, history_store.collect_days(days), feed_counts(report), feed_errors(resolved, feed_series, securities))


def quote_runs(quotes: DataFrame, cfg: RunConfig) -> DataFrame:
    """Accepted, normalized quotes tagged with their run (one run per ``seq``)."""
    return (prepare_quotes(quotes, cfg.positive_sources)
            .select("security_id", "value_ts", "price", "currency", "source",
                    F.col("seq").alias("run_ts"), F.lit("").alias("run_id")))
