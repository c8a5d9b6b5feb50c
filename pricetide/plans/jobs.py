"""Named jobs over a table folder.

Every job takes a Spark session and the folder holding the stored tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that write
(history runs, exports, streams) work in a fresh folder below the
session's ``spark.checkpoint.dir`` and return what they read back from
their output, so the result reflects what was actually stored.

Run parameters come from a :class:`~pricetide.config.RunConfig`; the
default one describes the bundled sample tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide import schemas
from pricetide.config import DEFAULT, PARAM_TICKER, RunConfig
from pricetide.operators import (analytics, extract, feeds, history, layout, master, outliers,
                                 parameters, quality, quotes, returns)
from pricetide.plans import collect
from pricetide.plans import export as export_plan
from pricetide.session import ensure_checkpoint_dir, work_dir
from pricetide.sinks import history_store
from pricetide.sinks.json_export import export_json
from pricetide.sources import paths
from pricetide.sources.tables import Tables, table_path
from pricetide.streaming import history as stream_history
from pricetide.streaming import latest as stream_latest


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ---------------------------------------------------------------------------
# Master and parameters
# ---------------------------------------------------------------------------

def active_securities(spark, root, cfg: RunConfig = DEFAULT):
    return master.active_securities(_t(spark, root).securities)


def ambiguous_names(spark, root, cfg: RunConfig = DEFAULT):
    return master.ambiguous_names(_t(spark, root).securities)


def main_security_roots(spark, root, cfg: RunConfig = DEFAULT):
    return master.main_security_roots(_t(spark, root).securities)


def orphan_rows(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return master.orphan_rows(t.securities, {
        "parameter_log": t.parameter_log, "prices": t.prices, "quotes": t.quotes,
        "distributions": t.distributions, "metric_values": t.metric_values})


def resolve_names(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return master.resolve_series(t.feed_series, t.securities)


def unresolved_series(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return master.unresolved_series(t.feed_series, t.securities)


def valid_parameters(spark, root, cfg: RunConfig = DEFAULT):
    return parameters.valid_parameters(_t(spark, root).parameter_log, PARAM_TICKER, cfg.run_date)


def current_parameter(spark, root, cfg: RunConfig = DEFAULT):
    return parameters.current_parameter(_t(spark, root).parameter_log, PARAM_TICKER, cfg.run_date)


def parameter_as_of(spark, root, cfg: RunConfig = DEFAULT):
    return parameters.parameter_as_of(_t(spark, root).parameter_log, cfg.run_date)


def securities_for_source(spark, root, cfg: RunConfig = DEFAULT):
    return parameters.securities_for_source(_t(spark, root).parameter_log, cfg.ticker_source,
                                            cfg.run_date)


def _tickers(t: Tables, cfg: RunConfig) -> DataFrame:
    return parameters.active_tickers(t.parameter_log, t.securities, cfg.ticker_source, cfg.run_date)


def active_tickers(spark, root, cfg: RunConfig = DEFAULT):
    return _tickers(_t(spark, root), cfg)


def parameter_snapshot(spark, root, cfg: RunConfig = DEFAULT):
    return parameters.parameter_snapshot(_t(spark, root).parameter_log)


def parameter_timeline(spark, root, cfg: RunConfig = DEFAULT):
    return parameters.parameter_timeline(_t(spark, root).parameter_log)


def flatten_parameter_log(spark, root, cfg: RunConfig = DEFAULT):
    return parameters.flatten_parameter_log(_t(spark, root).parameter_log)


def ticker_changes(spark, root, cfg: RunConfig = DEFAULT):
    return parameters.ticker_changes(_t(spark, root).parameter_log)


def duplicate_source_rows(spark, root, cfg: RunConfig = DEFAULT):
    return parameters.duplicate_source_rows(_t(spark, root).parameter_log, cfg.run_date)


def expired_tickers(spark, root, cfg: RunConfig = DEFAULT):
    return parameters.expired_tickers(_t(spark, root).parameter_log, cfg.ticker_source, cfg.run_date)


# ---------------------------------------------------------------------------
# History views
# ---------------------------------------------------------------------------

def trailing_prices(spark, root, cfg: RunConfig = DEFAULT):
    return history.trailing_prices(_t(spark, root).prices, cfg.as_of, cfg.trailing_days)


def prices_on_day(spark, root, cfg: RunConfig = DEFAULT):
    return history.prices_on_day(_t(spark, root).prices, cfg.run_date)


def latest_prices(spark, root, cfg: RunConfig = DEFAULT):
    return history.latest_prices(_t(spark, root).prices)


def latest_timestamps(spark, root, cfg: RunConfig = DEFAULT):
    return history.latest_timestamps(_t(spark, root).prices)


def rank_daily_prices(spark, root, cfg: RunConfig = DEFAULT):
    return history.rank_daily_prices(_t(spark, root).prices)


def daily_price_summary(spark, root, cfg: RunConfig = DEFAULT):
    return history.daily_price_summary(_t(spark, root).prices)


def daily_last_returns(spark, root, cfg: RunConfig = DEFAULT):
    return history.daily_last_returns(_t(spark, root).prices)


def year_end_prices(spark, root, cfg: RunConfig = DEFAULT):
    return history.year_end_prices(_t(spark, root).prices, cfg.year_end_cutoff)


def prices_per_source_day(spark, root, cfg: RunConfig = DEFAULT):
    return history.prices_per_source_day(_t(spark, root).prices)


def compaction_report(spark, root, cfg: RunConfig = DEFAULT):
    return history.compaction_report(_t(spark, root).prices)


def dedupe_quotes(spark, root, cfg: RunConfig = DEFAULT):
    return history.dedupe_quotes(_t(spark, root).quotes)


def upsert_prices(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return history.upsert_prices(t.prices, t.quotes)


def daily_high_low_last(spark, root, cfg: RunConfig = DEFAULT):
    return history.compact_prices(history.dedupe_quotes(_t(spark, root).quotes))


def distribution_history(spark, root, cfg: RunConfig = DEFAULT):
    return analytics.distribution_history(_t(spark, root).distributions)


def metric_history(spark, root, cfg: RunConfig = DEFAULT):
    return analytics.metric_history(_t(spark, root).metric_values)


def latest_metrics(spark, root, cfg: RunConfig = DEFAULT):
    return analytics.latest_metrics(_t(spark, root).metric_values)


def trailing_distributions(spark, root, cfg: RunConfig = DEFAULT):
    return analytics.trailing_distributions(_t(spark, root).distributions, cfg.run_date)


def distribution_yield(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return analytics.distribution_yield(t.distributions, t.prices, cfg.as_of)


def approx_price_quantiles(spark, root, cfg: RunConfig = DEFAULT):
    return analytics.approx_price_quantiles(_t(spark, root).prices, cfg.as_of, cfg.quantile_days)


# ---------------------------------------------------------------------------
# Quotes
# ---------------------------------------------------------------------------

def validate_quotes(spark, root, cfg: RunConfig = DEFAULT):
    """All quotes with their verdict; the rejected ones are also written to
    a quarantine folder."""
    checked = quotes.validate_quotes(_t(spark, root).quotes, cfg.positive_sources)
    _, rejected = quotes.split_quotes(_t(spark, root).quotes, cfg.positive_sources)
    rejected.write.mode("overwrite").parquet(f"{work_dir(spark, 'validate_quotes')}/rejected")
    return checked


def normalize_quotes(spark, root, cfg: RunConfig = DEFAULT):
    return quotes.normalize_quotes(_t(spark, root).quotes)


def late_quotes(spark, root, cfg: RunConfig = DEFAULT):
    return quotes.late_quotes(_t(spark, root).quotes)


def approx_distinct_securities_per_day(spark, root, cfg: RunConfig = DEFAULT):
    return quotes.approx_distinct_securities_per_day(_t(spark, root).quotes)


# ---------------------------------------------------------------------------
# Checks
# ---------------------------------------------------------------------------

def validate_price_history(spark, root, cfg: RunConfig = DEFAULT):
    """Rule violations of the stored history; the breaking rows are also
    written to a quarantine folder apart from the clean history."""
    t = _t(spark, root)
    _, quarantined = quality.split_history(t.prices, t.securities, cfg.as_of, cfg.positive_sources)
    quarantined.write.mode("overwrite").parquet(f"{work_dir(spark, 'validate_price_history')}/quarantine")
    return quality.validate_price_history(t.prices, t.securities, cfg.as_of, cfg.positive_sources)


def currency_mismatches(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return quality.currency_mismatches(t.prices, t.securities)


def stale_securities(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return quality.stale_securities(t.securities, t.prices, cfg.as_of, cfg.stale_days)


def missing_price_days(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    first = cfg.run_date - dt.timedelta(days=cfg.missing_days_window)
    return quality.missing_price_days(_tickers(t, cfg), t.prices, first, cfg.run_date)


# ---------------------------------------------------------------------------
# Extraction and feeds
# ---------------------------------------------------------------------------

def extract_rss_rates(spark, root, cfg: RunConfig = DEFAULT):
    return extract.extract_rss_rates(_t(spark, root).payloads, cfg.rss_rate_name)


def extract_tenor_rates(spark, root, cfg: RunConfig = DEFAULT):
    return extract.extract_tenor_rates(_t(spark, root).payloads, cfg.tenor_product, cfg.tenors)


def extract_json_quotes(spark, root, cfg: RunConfig = DEFAULT):
    return extract.extract_json_quotes(_t(spark, root).payloads)


def html_to_text(spark, root, cfg: RunConfig = DEFAULT):
    return extract.page_text(_t(spark, root).payloads)


def extract_fund_navs(spark, root, cfg: RunConfig = DEFAULT):
    return extract.extract_fund_navs(_t(spark, root).payloads, cfg.fund_currency_label)


def extract_coin_prices(spark, root, cfg: RunConfig = DEFAULT):
    return extract.extract_coin_prices(_t(spark, root).payloads, cfg.coin_label_pattern)


def tenor_curve(spark, root, cfg: RunConfig = DEFAULT):
    return extract.tenor_curve(_t(spark, root).payloads, cfg.tenor_product, cfg.tenors)


def last_close(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return extract.last_close(_tickers(t, cfg), t.bars, t.symbols, cfg.as_of, cfg.bar_window_days)


def ticker_bar_coverage(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return extract.ticker_bar_coverage(_tickers(t, cfg), t.bars, cfg.as_of, cfg.bar_window_days)


def combine_feeds(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return feeds.combine_feeds(t.payloads, t.feed_series, cfg)


def run_report(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return feeds.run_report(t.payloads, t.feed_series, t.securities, cfg)


def extraction_errors(spark, root, cfg: RunConfig = DEFAULT):
    """The quarantined extracted rows; written apart from the accepted rows."""
    t = _t(spark, root)
    resolved = feeds.resolved_feeds(t.payloads, t.feed_series, t.securities, cfg)
    out = work_dir(spark, "extraction_errors")
    (resolved.withColumn("_ok", F.col("reason").isNull()).write.mode("overwrite")
     .partitionBy("_ok").parquet(out))
    schema = T.StructType([*resolved.schema.fields, T.StructField("_ok", T.BooleanType())])
    return (spark.read.schema(schema).parquet(out).where(~F.col("_ok"))
            .select("payload_id", "feed", "series_key", "fetched_at", "reason"))


def feed_health(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return feeds.feed_health(t.payloads, t.feed_series, t.securities, cfg)


def feed_series_history(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return feeds.feed_series_history(t.payloads, t.feed_series, t.securities, cfg)


def feed_staleness(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return feeds.feed_staleness(t.payloads, t.feed_series, t.securities, cfg)


def quote_arrival_lag(spark, root, cfg: RunConfig = DEFAULT):
    return quotes.quote_arrival_lag(_t(spark, root).quotes)


def dedupe_payloads(spark, root, cfg: RunConfig = DEFAULT):
    return feeds.dedupe_payloads(_t(spark, root).payloads)


# ---------------------------------------------------------------------------
# Runs that write the history
# ---------------------------------------------------------------------------

def write_prices(spark, root, cfg: RunConfig = DEFAULT):
    """Store the history by day, upsert the quotes and replace only the
    days the quotes touch; returns the stored history read back."""
    store = f"{work_dir(spark, 'write_prices')}/history"
    t = _t(spark, root)
    history_store.init_store(t.prices, store)
    upserted = history.upsert_prices(history_store.read_store(spark, store), t.quotes)
    days = history_store.collect_days(history.touched_days(t.quotes))
    history_store.write_days(upserted, store, days)
    return history_store.read_store(spark, store).select(*schemas.PRICE_COLUMNS)


def _store_compacted(prices: DataFrame, days: list[dt.date] | None, folder: str) -> DataFrame:
    """Compact the given days (all if None), write those that lost rows below
    ``folder/history`` and the rows deleted per day to ``folder/deleted``."""
    compacted, counts = history.compact_and_count(prices, days)
    counts.coalesce(1).write.mode("overwrite").parquet(f"{folder}/deleted")
    lost = counts.sparkSession.read.parquet(f"{folder}/deleted").where("deleted > 0")
    history_store.write_days(compacted, f"{folder}/history", history_store.collect_days(lost.select("value_day")))
    return history_store.rewritten_history(prices, f"{folder}/history")


def compact_prices(spark, root, cfg: RunConfig = DEFAULT, folder: str | None = None):
    """Compact the run day of the stored history and write that day."""
    return _store_compacted(_t(spark, root).prices, [cfg.run_date], folder or work_dir(spark, "compact_prices"))


def compact_backfill(spark, root, cfg: RunConfig = DEFAULT, folder: str | None = None):
    """Compact every day; only days that lost rows are written."""
    return _store_compacted(_t(spark, root).prices, None, folder or work_dir(spark, "compact_backfill"))


def rebuild_history_from_quotes(spark, root, cfg: RunConfig = DEFAULT):
    store = f"{work_dir(spark, 'rebuild_history_from_quotes')}/history"
    t = _t(spark, root)
    days = history_store.collect_days(history.touched_days(quotes.prepare_quotes(t.quotes, cfg.positive_sources)))
    history_store.write_days(collect.rebuild_history_from_quotes(t.prices, t.quotes, cfg, days), store, days)
    return history_store.rewritten_history(t.prices, store)


def collect_ticker_prices(spark, root, cfg: RunConfig = DEFAULT, folder: str | None = None):
    """One ticker run. The changed day, the counts and the tickers that could
    not be priced stay below ``folder`` (``history``, ``counts``, ``errors``)."""
    t = _t(spark, root)
    run = collect.collect_ticker_prices(t.prices, t.parameter_log, t.securities, t.bars, t.symbols, cfg)
    return collect.store_run(t.prices, run, folder or work_dir(spark, "collect_ticker_prices"))


def backfill_ticker_prices(spark, root, cfg: RunConfig = DEFAULT, folder: str | None = None):
    """Days that missed ticker runs left without a price, filled from the bars
    and stored like :func:`collect_ticker_prices`."""
    t = _t(spark, root)
    run = collect.backfill_ticker_prices(t.prices, t.parameter_log, t.securities, t.bars, t.symbols, cfg)
    return collect.store_run(t.prices, run, folder or work_dir(spark, "backfill_ticker_prices"))


def collect_feed_prices(spark, root, cfg: RunConfig = DEFAULT, folder: str | None = None):
    """One feed run, stored like :func:`collect_ticker_prices`."""
    t = _t(spark, root)
    run = collect.collect_feed_prices(t.prices, t.payloads, t.feed_series, t.securities, cfg)
    return collect.store_run(t.prices, run, folder or work_dir(spark, "collect_feed_prices"))


def backfill_feed_prices(spark, root, cfg: RunConfig = DEFAULT, folder: str | None = None):
    """Every landed payload as a run of its own, stored like :func:`collect_ticker_prices`."""
    t = _t(spark, root)
    run = collect.backfill_feed_prices(t.prices, t.payloads, t.feed_series, t.securities, cfg)
    return collect.store_run(t.prices, run, folder or work_dir(spark, "backfill_feed_prices"))


def collection_errors(spark, root, cfg: RunConfig = DEFAULT, folder: str | None = None):
    """What a ticker run and then a feed run could not price, with the reason."""
    t = _t(spark, root)
    folder = folder or work_dir(spark, "collection_errors")
    collect.store_run(t.prices, collect.collect_all(t, cfg), folder)
    return spark.read.schema(collect.ERROR_COLUMNS).parquet(f"{folder}/errors")


def collect_and_export(spark, root, cfg: RunConfig = DEFAULT, folder: str | None = None):
    """A whole run: tickers, then feeds, then the export of the new history.
    Returns the stored counts of each part; changed days, errors and the
    exported datasets stay below ``folder`` too."""
    t = _t(spark, root)
    folder = folder or work_dir(spark, "collect_and_export")
    prices = collect.store_run(t.prices, collect.collect_all(t, cfg), folder)
    datasets = export_plan.bundle_datasets(t.securities, prices, t.distributions, t.metric_values, t.parameter_log, cfg)
    exported = export_plan.export_bundle(datasets, f"{folder}/export")
    (exported.select(F.lit("export").alias("part"), F.col("dataset").alias("measure"), F.col("rows").alias("n"))
     .coalesce(1).write.mode("append").parquet(f"{folder}/counts"))
    return spark.read.parquet(f"{folder}/counts")


# ---------------------------------------------------------------------------
# Export
# ---------------------------------------------------------------------------

def export_json_records(spark, root, cfg: RunConfig = DEFAULT):
    """Encode the distribution listing as published JSON, write it and
    return each record read back from the written files."""
    out = f"{work_dir(spark, 'export_json')}/distributions"
    export_json(analytics.distribution_history(_t(spark, root).distributions), out)
    text = spark.read.text(out)
    return text.select(F.get_json_object("value", "$.DistributionID").cast("long").alias("distribution_id"),
                       F.col("value").alias("json"))


def export_bundle(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    datasets = export_plan.bundle_datasets(t.securities, t.prices, t.distributions,
                                           t.metric_values, t.parameter_log, cfg)
    return export_plan.export_bundle(datasets, work_dir(spark, "export_bundle"))


def export_json_files(spark, root, cfg: RunConfig = DEFAULT, folder: str | None = None):
    """Publish each export dataset as one file with one JSON array, then read the
    files back. The records written per file stay in ``folder/counts``."""
    t = _t(spark, root)
    folder = folder or work_dir(spark, "export_json_files")
    datasets = export_plan.bundle_datasets(t.securities, t.prices, t.distributions,
                                           t.metric_values, t.parameter_log, cfg)
    export_plan.export_bundle(datasets, folder, single_file=True).coalesce(1).write.mode("overwrite").parquet(f"{folder}/counts")
    return export_plan.published_records(spark, folder, list(datasets))


# ---------------------------------------------------------------------------
# Streams (each run to completion with an available-now trigger)
# ---------------------------------------------------------------------------

def _stream(spark: SparkSession, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stored table read as a stream: a folder dataset is read as it
    grows; a single file is picked out of the table folder by name."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, table)
    if paths.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def stream_prices(spark, root, cfg: RunConfig = DEFAULT):
    base, prices = work_dir(spark, "stream_prices"), _t(spark, root).prices
    q = stream_history.stream_prices(_stream(spark, root, "quotes"), prices, f"{base}/history", f"{base}/checkpoint", cfg)
    q.awaitTermination()
    return stream_history.streamed_history(prices, f"{base}/history")


def stream_feed_payloads(spark, root, cfg: RunConfig = DEFAULT):
    base, t = work_dir(spark, "stream_feed_payloads"), _t(spark, root)
    q = stream_history.stream_feed_payloads(_stream(spark, root, "payloads"), t.prices, f"{base}/history",
                                            f"{base}/checkpoint", t.feed_series, t.securities, cfg)
    q.awaitTermination()
    return stream_history.streamed_history(t.prices, f"{base}/history")


def stream_latest_prices(spark, root, cfg: RunConfig = DEFAULT):
    base = work_dir(spark, "stream_latest_prices")
    q = stream_latest.stream_latest_prices(_stream(spark, root, "quotes"), f"{base}/result",
                                           f"{base}/checkpoint", cfg)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/result")


def stream_last_close(spark, root, cfg: RunConfig = DEFAULT):
    base = work_dir(spark, "stream_last_close")
    q = stream_latest.stream_last_close(_stream(spark, root, "bars"), f"{base}/result",
                                        f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/result")


def stream_run_report(spark, root, cfg: RunConfig = DEFAULT):
    base = work_dir(spark, "stream_run_report")
    t = _t(spark, root)
    q = stream_latest.stream_run_report(_stream(spark, root, "payloads"), f"{base}/result",
                                        f"{base}/checkpoint", t.feed_series, t.securities, cfg)
    q.awaitTermination()
    return stream_latest.report_from_counts(spark.read.parquet(f"{base}/result"))


# ---------------------------------------------------------------------------
# Returns and overview
# ---------------------------------------------------------------------------

def daily_returns_by_currency(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return returns.daily_returns_by_currency(history.upsert_prices(t.prices, t.quotes))


def total_returns(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return returns.total_returns(t.prices, t.distributions, cfg.year_ago, cfg.as_of)


def published_overview(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return returns.published_overview(t.securities, t.parameter_log, t.prices, cfg.as_of)


def adjusted_prices(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return returns.adjusted_prices(t.prices, t.distributions)


def mortgage_spreads(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    return returns.mortgage_spreads(t.prices, master.resolve_series(t.feed_series, t.securities), cfg.rss_rate_name)


def risk_figures(spark, root, cfg: RunConfig = DEFAULT):
    return returns.risk_figures(_t(spark, root).prices, cfg.year_ago, cfg.as_of)


def publish_changes(spark, root, cfg: RunConfig = DEFAULT, folder: str | None = None):
    """Apply all quotes and publish what changed in the price export, as JSON
    below ``folder/price_changes``. Only the days that quotes touch are compared."""
    t = _t(spark, root)
    days = history_store.collect_days(history.touched_days(quotes.prepare_quotes(t.quotes, cfg.positive_sources)))
    rebuilt = collect.rebuild_history_from_quotes(t.prices, t.quotes, cfg, days)
    old, new = (history.trailing_prices(history.on_days(df, days), cfg.as_of, cfg.trailing_days) for df in (t.prices, rebuilt))
    ensure_checkpoint_dir(spark)
    changes = returns.price_changes(old, new).checkpoint()
    export_json(changes, f"{folder or work_dir(spark, 'publish_changes')}/price_changes")
    return changes


# ---------------------------------------------------------------------------
# Learned checks
# ---------------------------------------------------------------------------

def price_outlier_model(spark, root, cfg: RunConfig = DEFAULT):
    t = _t(spark, root)
    model = outliers.fit_price_model(t.prices, cfg.as_of)
    return outliers.score_quotes(model, t.quotes)


def page_layout_drift(spark, root, cfg: RunConfig = DEFAULT):
    return layout.page_layout_drift(_t(spark, root).payloads, cfg)
