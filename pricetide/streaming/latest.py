"""Stateful streaming aggregates kept in the state store.

Each is a ``groupBy`` with ``max(struct(...))`` or sums, so Spark keeps one
row per key in the checkpointed state store: a late row with an older time
never replaces a newer one, repeated rows change nothing and any split
into micro-batches gives the same result. After each micro-batch the
whole current result is written to a Parquet folder (complete mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.config import RunConfig
from pricetide.functions.numbers import is_usable
from pricetide.operators import feeds
from pricetide.operators.quotes import PREPARED_QUOTES_SQL, prepare_quotes


def _result_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _start(agg: DataFrame, path: str, checkpoint: str, available_now: bool):
    writer = (agg.writeStream.outputMode("complete").foreachBatch(_result_writer(path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_quotes(quotes: DataFrame, cfg: RunConfig) -> DataFrame:
    """Newest accepted quote per security (greatest value time, then seq,
    price, currency and source); works on a stream or a table."""
    newest = F.max(F.struct("value_ts", "seq", "price", "currency", "source")).alias("q")
    return (prepare_quotes(quotes, cfg.positive_sources).groupBy("security_id").agg(newest)
            .select("security_id", "q.value_ts", "q.price", "q.currency", "q.source", "q.seq"))


LATEST_QUOTES_SQL = """
SELECT security_id, value_ts, price, currency, source, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY value_ts DESC, seq DESC,
    price DESC NULLS LAST, currency DESC NULLS LAST, source DESC NULLS LAST) AS rn
  FROM (""" + PREPARED_QUOTES_SQL + """)) WHERE rn = 1
"""


def stream_latest_prices(quote_stream: DataFrame, path: str, checkpoint: str, cfg: RunConfig,
                         available_now: bool = True):
    return _start(latest_quotes(quote_stream, cfg), path, checkpoint, available_now)


def latest_closes(bars: DataFrame) -> DataFrame:
    """Newest bar per symbol and interval; among equal times a usable close
    beats NULL or NaN, then the larger close."""
    newest = F.max(F.struct("bar_ts", is_usable("close").alias("ok"), "close")).alias("b")
    return (bars.groupBy("symbol", "bar_interval").agg(newest)
            .select("symbol", "bar_interval", "b.bar_ts", "b.close"))


LATEST_CLOSES_SQL = """
SELECT symbol, bar_interval, bar_ts, close FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_interval ORDER BY bar_ts DESC,
    (close IS NOT NULL AND NOT isnan(close)) DESC, close DESC NULLS LAST) AS rn FROM bars)
WHERE rn = 1
"""


def stream_last_close(bar_stream: DataFrame, path: str, checkpoint: str,
                      available_now: bool = True):
    return _start(latest_closes(bar_stream), path, checkpoint, available_now)


def feed_counts(payloads: DataFrame, feed_series: DataFrame, securities: DataFrame,
                cfg: RunConfig) -> DataFrame:
    """Running per-feed counts over payloads (stream or table): one count
    row per payload and one per extracted row, summed per feed."""
    per_payload = payloads.select(
        "feed", F.lit(1).alias("payloads"), F.col("body").isNull().cast("int").alias("null_bodies"),
        F.lit(0).alias("series_rows"), F.lit(0).alias("accepted"))
    per_row = feeds.resolved_feeds(payloads, feed_series, securities, cfg).select(
        "feed", F.lit(0).alias("payloads"), F.lit(0).alias("null_bodies"),
        F.lit(1).alias("series_rows"), F.col("reason").isNull().cast("int").alias("accepted"))
    return (per_payload.unionByName(per_row).groupBy("feed")
            .agg(*[F.sum(c).cast("long").alias(c)
                   for c in ("payloads", "null_bodies", "series_rows", "accepted")]))


def stream_run_report(payload_stream: DataFrame, path: str, checkpoint: str,
                      feed_series: DataFrame, securities: DataFrame, cfg: RunConfig,
                      available_now: bool = True):
    return _start(feed_counts(payload_stream, feed_series, securities, cfg), path, checkpoint,
                  available_now)


def report_from_counts(counts: DataFrame) -> DataFrame:
    """Zero-filled report over the fixed feed list from a counts result."""
    per_payload = counts.select("feed", "payloads", "null_bodies")
    per_row = counts.select("feed", "series_rows", "accepted")
    return feeds.report_frame(counts.sparkSession, per_payload, per_row)
