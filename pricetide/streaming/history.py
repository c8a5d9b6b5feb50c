"""Keep the history upserted and compacted from a stream.

The stored prices stay as they are. The stream writes two things below its own
history folder, both partitioned by value day: the accepted quotes of all runs
(``quotes``), which are only ever added to, and each touched day's compacted
rows (``prices``), which take the place of that day's stored ones.

A micro-batch adds its quotes and rebuilds the days they touch from the stored
prices and all quotes of these days, in run order. The result therefore does
not depend on how runs are split over batches or on the order they arrive in.
Adding the same quotes again changes nothing, so a batch that is repeated after
a crash, wherever it stopped, ends in the same state. No watermark is needed and
no late row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.config import RunConfig
from pricetide.operators.history import DAY, on_days, with_value_day
from pricetide.operators.runs import apply_runs
from pricetide.plans import collect
from pricetide.session import ensure_checkpoint_dir
from pricetide.sinks.history_store import collect_days, rewritten_history, write_days


def streamed_history(prices: DataFrame, location: str) -> DataFrame:
    """The stored prices with the days that the stream has rebuilt."""
    return rewritten_history(prices, f"{location}/prices")


def apply_batch(prices: DataFrame, location: str, runs: DataFrame) -> None:
    """Apply one micro-batch of runs (price columns, ``run_ts``, ``run_id``)."""
    ensure_checkpoint_dir(runs.sparkSession)
    added = with_value_day(runs).checkpoint()
    days = collect_days(added.select(DAY))
    if not days:
        return
    added.write.mode("append").partitionBy(DAY).parquet(f"{location}/quotes")
    quotes = on_days(runs.sparkSession.read.schema(added.schema).parquet(f"{location}/quotes"), days)
    rebuilt, _ = apply_runs(on_days(prices, days), quotes.select(*added.columns).drop(DAY))
    write_days(rebuilt, f"{location}/prices", days)


def _start(stream: DataFrame, apply, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_prices(quote_stream: DataFrame, prices: DataFrame, location: str, checkpoint: str, cfg: RunConfig,
                  available_now: bool = True):
    """Start the stream that applies quotes (one run per ``seq``) on top of
    ``prices``; returns the streaming query."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_batch(prices, location, collect.quote_runs(batch, cfg))
    return _start(quote_stream, apply, checkpoint, available_now)


def stream_feed_payloads(payload_stream: DataFrame, prices: DataFrame, location: str, checkpoint: str,
                         feed_series: DataFrame, securities: DataFrame, cfg: RunConfig,
                         available_now: bool = True):
    """Start the stream that extracts and applies landed payloads (one run per
    payload). Rows that cannot be written go to ``errors`` in the history
    folder, with their reason."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        quotes, resolved = collect.payload_runs(batch, feed_series, securities, cfg)
        (resolved.where(F.col("reason").isNotNull()).select("payload_id", "feed", "series_key", "fetched_at", "reason")
         .write.mode("overwrite").parquet(f"{location}/errors/batch={batch_id}"))
        apply_batch(prices, location, quotes)
    return _start(payload_stream, apply, checkpoint, available_now)
