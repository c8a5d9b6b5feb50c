"""Feed extraction as one table: stacking, name resolution, reporting and
quarantine of the rows extracted from landed payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.config import FEEDS, RunConfig
from pricetide.functions.numbers import is_usable
from pricetide.functions.times import day_of, floor_minute, ts_literal
from pricetide.operators import extract
from pricetide.operators.common import broadcast_if_small
from pricetide.operators.master import name_ids

COMBINED_COLUMNS = ["payload_id", "feed", "series_key", "fetched_at", "price", "value_ts",
                    "error", "name", "currency", "source"]


def extract_all(payloads: DataFrame, feed_series: DataFrame, cfg: RunConfig) -> DataFrame:
    """Rows of every extractor in the ``extracted`` shape, stacked.

    Each extractor reads its payloads once; RSS payloads give a row for every
    configured rate name. ``value_ts`` is NULL where the
    extractor has no page time.
    """
    null_ts = F.lit(None).cast("timestamp_ntz")
    frames = [extract.extract_rss_series(payloads, feed_series.where(F.col("feed") == "rss"))
              .select(*extract.RATE_COLUMNS, null_ts.alias("value_ts")).withColumn("feed", F.lit("rss"))]
    frames.append(extract.extract_tenor_rates(payloads, cfg.tenor_product, cfg.tenors)
                  .select(*extract.RATE_COLUMNS, null_ts.alias("value_ts")).withColumn("feed", F.lit("tenor")))
    frames.append(extract.extract_json_quotes(payloads)
                  .select(*extract.RATE_COLUMNS, null_ts.alias("value_ts")).withColumn("feed", F.lit("quote")))
    frames.append(extract.extract_fund_navs(payloads, cfg.fund_currency_label)
                  .withColumn("feed", F.lit("fund")))
    frames.append(extract.extract_coin_prices(payloads, cfg.coin_label_pattern)
                  .withColumn("feed", F.lit("coin")))
    cols = ["payload_id", "feed", "series_key", "fetched_at", "price", "value_ts", "error"]
    out = frames[0].select(*cols)
    for f in frames[1:]:
        out = out.unionByName(f.select(*cols))
    return out


def combine_feeds(payloads: DataFrame, feed_series: DataFrame, cfg: RunConfig) -> DataFrame:
    """All extracted rows with the name, currency and source label of their
    series, matched on (feed, series_key) exactly; no match leaves the three
    NULL. Rows are never dropped or merged. The series table is
    configuration, broadcast after a size check."""
    series = broadcast_if_small(feed_series.select("feed", "series_key", "name", "currency", "source")
                                .dropDuplicates(["feed", "series_key"]))
    return (extract_all(payloads, feed_series, cfg)
            .join(series, ["feed", "series_key"], "left")
            .select(*COMBINED_COLUMNS))


def resolved_feeds(payloads: DataFrame, feed_series: DataFrame, securities: DataFrame,
                   cfg: RunConfig) -> DataFrame:
    """Combined rows with ``security_id`` by exact name and the acceptance
    verdict: ``reason`` is NULL for a row that may be written, else
    'null_body', 'extract_error', 'unknown_name', 'missing_price' or
    'not_positive' (fund or coin price of zero or less), the first that
    applies."""
    rows = combine_feeds(payloads, feed_series, cfg)
    ids = name_ids(securities, feed_series)
    resolved = rows.join(broadcast_if_small(ids), "name", "left")
    reason = (F.when(F.col("error") == "null_body", F.lit("null_body"))
              .when(F.col("error").isNotNull(), F.lit("extract_error"))
              .when(F.col("security_id").isNull(), F.lit("unknown_name"))
              .when(~is_usable("price"), F.lit("missing_price"))
              .when(F.col("feed").isin(list(cfg.positive_feeds)) & (F.col("price") <= 0),
                    F.lit("not_positive")))
    return resolved.withColumn("reason", reason)


def run_report(payloads: DataFrame, feed_series: DataFrame, securities: DataFrame,
               cfg: RunConfig) -> DataFrame:
    """Per feed: payloads, NULL bodies, extracted series rows, accepted and
    rejected rows. Every feed appears, with zero counts when it had none."""
    spark = payloads.sparkSession
    per_payload = (payloads.groupBy("feed")
                   .agg(F.count(F.lit(1)).alias("payloads"),
                        F.count_if(F.col("body").isNull()).alias("null_bodies")))
    per_row = (resolved_feeds(payloads, feed_series, securities, cfg)
               .groupBy("feed")
               .agg(F.count(F.lit(1)).alias("series_rows"),
                    F.count_if(F.col("reason").isNull()).alias("accepted")))
    return report_frame(spark, per_payload, per_row)


def report_frame(spark, per_payload: DataFrame, per_row: DataFrame) -> DataFrame:
    """Join per-feed counts onto the fixed feed list, zero-filled."""
    feeds = spark.createDataFrame([(f, i) for i, f in enumerate(FEEDS)], "feed string, _ord int")
    zero = F.lit(0).cast("long")
    out = (feeds.join(per_payload, "feed", "left").join(per_row, "feed", "left")
           .select("feed", "_ord",
                   F.coalesce("payloads", zero).alias("payloads"),
                   F.coalesce("null_bodies", zero).alias("null_bodies"),
                   F.coalesce("series_rows", zero).alias("series_rows"),
                   F.coalesce("accepted", zero).alias("accepted")))
    return (out.withColumn("rejected", F.col("series_rows") - F.col("accepted"))
            .orderBy("_ord").drop("_ord"))


def extraction_errors(payloads: DataFrame, feed_series: DataFrame, securities: DataFrame,
                      cfg: RunConfig) -> DataFrame:
    """The quarantine: every extracted row that cannot be written, with its
    reason."""
    return (resolved_feeds(payloads, feed_series, securities, cfg)
            .where(F.col("reason").isNotNull())
            .select("payload_id", "feed", "series_key", "fetched_at", "reason"))


def feed_health(payloads: DataFrame, feed_series: DataFrame, securities: DataFrame,
                cfg: RunConfig) -> DataFrame:
    """Per feed and fetch day: payloads, NULL bodies, payloads with at least
    one quarantined row and accepted rows."""
    per_payload = (resolved_feeds(payloads, feed_series, securities, cfg)
                   .groupBy("payload_id")
                   .agg(F.count_if(F.col("reason").isNotNull()).alias("bad"),
                        F.count_if(F.col("reason").isNull()).alias("good")))
    return (payloads.select("payload_id", "feed", "fetched_at", F.col("body").isNull().alias("nb"))
            .join(per_payload, "payload_id", "left")
            .groupBy("feed", day_of("fetched_at").alias("fetch_day"))
            .agg(F.count(F.lit(1)).alias("payloads"),
                 F.count_if("nb").alias("null_bodies"),
                 F.count_if(F.coalesce(F.col("bad"), F.lit(0)) > 0).alias("failed_payloads"),
                 F.coalesce(F.sum("good"), F.lit(0)).cast("long").alias("accepted_rows")))


def feed_quotes(resolved: DataFrame, run_minute: Column) -> DataFrame:
    """Accepted rows as quotes: page time for fund and coin, else
    ``run_minute``."""
    return (resolved.where(F.col("reason").isNull())
            .select("security_id",
                    F.coalesce(F.col("value_ts"), run_minute).alias("value_ts"),
                    "price", "currency", "source", "payload_id", "fetched_at"))


def feed_series_history(payloads: DataFrame, feed_series: DataFrame, securities: DataFrame,
                        cfg: RunConfig) -> DataFrame:
    """Each fed security's value per value time over all landed payloads:
    the latest fetch wins (ties: greater price, then greater payload id);
    ``n_fetches`` counts the accepted rows with that key."""
    q = feed_quotes(resolved_feeds(payloads, feed_series, securities, cfg),
                    floor_minute("fetched_at"))
    win = F.max(F.struct("fetched_at", "price", "payload_id", "currency", "source")).alias("w")
    return (q.groupBy("security_id", "value_ts")
            .agg(win, F.count(F.lit(1)).alias("n_fetches"))
            .select("security_id", "value_ts", "w.price", "w.currency", "w.source", "n_fetches"))


def newest_payloads(payloads: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per (feed, feed_key), the payload with the greatest ``fetched_at`` at
    or before ``as_of`` (ties: greatest payload id). The body travels in the
    aggregate, which combines map-side, so no join back is needed."""
    newest = F.max(F.struct("fetched_at", "payload_id", "body")).alias("p")
    return (payloads.where(F.col("fetched_at") <= ts_literal(as_of))
            .groupBy("feed", "feed_key").agg(newest)
            .select("p.payload_id", "feed", "feed_key", "p.fetched_at", "p.body"))


def dedupe_payloads(payloads: DataFrame) -> DataFrame:
    """Collapse responses landed more than once: equal feed, key, fetch time
    and body (two NULL bodies are equal). The smallest payload id names the
    group; ``n_copies`` counts it."""
    return (payloads.groupBy("feed", "feed_key", "fetched_at", "body")
            .agg(F.min("payload_id").alias("payload_id"), F.count(F.lit(1)).alias("n_copies"))
            .select("payload_id", "feed", "feed_key", "fetched_at", "body", "n_copies"))


DEDUPE_PAYLOADS_SQL = """
SELECT min(payload_id) AS payload_id, feed, feed_key, fetched_at, body, CAST(count(*) AS BIGINT) AS n_copies
FROM payloads GROUP BY feed, feed_key, fetched_at, body
"""


def feed_staleness(payloads: DataFrame, feed_series: DataFrame, securities: DataFrame,
                   cfg: RunConfig) -> DataFrame:
    """Per configured series: its security, the newest writable value time
    and fetch time over all landed payloads, and the age in days of the
    newest value at ``as_of`` (NULL when the series never yielded a row).

    Accepted rows are first reduced to one row per (feed, series) with an
    aggregate that combines map-side, then joined onto the configuration.
    """
    newest = (resolved_feeds(payloads, feed_series, securities, cfg)
              .where(F.col("reason").isNull())
              .select("feed", "series_key",
                      F.coalesce("value_ts", floor_minute("fetched_at")).alias("value_ts"),
                      "fetched_at")
              .groupBy("feed", "series_key")
              .agg(F.max("value_ts").alias("last_value_ts"), F.max("fetched_at").alias("last_fetched_at")))
    series = master_series(feed_series, securities)
    return (series.join(newest, ["feed", "series_key"], "left")
            .select("feed", "series_key", "name", "security_id", "last_value_ts", "last_fetched_at",
                    F.datediff(F.lit(cfg.run_date.isoformat()).cast("date"),
                               day_of("last_value_ts")).alias("age_days")))


def master_series(feed_series: DataFrame, securities: DataFrame) -> DataFrame:
    """Configured series with their resolved security ids."""
    from pricetide.operators.master import resolve_series

    return resolve_series(feed_series, securities)
