"""Detect fund and coin pages whose layout drifted from what the extractors
expect.

The page extractors depend on the page structure (the currency header, the
NAV date label, the coin table, the price stamp). The typical structure
is learned from the landed pages of each feed: how often each HTML tag
name occurs on a page of that feed. A page is scored by the share of the
feed's common tags it lacks and the share of its own tags that are rare
for the feed, and checked for the anchors its extractor needs.

Everything is grouped aggregation over exploded tag names; the learned
profile is one row per (feed, tag name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.config import RunConfig
from pricetide.functions.text import html_to_text
from pricetide.operators.extract import (FUND_DATE_PATTERN, STAMP_PATTERN, coin_price_pattern,
                                         fund_price_pattern)

COMMON_SHARE = 0.9   # a tag on at least this share of a feed's pages is common
RARE_SHARE = 0.05    # a tag on at most this share of a feed's pages is rare
DRIFT_LIMIT = 0.3


def page_layout_drift(payloads: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per fund or coin page with a body: tag count, common tags missing,
    rare tags present, whether the extractor anchors are found, a drift
    score in [0, 1] and the verdict ``drifted``."""
    pages = payloads.where(F.col("feed").isin("fund", "coin") & F.col("body").isNotNull())
    text = html_to_text(F.col("body"))
    anchors = (F.when(F.col("feed") == "fund",
                      F.col("_text").rlike(fund_price_pattern(cfg.fund_currency_label))
                      & F.col("_text").rlike(FUND_DATE_PATTERN))
               .otherwise(F.col("_text").rlike(coin_price_pattern(cfg.coin_label_pattern))
                          & F.col("_text").rlike(STAMP_PATTERN)))
    tags = F.array_distinct(F.regexp_extract_all(F.lower("body"), F.lit(r"<([a-z][a-z0-9]*)"), F.lit(1)))
    base = (pages.select("payload_id", "feed", "feed_key", "fetched_at", tags.alias("tags"),
                         text.alias("_text"))
            .select("payload_id", "feed", "feed_key", "fetched_at", "tags",
                    anchors.alias("anchors_ok")))
    n_pages = base.groupBy("feed").agg(F.count(F.lit(1)).alias("n_pages"))
    exploded = base.select("payload_id", "feed", F.explode("tags").alias("tag"))
    profile = (exploded.groupBy("feed", "tag").agg(F.count(F.lit(1)).alias("df"))
               .join(F.broadcast(n_pages), "feed")  # one row per feed
               .withColumn("share", F.col("df") / F.col("n_pages")))
    common = (profile.where(F.col("share") >= COMMON_SHARE).groupBy("feed")
              .agg(F.count(F.lit(1)).alias("n_common")))
    per_page = (exploded.join(profile.select("feed", "tag", "share"), ["feed", "tag"])
                .groupBy("payload_id")
                .agg(F.count_if(F.col("share") >= COMMON_SHARE).alias("common_present"),
                     F.count_if(F.col("share") <= RARE_SHARE).alias("rare_tags")))
    scored = (base.join(per_page, "payload_id", "left").join(F.broadcast(common), "feed", "left")
              .select("payload_id", "feed", "feed_key", "fetched_at",
                      F.size("tags").alias("n_tags"),
                      (F.coalesce("n_common", F.lit(0)) - F.coalesce("common_present", F.lit(0)))
                      .alias("missing_common"),
                      F.coalesce("rare_tags", F.lit(0)).alias("rare_tags"),
                      "anchors_ok", "n_common"))
    missing_share = F.try_divide(F.col("missing_common"), F.col("n_common"))
    rare_share = F.try_divide(F.col("rare_tags"), F.col("n_tags"))
    score = 0.5 * F.coalesce(missing_share, F.lit(0.0)) + 0.5 * F.coalesce(rare_share, F.lit(0.0))
    return (scored.withColumn("drift_score", score.cast("double"))
            .withColumn("drifted", (F.col("drift_score") > DRIFT_LIMIT) | ~F.col("anchors_ok"))
            .drop("n_common"))
