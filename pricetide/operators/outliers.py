"""A per-security price model that flags suspicious incoming quotes.

Extraction and feed errors show up as prices far from a security's usual
range: a unit slip (pence read as pounds, a misplaced decimal point), a
number grabbed from the wrong table cell, a zero or a sign flip. The model
learns, per security, the band its prices moved in (approximate
1st, 50th and 99th percentiles) and scores each incoming quote by how far
it lies outside that band, in band widths.

Fitting is one grouped aggregate of quantile sketches over the history,
combined map-side, so a security holding a large share of the rows costs
one sketch, not one task holding its rows. Scoring is a join of the quotes
with one model row per security.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.numbers import is_usable
from pricetide.functions.times import ts_literal

# A quote more than FAR_LIMIT band widths outside the band is 'far'.
FAR_LIMIT = 1.0
# A quote whose ratio to the median exceeds RATIO_LIMIT either way is a
# unit slip ('scale'), for series whose history is positive.
RATIO_LIMIT = 20.0
# Smallest band width, relative to the median, so a flat series does not
# flag every move.
MIN_RELATIVE_WIDTH = 0.1


def fit_price_model(prices: DataFrame, as_of: dt.datetime, days: int | None = None,
                    accuracy: int = 1000) -> DataFrame:
    """Per security: row count, median and the 1st-99th percentile band of
    the usable prices up to ``as_of``: of all history, or of its last ``days``."""
    recent = prices.where((F.col("value_ts") <= ts_literal(as_of)) & is_usable("price"))
    if days is not None:
        recent = recent.where(F.col("value_ts") > ts_literal(as_of - dt.timedelta(days=days)))
    q = F.percentile_approx("price", [0.01, 0.5, 0.99], accuracy)
    return (recent.groupBy("security_id")
            .agg(F.count(F.lit(1)).alias("n_history"), q.alias("q"))
            .select("security_id", "n_history",
                    F.col("q")[0].alias("band_low"), F.col("q")[1].alias("level"),
                    F.col("q")[2].alias("band_high")))


def score_quotes(model: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every quote with its score (band widths outside the band, 0 inside)
    and verdict.

    ``flag`` is 'missing' (NULL or NaN price), 'no_history' (security not
    in the model), 'sign_flip' (zero or opposite sign against a history of
    one sign), 'scale' (ratio to the median beyond the limit, positive
    series), 'far' (score beyond the limit) or NULL for a quote that looks
    normal.
    """
    q = quotes.join(model, "security_id", "left")
    width = F.greatest(F.col("band_high") - F.col("band_low"),
                       F.abs("level") * MIN_RELATIVE_WIDTH, F.lit(1e-9))
    outside = F.greatest(F.col("band_low") - F.col("price"), F.col("price") - F.col("band_high"), F.lit(0.0))
    score = outside / width
    positive = F.col("band_low") > 0
    negative = F.col("band_high") < 0
    ratio = F.try_divide(F.col("price"), F.col("level"))
    flag = (F.when(~is_usable("price"), "missing")
            .when(F.col("level").isNull(), "no_history")
            .when((positive & (F.col("price") <= 0)) | (negative & (F.col("price") >= 0)), "sign_flip")
            .when(positive & ((ratio > RATIO_LIMIT) | (ratio < 1 / RATIO_LIMIT)), "scale")
            .when(score > FAR_LIMIT, "far"))
    return q.select("security_id", "value_ts", "seq", "price", "source", "level",
                    "band_low", "band_high",
                    F.when(is_usable("price") & F.col("level").isNotNull(), score).alias("score"),
                    flag.alias("flag"))
