"""Export listings, metric views, distribution sums and sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.numbers import is_usable
from pricetide.functions.times import date_literal, ts_literal

DISTRIBUTION_COLUMNS = ["distribution_id", "security_id", "ex_date", "pay_date", "amount",
                        "currency", "distribution_type"]
METRIC_COLUMNS = ["security_id", "value_ts", "parameter_id", "metric_value", "currency"]


def distribution_history(distributions: DataFrame) -> DataFrame:
    """All distributions, newest ex-date first, then by id."""
    return (distributions.select(*DISTRIBUTION_COLUMNS)
            .orderBy(F.col("ex_date").desc(), F.col("distribution_id").asc()))


DISTRIBUTION_HISTORY_SQL = """
SELECT distribution_id, security_id, ex_date, pay_date, amount, currency, distribution_type
FROM distributions ORDER BY ex_date DESC, distribution_id ASC
"""


def metric_history(metric_values: DataFrame) -> DataFrame:
    """All metric values, newest first, then by security and parameter."""
    return (metric_values.select(*METRIC_COLUMNS)
            .orderBy(F.col("value_ts").desc(), "security_id", "parameter_id"))


METRIC_HISTORY_SQL = """
SELECT security_id, value_ts, parameter_id, metric_value, currency FROM metric_values
ORDER BY value_ts DESC, security_id, parameter_id
"""


def latest_metrics(metric_values: DataFrame) -> DataFrame:
    """Newest value of every metric per security: greatest time, then a
    usable value over NULL or NaN, then the greater value, then the greater
    currency."""
    win = F.max(F.struct("value_ts", is_usable("metric_value").alias("ok"),
                         "metric_value", "currency")).alias("w")
    return (metric_values.groupBy("security_id", "parameter_id").agg(win)
            .select("security_id", "parameter_id", "w.value_ts", "w.metric_value", "w.currency"))


LATEST_METRICS_SQL = """
SELECT security_id, parameter_id, value_ts, metric_value, currency FROM (
  SELECT *, row_number() OVER (PARTITION BY security_id, parameter_id ORDER BY value_ts DESC,
    (metric_value IS NOT NULL AND NOT isnan(metric_value)) DESC, metric_value DESC NULLS LAST,
    currency DESC NULLS LAST) AS rn FROM metric_values) WHERE rn = 1
"""


def trailing_distributions(distributions: DataFrame, run_date: dt.date, months: int = 12) -> DataFrame:
    """Per security and currency, distributions with ex-dates after the
    run date minus ``months`` and on or before it: their count (NULL
    amounts included) and the exact sum of the non-NULL amounts."""
    start = F.add_months(date_literal(run_date), -months)
    return (distributions.where((F.col("ex_date") > start) & (F.col("ex_date") <= date_literal(run_date)))
            .groupBy("security_id", "currency")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("amount").cast("decimal(28,6)").alias("total")))


TRAILING_DISTRIBUTIONS_SQL = """
SELECT security_id, currency, CAST(count(*) AS BIGINT) AS n, CAST(sum(amount) AS DECIMAL(28,6)) AS total
FROM distributions WHERE ex_date > DATE '2024-01-15' AND ex_date <= DATE '2025-01-15'
GROUP BY security_id, currency
"""


def approx_price_quantiles(prices: DataFrame, as_of: dt.datetime, days: int = 30,
                           accuracy: int = 10_000) -> DataFrame:
    """Per security over the ``days`` up to ``as_of``: exact row count and
    approximate median and 90th percentile (Greenwald-Khanna sketches that
    merge map-side; ``accuracy`` bounds the rank error at n/accuracy)."""
    lo = ts_literal(as_of - dt.timedelta(days=days))
    window = prices.where((F.col("value_ts") > lo) & (F.col("value_ts") <= ts_literal(as_of))
                          & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (window.groupBy("security_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("security_id", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def distribution_yield(distributions: DataFrame, prices: DataFrame, as_of: dt.datetime,
                       months: int = 12) -> DataFrame:
    """Trailing distribution yield per security and currency.

    The sums of :func:`trailing_distributions` divided by the security's
    latest usable, positive price at or before ``as_of`` when that price is
    in the same currency (both trimmed and upper-cased); NULL otherwise.
    Prices are reduced to one row per security (map-side) before the join.
    """
    from pricetide.functions.text import clean_currency

    sums = trailing_distributions(distributions, as_of.date(), months)
    latest = (prices.where((F.col("value_ts") <= ts_literal(as_of)) & is_usable("price")
                           & (F.col("price") > 0))
              .groupBy("security_id")
              .agg(F.max(F.struct("value_ts", "price", "currency")).alias("p"))
              .select("security_id", F.col("p.value_ts").alias("price_ts"), F.col("p.price").alias("price"),
                      clean_currency("p.currency").alias("price_currency")))
    same = clean_currency("currency") == F.col("price_currency")
    return (sums.join(latest, "security_id", "left")
            .select("security_id", "currency", "n", "total", "price_ts", "price",
                    F.when(same, F.col("total").cast("double") / F.col("price")).alias("yield")))


DISTRIBUTION_YIELD_SQL = """
WITH s AS (""" + TRAILING_DISTRIBUTIONS_SQL + """),
l AS (SELECT security_id, value_ts AS price_ts, price, nullif(upper(trim(currency)), '') AS price_currency FROM (
  SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY value_ts DESC) AS rn FROM prices
  WHERE value_ts <= TIMESTAMP '2025-01-15 16:45:30' AND price IS NOT NULL AND NOT isnan(price) AND price > 0)
  WHERE rn = 1)
SELECT s.security_id, s.currency, s.n, s.total, l.price_ts, l.price,
  CASE WHEN nullif(upper(trim(s.currency)), '') = l.price_currency THEN CAST(s.total AS DOUBLE) / l.price END AS yield
FROM s LEFT JOIN l ON s.security_id = l.security_id
"""
