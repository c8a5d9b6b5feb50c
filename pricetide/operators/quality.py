"""History checks: rule violations, currency drift, staleness and gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.text import clean_currency
from pricetide.functions.times import date_literal, day_of, ts_literal
from pricetide.operators.parameters import ACTIVE_TICKERS_SQL
from pricetide.schemas import PRICE_COLUMNS

def price_rule_breaks(prices: DataFrame, securities: DataFrame, as_of: dt.datetime,
                      positive_sources) -> DataFrame:
    """Each stored row with the array of rules it breaks.

    Rules: NULL price, NaN price, a time after ``as_of``, a price of zero
    or less from a source that must be positive, an id missing from the
    master, a currency that is not three upper-case ASCII letters.
    """
    known = securities.select("security_id", F.lit(True).alias("_known")).distinct()
    rules = F.array_compact(F.array(
        F.when(F.col("price").isNull(), F.lit("null_price")),
        F.when(F.isnan("price"), F.lit("nan_price")),
        F.when(F.col("value_ts") > ts_literal(as_of), F.lit("future")),
        F.when((F.col("price") <= 0) & F.col("source").isin(list(positive_sources)), F.lit("not_positive")),
        F.when(F.col("_known").isNull(), F.lit("orphan")),
        F.when(F.col("currency").isNotNull() & ~F.col("currency").rlike(r"^[A-Z]{3}\z"),
               F.lit("bad_currency")),
    ))
    return (prices.select(*PRICE_COLUMNS).join(known, "security_id", "left")
            .withColumn("rules", rules).drop("_known"))


def validate_price_history(prices: DataFrame, securities: DataFrame, as_of: dt.datetime,
                           positive_sources) -> DataFrame:
    """One row per stored row and rule it breaks."""
    return (price_rule_breaks(prices, securities, as_of, positive_sources)
            .select("security_id", "value_ts", F.explode("rules").alias("rule")))


def split_history(prices: DataFrame, securities: DataFrame, as_of: dt.datetime,
                  positive_sources) -> tuple[DataFrame, DataFrame]:
    """(rows breaking no rule, quarantined rows with their rules)."""
    checked = price_rule_breaks(prices, securities, as_of, positive_sources)
    clean = checked.where(F.size("rules") == 0).select(*PRICE_COLUMNS)
    return clean, checked.where(F.size("rules") > 0)


VALIDATE_PRICE_HISTORY_SQL = """
SELECT security_id, value_ts, rule FROM (
  SELECT security_id, value_ts, 'null_price' AS rule FROM prices WHERE price IS NULL
  UNION ALL SELECT security_id, value_ts, 'nan_price' FROM prices WHERE isnan(price)
  UNION ALL SELECT security_id, value_ts, 'future' FROM prices WHERE value_ts > TIMESTAMP '2025-01-15 16:45:30'
  UNION ALL SELECT security_id, value_ts, 'not_positive' FROM prices WHERE price <= 0 AND source = 'Valbank Börse'
  UNION ALL SELECT security_id, value_ts, 'orphan' FROM prices WHERE security_id NOT IN (SELECT security_id FROM securities)
  UNION ALL SELECT security_id, value_ts, 'bad_currency' FROM prices
    WHERE currency IS NOT NULL AND NOT regexp_matches(currency, '^[A-Z]{3}$'))
"""


def currency_mismatches(prices: DataFrame, securities: DataFrame) -> DataFrame:
    """Securities with price rows in a currency other than the master's
    (both trimmed and upper-cased; empty counts as NULL)."""
    per_ccy = (prices.select("security_id", clean_currency("currency").alias("price_currency"))
               .where(F.col("price_currency").isNotNull())
               .groupBy("security_id", "price_currency").agg(F.count(F.lit(1)).alias("n_rows")))
    master = (securities.select("security_id", clean_currency("currency").alias("master_currency"))
              .where(F.col("master_currency").isNotNull()))
    return (per_ccy.join(master, "security_id")
            .where(F.col("price_currency") != F.col("master_currency"))
            .select("security_id", "price_currency", "master_currency", "n_rows"))


CURRENCY_MISMATCHES_SQL = r"""
WITH p AS (SELECT security_id, nullif(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS price_currency FROM prices),
m AS (SELECT security_id, nullif(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS master_currency FROM securities)
SELECT p.security_id, p.price_currency, m.master_currency, CAST(count(*) AS BIGINT) AS n_rows
FROM p JOIN m ON p.security_id = m.security_id
WHERE p.price_currency IS NOT NULL AND m.master_currency IS NOT NULL AND p.price_currency <> m.master_currency
GROUP BY 1, 2, 3
"""


def stale_securities(securities: DataFrame, prices: DataFrame, as_of: dt.datetime,
                     stale_days: int = 7) -> DataFrame:
    """Active securities whose newest price is older than ``stale_days``
    before ``as_of``, or that have none. History is reduced to one row per
    security before the join."""
    cutoff = as_of - dt.timedelta(days=stale_days)
    newest = prices.groupBy("security_id").agg(F.max("value_ts").alias("last_ts"))
    return (securities.where(F.col("is_active")).select("security_id", "name")
            .join(newest, "security_id", "left")
            .where(F.col("last_ts").isNull() | (F.col("last_ts") < ts_literal(cutoff)))
            .select("security_id", "name", "last_ts",
                    F.datediff(date_literal(as_of.date()), day_of("last_ts")).alias("days_stale")))


STALE_SECURITIES_SQL = """
SELECT s.security_id, s.name, l.last_ts,
  CAST(DATE '2025-01-15' - CAST(l.last_ts AS DATE) AS INTEGER) AS days_stale
FROM securities s LEFT JOIN (SELECT security_id, max(value_ts) AS last_ts FROM prices GROUP BY 1) l
  ON s.security_id = l.security_id
WHERE s.is_active AND (l.last_ts IS NULL OR l.last_ts < TIMESTAMP '2025-01-08 16:45:30')
"""


def missing_price_days(tickers: DataFrame, prices: DataFrame, first_day: dt.date,
                       last_day: dt.date) -> DataFrame:
    """Weekdays from ``first_day`` to ``last_day`` on which a ticker-fed
    security has no price row (a NULL price counts as present).

    Candidate days come from a per-row date sequence, so the work is linear
    in securities times window days; only the window's days of history are
    read, reduced to distinct (security, day) pairs.
    """
    days = F.explode(F.sequence(date_literal(first_day), date_literal(last_day))).alias("missing_day")
    candidates = (tickers.select("security_id").distinct()
                  .select("security_id", days)
                  .where(~F.dayofweek("missing_day").isin(1, 7)))
    start = dt.datetime.combine(first_day, dt.time())
    end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time())
    present = (prices.where((F.col("value_ts") >= ts_literal(start)) & (F.col("value_ts") < ts_literal(end)))
               .select("security_id", day_of("value_ts").alias("missing_day")).distinct())
    return candidates.join(present, ["security_id", "missing_day"], "left_anti")


MISSING_PRICE_DAYS_SQL = """
WITH t AS (""" + ACTIVE_TICKERS_SQL + """),
d AS (SELECT CAST(g AS DATE) AS missing_day FROM generate_series(DATE '2024-12-16', DATE '2025-01-15', INTERVAL 1 DAY) x(g)
      WHERE isodow(g) <= 5)
SELECT DISTINCT t.security_id, d.missing_day FROM t, d
WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.security_id = t.security_id AND CAST(p.value_ts AS DATE) = d.missing_day)
"""
