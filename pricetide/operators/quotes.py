"""Quote checks before a write: validation, currency normalization, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.numbers import is_missing
from pricetide.functions.text import normalize_currency
from pricetide.functions.times import day_of, micros_to_ts
from pricetide.schemas import QUOTE_COLUMNS


def rejection_reason(positive_sources) -> Column:
    """'missing_price' for a NULL or NaN price, else 'not_positive' for a
    price of zero or less from a source that must be positive (fund and
    coin pages), else NULL. Rates may be zero or negative."""
    return (F.when(is_missing("price"), F.lit("missing_price"))
            .when((F.col("price") <= 0) & F.col("source").isin(list(positive_sources)),
                  F.lit("not_positive")))


def validate_quotes(quotes: DataFrame, positive_sources) -> DataFrame:
    """Every quote with ``status`` ('accepted' or 'rejected') and ``reason``.
    Accepted plus rejected equals the input row count."""
    reason = rejection_reason(positive_sources)
    return (quotes.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
            .select(*QUOTE_COLUMNS, "status", "reason"))


def split_quotes(quotes: DataFrame, positive_sources) -> tuple[DataFrame, DataFrame]:
    """(accepted quotes, quarantined quotes with their reason)."""
    checked = validate_quotes(quotes, positive_sources)
    accepted = checked.where(F.col("status") == "accepted").select(*QUOTE_COLUMNS)
    rejected = checked.where(F.col("status") == "rejected").drop("status")
    return accepted, rejected


VALIDATE_QUOTES_SQL = """
SELECT security_id, value_ts, price, currency, source, seq,
  CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM (
  SELECT security_id, value_ts, price, currency, source, seq,
    CASE WHEN price IS NULL OR isnan(price) THEN 'missing_price'
         WHEN price <= 0 AND source IN ('Valbank Börse') THEN 'not_positive' END AS reason
  FROM quotes)
"""


def normalize_quotes(quotes: DataFrame) -> DataFrame:
    """Currencies cut to three upper-case characters, empty to NULL.
    'GBp' (pence) becomes 'GBP' without rescaling the price."""
    return quotes.withColumn("currency", normalize_currency("currency")).select(*quotes.columns)


NORMALIZE_QUOTES_SQL = """
SELECT security_id, value_ts, price, nullif(upper(substring(currency, 1, 3)), '') AS currency,
  source, seq FROM quotes
"""


PREPARED_QUOTES_SQL = """
SELECT security_id, value_ts, price, nullif(upper(substring(currency, 1, 3)), '') AS currency, source, seq
FROM quotes WHERE NOT (price IS NULL OR isnan(price) OR (price <= 0 AND source IN ('Valbank Börse')))
"""


def prepare_quotes(quotes: DataFrame, positive_sources) -> DataFrame:
    """Accepted quotes with normalized currencies, ready to upsert."""
    accepted, _ = split_quotes(quotes, positive_sources)
    return normalize_quotes(accepted)


def run_time(seq_col: str = "seq") -> Column:
    """The run time a quote's ``seq`` encodes (microseconds since the epoch)."""
    return micros_to_ts(seq_col)


def late_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes whose value day lies before their run day, so a run-day
    compaction misses them; one row per (security_id, value_ts, seq) with
    the greatest source and the lag in days."""
    run_day = day_of(run_time())
    return (quotes.withColumn("_run_day", run_day)
            .where(day_of("value_ts") < F.col("_run_day"))
            .groupBy("security_id", "value_ts", "seq")
            .agg(F.max("source").alias("source"), F.first("_run_day").alias("_run_day"))
            .select("security_id", "value_ts", "seq", "source",
                    F.datediff("_run_day", day_of("value_ts")).alias("lag_days")))


LATE_QUOTES_SQL = """
SELECT security_id, value_ts, seq, max(source) AS source,
  CAST(CAST(make_timestamp(seq) AS DATE) - CAST(value_ts AS DATE) AS INTEGER) AS lag_days
FROM quotes WHERE CAST(value_ts AS DATE) < CAST(make_timestamp(seq) AS DATE)
GROUP BY security_id, value_ts, seq
"""


def approx_distinct_securities_per_day(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run day: exact quote count and a HyperLogLog++ estimate of the
    distinct securities (relative standard deviation ``rsd``). The sketch
    merges map-side, so the estimate costs one small row per day and
    partition in the shuffle."""
    return (quotes.groupBy(day_of(run_time()).alias("run_day"))
            .agg(F.count(F.lit(1)).alias("n_quotes"),
                 F.approx_count_distinct("security_id", rsd).alias("n_securities")))


def quote_arrival_lag(quotes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per source: quote count, share of late quotes (value day before run
    day) and approximate median, 90th and 99th percentile of the lag from
    value time to run time, in minutes. Quantile sketches combine map-side,
    so a source holding most quotes costs one sketch."""
    lag = (F.expr("timestampdiff(SECOND, value_ts, timestampadd(MICROSECOND, seq, "
                  "TIMESTAMP_NTZ'1970-01-01 00:00:00'))") / 60.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    late = day_of("value_ts") < day_of(run_time())
    return (quotes.groupBy("source")
            .agg(F.count(F.lit(1)).alias("n_quotes"),
                 (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
                 q.alias("q"))
            .select("source", "n_quotes", "late_share",
                    F.col("q")[0].alias("lag_p50_min"), F.col("q")[1].alias("lag_p90_min"),
                    F.col("q")[2].alias("lag_p99_min")))
