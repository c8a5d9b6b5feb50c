"""Price history operators: upsert, compaction, ranks and day-level views.

The history is long-format: one row per (security_id, value_ts) with
price, currency and source. It is stored partitioned by ``value_day``, the
calendar date of ``value_ts``; every operator here accepts frames with or
without that column and prunes on it when present.

Ordering rules shared by all operators: NULL ranks lowest, NaN above every
number, text by code point. Spark's own ordering of doubles and structs
already follows them, so "greatest by (a, b, c)" is ``max(struct(a, b, c))``,
an aggregate that combines map-side before the shuffle, instead of a
window over the whole group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.times import date_literal, day_of, ts_literal, ts_to_micros
from pricetide.schemas import PRICE_COLUMNS, PRICE_KEY, QUOTE_COLUMNS
from pricetide.session import ensure_checkpoint_dir

DAY = "value_day"


def _day(df: DataFrame) -> Column:
    return F.col(DAY) if DAY in df.columns else day_of("value_ts")


def with_value_day(df: DataFrame) -> DataFrame:
    """Add ``value_day`` unless it is already there (a partition column)."""
    return df if DAY in df.columns else df.withColumn(DAY, day_of("value_ts"))


def _day_filter(df: DataFrame, days: Iterable[dt.date] | None) -> Column | None:
    if days is None:
        return None
    days = list(days)
    if not days:
        return F.lit(False)
    first, end = (dt.datetime.combine(d, dt.time()) for d in (min(days), max(days) + dt.timedelta(days=1)))
    # The range reaches the scan also where the history is not partitioned.
    return (F.col("value_ts") >= ts_literal(first)) & (F.col("value_ts") < ts_literal(end)) & _day(df).isin([date_literal(d) for d in days])


def on_days(prices: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """The rows of the given days."""
    return prices.where(_day_filter(prices, days))


# ---------------------------------------------------------------------------
# Upsert
# ---------------------------------------------------------------------------

def dedupe_quotes(quotes: DataFrame) -> DataFrame:
    """The winning quote of each (security_id, value_ts).

    The greatest ``seq`` wins; equal ``seq`` goes to the greater price, then
    currency, then source. Exact repeated rows count once. The aggregate
    combines map-side, so a hot key is reduced before it is shuffled.
    """
    win = F.max(F.struct("seq", "price", "currency", "source")).alias("w")
    return (quotes.groupBy(*PRICE_KEY).agg(win)
            .select(*PRICE_KEY, "w.price", "w.currency", "w.source", "w.seq")
            .select(*QUOTE_COLUMNS))


DEDUPE_QUOTES_SQL = """
SELECT security_id, value_ts, price, currency, source, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY security_id, value_ts
    ORDER BY seq DESC, price DESC NULLS LAST, currency DESC NULLS LAST,
             source DESC NULLS LAST) AS rn
  FROM quotes) WHERE rn = 1
"""


def touched_days(quotes: DataFrame) -> DataFrame:
    """Distinct value days of a batch of quotes (at most one row per
    calendar day, so the result is bounded by the calendar, not the data)."""
    return quotes.select(day_of("value_ts").alias(DAY)).distinct()


def upsert_prices(prices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Apply a batch of quotes to the history; the latest arrival wins.

    For each key the winning quote (see :func:`dedupe_quotes`) replaces
    price, currency and source of the stored row, NULLs included (a NULL
    currency erases a known one), or is inserted. Quotes are taken as given.

    Only the days the quotes touch are merged: rows of other days pass
    through without a shuffle. The day list is at most one row per
    calendar day, so broadcasting it is bounded whatever the data size.
    """
    winners = dedupe_quotes(quotes).select(*PRICE_COLUMNS)
    days = F.broadcast(touched_days(quotes))
    hist = with_value_day(prices).select(*PRICE_COLUMNS, DAY)
    untouched = hist.join(days, DAY, "left_anti").select(*PRICE_COLUMNS)
    on_touched = hist.join(days, DAY, "left_semi").select(*PRICE_COLUMNS)
    kept = on_touched.join(winners.select(*PRICE_KEY), PRICE_KEY, "left_anti")
    return untouched.unionByName(kept).unionByName(winners)


UPSERT_PRICES_SQL = """
WITH w AS (""" + DEDUPE_QUOTES_SQL + """)
SELECT p.security_id, p.value_ts, p.price, p.currency, p.source FROM prices p
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.security_id = p.security_id AND w.value_ts = p.value_ts)
UNION ALL
SELECT security_id, value_ts, price, currency, source FROM w
"""


# ---------------------------------------------------------------------------
# Compaction
# ---------------------------------------------------------------------------

def _row(prefix: str) -> Column:
    return F.struct(*[F.col(f"{prefix}.{c}").alias(c)
                      for c in ("value_ts", "price", "currency", "source")])


def daily_keepers(prices: DataFrame) -> DataFrame:
    """Per (security_id, value_day): the row count and the kept rows.

    Kept are the day's high (greatest price, NaN above every number, equal
    prices to the later row), low (smallest price, NULL lowest, equal
    prices to the later row) and last (greatest ``value_ts``): one to three
    original rows. Written as an aggregate, so dense intraday ticks are
    reduced map-side before the shuffle.
    """
    neg_ts = (-ts_to_micros("value_ts")).alias("neg_ts")
    agg = (with_value_day(prices)
           .groupBy("security_id", DAY)
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.max(F.struct("price", "value_ts", "currency", "source")).alias("hi"),
                F.min(F.struct(F.col("price"), neg_ts, "value_ts", "currency", "source")).alias("lo"),
                F.max(F.struct("value_ts", "price", "currency", "source")).alias("last")))
    hi_ts, lo_ts, last_ts = F.col("hi.value_ts"), F.col("lo.value_ts"), F.col("last.value_ts")
    kept = F.array_compact(F.array(
        _row("last"),
        F.when(hi_ts != last_ts, _row("hi")),
        F.when((lo_ts != last_ts) & (lo_ts != hi_ts), _row("lo")),
    ))
    return agg.select("security_id", DAY, "n_rows", kept.alias("kept"))


def _split_days(prices: DataFrame, days):
    cond = _day_filter(prices, days)
    if cond is None:
        return prices, None
    return prices.where(cond), prices.where(~cond)


def compact_prices(prices: DataFrame, days: Iterable[dt.date] | None = None) -> DataFrame:
    """Reduce the given days (every day when ``days`` is None) to each
    security's high, low and last rows; other days are returned unchanged.
    Compacting again changes nothing."""
    days = None if days is None else list(days)
    selected, others = _split_days(prices, days)
    kept = (daily_keepers(selected)
            .select("security_id", F.inline("kept"))
            .select(*PRICE_COLUMNS))
    return kept if others is None else others.select(*PRICE_COLUMNS).unionByName(kept)


def compact_and_count(prices: DataFrame, days: Iterable[dt.date] | None = None) -> tuple[DataFrame, DataFrame]:
    """The result of :func:`compact_prices` and, per compacted ``value_day``,
    ``rows_before`` and ``deleted``. Both come from one aggregate, which is
    checkpointed: at most three rows per security and day."""
    ensure_checkpoint_dir(prices.sparkSession)
    days = None if days is None else list(days)
    selected, others = _split_days(prices, days)
    keepers = daily_keepers(selected).checkpoint()
    kept = keepers.select("security_id", F.inline("kept")).select(*PRICE_COLUMNS)
    counts = keepers.groupBy(DAY).agg(F.sum("n_rows").alias("rows_before"), F.sum(F.col("n_rows") - F.size("kept")).alias("deleted"))
    return kept if others is None else others.select(*PRICE_COLUMNS).unionByName(kept), counts


def compaction_report(prices: DataFrame) -> DataFrame:
    """Per security and day, rows before and after a full compaction."""
    return (daily_keepers(prices)
            .select("security_id", DAY,
                    F.col("n_rows").alias("rows_before"),
                    F.size("kept").cast("long").alias("rows_after"))
            .withColumn("deleted", F.col("rows_before") - F.col("rows_after")))


RANK_DAILY_PRICES_SQL = """
SELECT security_id, value_ts, CAST(value_ts AS DATE) AS value_day, price,
  CAST(row_number() OVER (PARTITION BY security_id, CAST(value_ts AS DATE)
       ORDER BY price DESC NULLS LAST, value_ts DESC) AS INTEGER) AS rn_high,
  CAST(row_number() OVER (PARTITION BY security_id, CAST(value_ts AS DATE)
       ORDER BY price ASC NULLS FIRST, value_ts DESC) AS INTEGER) AS rn_low,
  CAST(row_number() OVER (PARTITION BY security_id, CAST(value_ts AS DATE)
       ORDER BY value_ts DESC) AS INTEGER) AS rn_last
FROM prices
"""

COMPACT_BACKFILL_SQL = """
SELECT security_id, value_ts, price, currency, source FROM (""" + RANK_DAILY_PRICES_SQL.replace(
    "SELECT security_id, value_ts, CAST(value_ts AS DATE) AS value_day, price,",
    "SELECT security_id, value_ts, CAST(value_ts AS DATE) AS value_day, price, currency, source,") + """)
WHERE rn_high = 1 OR rn_low = 1 OR rn_last = 1
"""

COMPACT_PRICES_SQL = """
SELECT security_id, value_ts, price, currency, source FROM prices
WHERE CAST(value_ts AS DATE) <> DATE '2025-01-15'
UNION ALL
SELECT security_id, value_ts, price, currency, source FROM (
  """ + COMPACT_BACKFILL_SQL.replace("FROM prices", "FROM prices WHERE CAST(value_ts AS DATE) = DATE '2025-01-15'") + """)
"""

DAILY_HIGH_LOW_LAST_SQL = COMPACT_BACKFILL_SQL.replace(
    "FROM prices", "FROM (" + DEDUPE_QUOTES_SQL + ")")

COMPACTION_REPORT_SQL = """
WITH kept AS (""" + COMPACT_BACKFILL_SQL + """),
k AS (SELECT security_id, CAST(value_ts AS DATE) AS d, count(*) AS n FROM kept GROUP BY 1, 2),
p AS (SELECT security_id, CAST(value_ts AS DATE) AS d, count(*) AS n FROM prices GROUP BY 1, 2)
SELECT p.security_id, p.d AS value_day, CAST(p.n AS BIGINT) AS rows_before,
  CAST(k.n AS BIGINT) AS rows_after, CAST(p.n - k.n AS BIGINT) AS deleted
FROM p JOIN k ON p.security_id = k.security_id AND p.d = k.d
"""


def rank_daily_prices(prices: DataFrame) -> DataFrame:
    """Three gap-free ranks per security and day: price descending (NULL
    last), price ascending (NULL first), both tied by later time, and time
    descending. The three windows share one partitioning, so the plan has a
    single exchange. Compaction keeps exactly the rows ranked 1 anywhere."""
    part = Window.partitionBy("security_id", DAY)
    ts_desc = F.col("value_ts").desc()
    return (with_value_day(prices)
            .select("security_id", "value_ts", DAY, "price",
                    F.row_number().over(part.orderBy(F.col("price").desc_nulls_last(), ts_desc)).alias("rn_high"),
                    F.row_number().over(part.orderBy(F.col("price").asc_nulls_first(), ts_desc)).alias("rn_low"),
                    F.row_number().over(part.orderBy(ts_desc)).alias("rn_last")))


# ---------------------------------------------------------------------------
# Day filters and newest rows
# ---------------------------------------------------------------------------

def prices_on_day(prices: DataFrame, day: dt.date) -> DataFrame:
    """Rows of one calendar day, from midnight inclusive to the next
    midnight exclusive. The range is pushed to the Parquet scan, and the
    partition column prunes whole days when the history is partitioned."""
    nxt = day + dt.timedelta(days=1)
    start, end = dt.datetime.combine(day, dt.time()), dt.datetime.combine(nxt, dt.time())
    out = prices.where((F.col("value_ts") >= ts_literal(start)) & (F.col("value_ts") < ts_literal(end)))
    if DAY in prices.columns:
        out = out.where(F.col(DAY) == date_literal(day))
    return out.select(*PRICE_COLUMNS)


PRICES_ON_DAY_SQL = """
SELECT * FROM prices WHERE value_ts >= TIMESTAMP '2025-01-15 00:00:00'
  AND value_ts < TIMESTAMP '2025-01-16 00:00:00'
"""


def trailing_prices(prices: DataFrame, as_of: dt.datetime, days: int = 400) -> DataFrame:
    """Rows at or after ``as_of`` minus ``days`` (time of day kept, no upper
    bound), ordered by security and time."""
    cutoff = as_of - dt.timedelta(days=days)
    out = prices.where(F.col("value_ts") >= ts_literal(cutoff))
    if DAY in prices.columns:
        out = out.where(F.col(DAY) >= date_literal(cutoff.date()))
    return out.select(*PRICE_COLUMNS).orderBy("security_id", "value_ts")


TRAILING_PRICES_SQL = """
SELECT * FROM prices WHERE value_ts >= TIMESTAMP '2023-12-12 16:45:30'
ORDER BY security_id, value_ts
"""


def latest_timestamps(prices: DataFrame) -> DataFrame:
    """Newest ``value_ts`` per security (NULL prices and future rows count)."""
    return prices.groupBy("security_id").agg(F.max("value_ts").alias("max_value_ts"))


LATEST_TIMESTAMPS_SQL = """
SELECT security_id, max(value_ts) AS max_value_ts FROM prices GROUP BY security_id
"""


def latest_prices(prices: DataFrame) -> DataFrame:
    """Each security's newest row over the whole history, without source."""
    newest = F.max(F.struct("value_ts", "price", "currency")).alias("r")
    return (prices.groupBy("security_id").agg(newest)
            .select("security_id", "r.value_ts", "r.price", "r.currency"))


LATEST_PRICES_SQL = """
SELECT security_id, value_ts, price, currency FROM prices
QUALIFY row_number() OVER (PARTITION BY security_id ORDER BY value_ts DESC) = 1
"""


def year_end_prices(prices: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Each security valued at ``cutoff`` with its latest non-NULL price at
    or before it; ``age_days`` counts days from that row's date to the
    cutoff date."""
    newest = F.max(F.struct("value_ts", "price", "currency", "source")).alias("r")
    return (prices.where(F.col("price").isNotNull() & (F.col("value_ts") <= ts_literal(cutoff)))
            .groupBy("security_id").agg(newest)
            .select("security_id", "r.value_ts", "r.price", "r.currency", "r.source",
                    F.datediff(date_literal(cutoff.date()), day_of("r.value_ts")).alias("age_days")))


YEAR_END_PRICES_SQL = """
SELECT security_id, value_ts, price, currency, source,
  CAST(DATE '2024-12-31' - CAST(value_ts AS DATE) AS INTEGER) AS age_days FROM (
  SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY value_ts DESC) AS rn
  FROM prices WHERE price IS NOT NULL AND value_ts <= TIMESTAMP '2024-12-31 23:59:59.999999')
WHERE rn = 1
"""


# ---------------------------------------------------------------------------
# Daily summaries
# ---------------------------------------------------------------------------

def daily_price_summary(prices: DataFrame) -> DataFrame:
    """Per security and day: row count, first and last row (time and price)
    and the greatest and smallest non-NULL prices."""
    return (with_value_day(prices)
            .groupBy("security_id", DAY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min(F.struct("value_ts", "price")).alias("f"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max(F.struct("value_ts", "price")).alias("l"))
            .select("security_id", DAY, "n_rows",
                    F.col("f.value_ts").alias("first_ts"), F.col("f.price").alias("first_price"),
                    "high", "low",
                    F.col("l.value_ts").alias("last_ts"), F.col("l.price").alias("last_price")))


DAILY_PRICE_SUMMARY_SQL = """
SELECT security_id, CAST(value_ts AS DATE) AS value_day, CAST(count(*) AS BIGINT) AS n_rows,
  min(value_ts) AS first_ts, arg_min_null(price, value_ts) AS first_price,
  max(price) AS high, min(price) AS low,
  max(value_ts) AS last_ts, arg_max_null(price, value_ts) AS last_price
FROM prices GROUP BY 1, 2
"""


def daily_last_returns(prices: DataFrame) -> DataFrame:
    """Day-over-day return of each security's last non-NULL price.

    Days without a non-NULL price are skipped; ``prev_day`` is the nearest
    earlier remaining day. The window runs over one row per security and
    day, so its partitions are bounded by the calendar.
    """
    last = (with_value_day(prices).where(F.col("price").isNotNull())
            .groupBy("security_id", DAY)
            .agg(F.max(F.struct("value_ts", "price")).alias("l"))
            .select("security_id", DAY, F.col("l.price").alias("last_price")))
    w = Window.partitionBy("security_id").orderBy(DAY)
    prev_price = F.lag("last_price").over(w)
    return (last.select("security_id", DAY, "last_price",
                        F.lag(DAY).over(w).alias("prev_day"), prev_price.alias("prev_price"))
            .withColumn("ret", F.when(F.col("prev_price") != 0,
                                      F.try_divide("last_price", "prev_price") - 1))
            .drop("prev_price"))


DAILY_LAST_RETURNS_SQL = """
WITH d AS (
  SELECT security_id, CAST(value_ts AS DATE) AS value_day, arg_max(price, value_ts) AS last_price
  FROM prices WHERE price IS NOT NULL GROUP BY 1, 2),
l AS (
  SELECT *, lag(value_day) OVER (PARTITION BY security_id ORDER BY value_day) AS prev_day,
            lag(last_price) OVER (PARTITION BY security_id ORDER BY value_day) AS prev_price
  FROM d)
SELECT security_id, value_day, last_price, prev_day,
  CASE WHEN prev_price <> 0 THEN last_price / prev_price - 1 END AS ret FROM l
"""


def prices_per_source_day(prices: DataFrame) -> DataFrame:
    """Rows, distinct securities and NULL prices per source and day."""
    return (with_value_day(prices)
            .groupBy("source", DAY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("security_id").alias("n_securities"),
                 F.count_if(F.col("price").isNull()).alias("n_null_prices")))


PRICES_PER_SOURCE_DAY_SQL = """
SELECT source, CAST(value_ts AS DATE) AS value_day, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT security_id) AS BIGINT) AS n_securities,
  CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS n_null_prices
FROM prices GROUP BY 1, 2
"""
