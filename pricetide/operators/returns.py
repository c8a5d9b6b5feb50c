"""Returns over price histories, and the overview of published securities.

Each view first reduces the history to one row per security and day (or per
security and currency) with an aggregate that combines map-side; windows and
joins only see those rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.config import PARAM_EXPORT_FLAG, PARAM_PRODUCT, PARAM_SUBGROUP
from pricetide.functions.numbers import is_usable
from pricetide.functions.text import normalize_currency
from pricetide.functions.times import date_literal, day_of, ts_literal
from pricetide.operators.history import DAY, UPSERT_PRICES_SQL, with_value_day
from pricetide.operators.master import active_securities
from pricetide.operators.parameters import PARAMETER_AS_OF_SQL, parameter_as_of


def _change(price: str, earlier: str) -> Column:
    return F.when(F.col(earlier) != 0, F.col(price) / F.col(earlier) - 1)


def daily_returns_by_currency(prices: DataFrame) -> DataFrame:
    """Day-over-day returns of each security's last price in each currency.

    Prices in pence (exactly 'GBp') are turned into pounds first; all other
    currencies are normalized. NULL and NaN prices are skipped, ``prev_day`` is
    the nearest earlier day left, and prices in different currencies never meet.
    """
    pence = F.coalesce(F.col("currency") == "GBp", F.lit(False))
    last = (with_value_day(prices).where(is_usable("price"))
            .select("security_id", DAY, "value_ts", F.when(pence, F.lit("GBP")).otherwise(normalize_currency("currency")).alias("currency"),
                    F.when(pence, F.col("price") / 100).otherwise(F.col("price")).alias("price"))
            .groupBy("security_id", "currency", DAY).agg(F.max(F.struct("value_ts", "price")).alias("l"))
            .select("security_id", "currency", DAY, F.col("l.price").alias("last_price")))
    days = Window.partitionBy("security_id", "currency").orderBy(DAY)
    return (last.withColumns({"prev_day": F.lag(DAY).over(days), "_prev": F.lag("last_price").over(days)})
            .withColumn("ret", _change("last_price", "_prev")).drop("_prev"))


DAILY_RETURNS_BY_CURRENCY_SQL = """
WITH h AS (""" + UPSERT_PRICES_SQL + """),
c AS (SELECT security_id, value_ts, CAST(value_ts AS DATE) AS value_day,
        CASE WHEN currency = 'GBp' THEN 'GBP' ELSE nullif(upper(substring(currency, 1, 3)), '') END AS currency,
        CASE WHEN currency = 'GBp' THEN price / 100 ELSE price END AS price
      FROM h WHERE price IS NOT NULL AND NOT isnan(price)),
d AS (SELECT security_id, currency, value_day, arg_max(price, value_ts) AS last_price FROM c GROUP BY 1, 2, 3),
l AS (SELECT *, lag(value_day) OVER w AS prev_day, lag(last_price) OVER w AS prev FROM d
      WINDOW w AS (PARTITION BY security_id, currency ORDER BY value_day))
SELECT security_id, currency, value_day, last_price, prev_day,
  CASE WHEN prev <> 0 THEN last_price / prev - 1 END AS ret FROM l
"""


def total_returns(prices: DataFrame, distributions: DataFrame, start: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Each security's return from ``start`` to ``as_of`` per currency, with and
    without what it distributed in that currency in between.

    Only positive prices with a currency count. There is a row where the
    newest price at or before ``start`` and a later one up to ``as_of`` exist.
    Distributions count from the day after the first price's to the last
    price's, by ex-date; they are not reinvested.
    """
    row = F.struct("value_ts", "price")
    early = F.col("value_ts") <= ts_literal(start)
    ends = (prices.where(is_usable("price") & (F.col("price") > 0) & F.col("currency").isNotNull() & (F.col("value_ts") <= ts_literal(as_of)))
            .groupBy("security_id", "currency").agg(F.max(F.when(early, row)).alias("s"), F.max(F.when(~early, row)).alias("e"))
            .where("s is not null and e is not null")
            .select("security_id", "currency", F.col("s.value_ts").alias("start_ts"), F.col("s.price").alias("start_price"),
                    F.col("e.value_ts").alias("end_ts"), F.col("e.price").alias("end_price")))
    key = ["security_id", "currency"]
    paid = (distributions.select(*key, "ex_date", "amount").join(ends.select(*key, "start_ts", "end_ts"), key)
            .where((F.col("ex_date") > day_of("start_ts")) & (F.col("ex_date") <= day_of("end_ts")))
            .groupBy(*key).agg(F.sum("amount").alias("distributed")))
    return (ends.join(paid, key, "left")
            .withColumn("distributed", F.coalesce("distributed", F.lit(0)).cast("decimal(28,6)"))
            .withColumns({"price_return": F.col("end_price") / F.col("start_price") - 1,
                          "total_return": (F.col("end_price") + F.col("distributed").cast("double")) / F.col("start_price") - 1}))


TOTAL_RETURNS_SQL = """
WITH p AS (SELECT * FROM prices WHERE currency IS NOT NULL AND price > 0 AND NOT isnan(price)
             AND value_ts <= TIMESTAMP '2025-01-15 16:45:30'),
s AS (SELECT security_id, currency, max(value_ts) AS start_ts, arg_max(price, value_ts) AS start_price
      FROM p WHERE value_ts <= TIMESTAMP '2024-01-15 16:45:30' GROUP BY 1, 2),
e AS (SELECT security_id, currency, max(value_ts) AS end_ts, arg_max(price, value_ts) AS end_price
      FROM p WHERE value_ts > TIMESTAMP '2024-01-15 16:45:30' GROUP BY 1, 2),
r AS (SELECT *, coalesce((SELECT sum(d.amount) FROM distributions d
        WHERE d.security_id = s.security_id AND d.currency = s.currency
          AND d.ex_date > CAST(start_ts AS DATE) AND d.ex_date <= CAST(end_ts AS DATE)), 0) AS distributed
      FROM s JOIN e USING (security_id, currency))
SELECT security_id, currency, start_ts, start_price, end_ts, end_price, CAST(distributed AS DECIMAL(28,6)) AS distributed,
  end_price / start_price - 1 AS price_return, (end_price + CAST(distributed AS DOUBLE)) / start_price - 1 AS total_return FROM r
"""


def published_overview(securities: DataFrame, log: DataFrame, prices: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every active security flagged for export, with its product and subgroup,
    newest usable price at or before ``as_of`` and the change since the day
    priced before. Securities without a price stay in the list."""
    run_date = as_of.date()
    named = {"flag": PARAM_EXPORT_FLAG, "product": PARAM_PRODUCT, "subgroup": PARAM_SUBGROUP}
    flagged = (parameter_as_of(log.where(F.col("parameter_id").isin(list(named.values()))), run_date)
               .groupBy("security_id").agg(*[F.max(F.when(F.col("parameter_id") == i, F.col("parameter_value"))).alias(name) for name, i in named.items()])
               .where("flag = '1'"))
    listed = active_securities(securities).select("security_id", "name").join(flagged, "security_id")
    days = (with_value_day(prices).where((F.col("value_ts") <= ts_literal(as_of)) & is_usable("price") & (F.col(DAY) <= date_literal(run_date)))
            .join(listed.select("security_id"), "security_id", "left_semi")
            .groupBy("security_id", DAY).agg(F.max(F.struct("value_ts", "price", "currency")).alias("p")))
    newest = F.row_number().over(Window.partitionBy("security_id").orderBy(F.desc(DAY)))
    last = (days.withColumn("n", newest).where("n <= 2").groupBy("security_id")
            .agg(F.max(F.when(F.col("n") == 1, F.col("p"))).alias("p"), F.max(F.when(F.col("n") == 2, F.col("p.price"))).alias("earlier"))
            .select("security_id", "p.value_ts", "p.price", "p.currency", "earlier"))
    return listed.join(last, "security_id", "left").select(
        "security_id", "name", "product", "subgroup", "value_ts", "price", "currency", _change("price", "earlier").alias("day_change"))


PUBLISHED_OVERVIEW_SQL = """
WITH a AS (""" + PARAMETER_AS_OF_SQL + """),
u AS (SELECT * FROM prices WHERE value_ts <= TIMESTAMP '2025-01-15 16:45:30' AND price IS NOT NULL AND NOT isnan(price)),
n AS (SELECT security_id, max(value_ts) AS value_ts FROM u GROUP BY 1)
SELECT s.security_id, s.name,
  (SELECT max(parameter_value) FROM a WHERE a.security_id = s.security_id AND parameter_id = 60) AS product,
  (SELECT max(parameter_value) FROM a WHERE a.security_id = s.security_id AND parameter_id = 61) AS subgroup,
  u.value_ts, u.price, u.currency,
  u.price / nullif((SELECT arg_max(b.price, b.value_ts) FROM u b WHERE b.security_id = s.security_id
                    AND CAST(b.value_ts AS DATE) < CAST(u.value_ts AS DATE)), 0) - 1 AS day_change
FROM securities s JOIN a f ON f.security_id = s.security_id AND f.parameter_id = 59 AND f.parameter_value = '1'
LEFT JOIN n ON n.security_id = s.security_id LEFT JOIN u ON u.security_id = n.security_id AND u.value_ts = n.value_ts
WHERE s.is_active
"""


def _last_of_day(prices: DataFrame) -> DataFrame:
    """The last positive, finite price of each security, currency and day."""
    usable = is_usable("price") & (F.col("price") > 0) & (F.col("price") < float("inf")) & F.col("currency").isNotNull()
    return (with_value_day(prices).where(usable).groupBy("security_id", "currency", DAY)
            .agg(F.max(F.struct("value_ts", "price")).alias("l")).select("security_id", "currency", DAY, F.col("l.price").alias("price")))


def adjusted_prices(prices: DataFrame, distributions: DataFrame) -> DataFrame:
    """The daily price history with distributions taken out, so that an ex-date
    doesn't show as a loss.

    Each ex-date lowers all earlier prices of its security and currency by the
    share that was distributed of the last price before it. Ex-dates without a
    price before or after them, and those that would take the whole price, are
    ignored. Prices and ex-dates are put in one order per security and currency,
    one row per day at most of either, so no range join is needed.
    """
    key = ["security_id", "currency"]
    days = _last_of_day(prices).withColumns({"amount": F.lit(None).cast("double"), "is_day": F.lit(True)})
    paid = (distributions.where("currency is not null and ex_date is not null").groupBy(*key, F.col("ex_date").alias(DAY))
            .agg(F.sum("amount").cast("double").alias("amount")).withColumns({"price": F.lit(None).cast("double"), "is_day": F.lit(False)}))
    order = Window.partitionBy(*key).orderBy(DAY, "is_day")  # an ex-date comes before the price of its day
    before = F.last("price", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    later = F.max(F.when(F.col("is_day"), F.col(DAY))).over(Window.partitionBy(*key)) >= F.col(DAY)
    share = 1 - F.col("amount") / F.col("before")
    rows = (days.unionByName(paid).withColumns({"before": before, "later": later})
            .withColumn("step", F.when(~F.col("is_day") & F.col("later") & (share > 0), share)))
    factor = F.coalesce(F.product("step").over(order.rowsBetween(1, Window.unboundedFollowing)), F.lit(1.0))
    return (rows.withColumn("factor", factor).where("is_day")
            .select(*key, DAY, "price", "factor", (F.col("price") * F.col("factor")).alias("adjusted_price")))


ADJUSTED_PRICES_SQL = """
WITH d AS (SELECT security_id, currency, CAST(value_ts AS DATE) AS value_day, arg_max(price, value_ts) AS price FROM prices
           WHERE currency IS NOT NULL AND price > 0 AND isfinite(price) GROUP BY 1, 2, 3),
x AS (SELECT security_id, currency, ex_date, CAST(sum(amount) AS DOUBLE) AS amount FROM distributions GROUP BY 1, 2, 3),
f AS (SELECT x.security_id, x.currency, x.ex_date, 1 - x.amount / (
        SELECT arg_max(d.price, d.value_day) FROM d
        WHERE d.security_id = x.security_id AND d.currency = x.currency AND d.value_day < x.ex_date) AS step
      FROM x WHERE EXISTS (SELECT 1 FROM d WHERE d.security_id = x.security_id AND d.currency = x.currency AND d.value_day >= x.ex_date)),
a AS (SELECT d.*, coalesce((SELECT product(f.step) FROM f WHERE f.step > 0 AND f.security_id = d.security_id
        AND f.currency = d.currency AND f.ex_date > d.value_day), 1) AS factor FROM d)
SELECT security_id, currency, value_day, price, factor, price * factor AS adjusted_price FROM a
"""


def mortgage_spreads(prices: DataFrame, series: DataFrame, bond_key: str) -> DataFrame:
    """Every stored mortgage rate with the newest government bond yield known at
    its time, and the difference in percentage points.

    ``series`` has ``feed, series_key, security_id``; bond yields are those of the
    'rss' series ``bond_key``, mortgage rates those of all 'tenor' series. Each
    day is matched on its own: the last yield of earlier days, of which there is
    one per day at most, is carried into it.
    """
    known = with_value_day(prices).where(is_usable("price")).select("security_id", DAY, "value_ts", "price")
    named = series.where(F.col("security_id").isNotNull())
    bond = named.where((F.col("feed") == "rss") & (F.col("series_key") == bond_key)).select("security_id").distinct()
    rates = known.join(F.broadcast(named.where("feed = 'tenor'").select("series_key", "security_id")), "security_id")  # one row per term
    yields = known.join(F.broadcast(bond), "security_id").select(DAY, F.struct("value_ts", "price").alias("y"))
    days = rates.select(DAY).distinct().join(yields.groupBy(DAY).agg(F.max("y").alias("y")), DAY, "full")
    earlier = F.last("y", ignorenulls=True).over(Window.orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1))
    carried = days.select(DAY, earlier.alias("y")).where("y is not null")
    rows = (yields.unionByName(carried).withColumn("value_ts", F.col("y.value_ts"))
            .unionByName(rates.withColumn("is_rate", F.lit(True)), allowMissingColumns=True))
    newest = F.last("y", ignorenulls=True).over(Window.partitionBy(DAY).orderBy("value_ts", F.col("is_rate").asc_nulls_first()))
    return (rows.withColumn("y", newest).where("is_rate")
            .select("series_key", "security_id", "value_ts", F.col("price").alias("rate"), F.col("y.value_ts").alias("yield_ts"),
                    F.col("y.price").alias("bond_yield"), (F.col("price") - F.col("y.price")).alias("spread")))


MORTGAGE_SPREADS_SQL = """
WITH s AS (SELECT f.feed, f.series_key, (SELECT max(m.security_id) FROM securities m WHERE m.name = f.name) AS security_id FROM feed_series f),
p AS (SELECT * FROM prices WHERE price IS NOT NULL AND NOT isnan(price)),
y AS (SELECT p.value_ts, p.price FROM p WHERE security_id IN (SELECT security_id FROM s WHERE feed = 'rss' AND series_key = 'R10')),
r AS (SELECT s.series_key, p.security_id, p.value_ts, p.price AS rate FROM p JOIN s ON s.security_id = p.security_id AND s.feed = 'tenor')
SELECT r.*, y.value_ts AS yield_ts, y.price AS bond_yield, r.rate - y.price AS spread
FROM r ASOF LEFT JOIN y ON r.value_ts >= y.value_ts
"""


def price_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The records that turn the export ``old`` into ``new``: ``change`` is
    'added', 'changed' or 'removed'. Two NULLs are equal, and so are two NaNs."""
    key, values = ["security_id", "value_ts"], ["price", "currency", "source"]
    a = old.select(*key, F.struct(*values).alias("old"))
    b = new.select(*key, F.struct(*values).alias("new"))
    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (a.join(b, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(*key, kind.alias("change"), *[F.col(f"new.{c}").alias(c) for c in values]))


def risk_figures(prices: DataFrame, start: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """How much each security's daily price swung after ``start`` up to ``as_of``,
    per currency: the standard deviation of its day-over-day returns, its deepest
    fall from a peak, and the days of that peak, the low and the recovery (NULL if
    there was none). All windows run over one row per day."""
    key = ["security_id", "currency"]
    days = _last_of_day(prices.where((F.col("value_ts") > ts_literal(start)) & (F.col("value_ts") <= ts_literal(as_of))))
    order, whole = Window.partitionBy(*key).orderBy(DAY), Window.partitionBy(*key)
    rows = (days.withColumns({"ret": F.col("price") / F.lag("price").over(order) - 1,
                              "peak": F.max(F.struct("price", DAY)).over(order.rowsBetween(Window.unboundedPreceding, 0))})
            .withColumn("fall", F.col("price") / F.col("peak.price") - 1)
            .withColumn("low", F.min(F.struct("fall", DAY, "peak")).over(whole)))
    recovered = F.when((F.col(DAY) > F.col(f"low.{DAY}")) & (F.col("price") >= F.col("low.peak.price")), F.col(DAY))
    out = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n_days"), F.stddev_samp("ret").alias("volatility"),
                                 F.first("low").alias("low"), F.min(recovered).alias("recovery"))
    fell = F.col("low.fall") < 0
    return out.select(*key, "n_days", "volatility", F.col("low.fall").alias("max_fall"), F.when(fell, F.col(f"low.peak.{DAY}")).alias("peak_day"),
                      F.when(fell, F.col(f"low.{DAY}")).alias("low_day"), F.when(fell, F.col("recovery")).alias("recovery_day"))


RISK_FIGURES_SQL = """
WITH d AS (SELECT security_id, currency, CAST(value_ts AS DATE) AS day, arg_max(price, value_ts) AS price FROM prices
           WHERE currency IS NOT NULL AND price > 0 AND isfinite(price)
             AND value_ts > TIMESTAMP '2024-01-15 16:45:30' AND value_ts <= TIMESTAMP '2025-01-15 16:45:30' GROUP BY 1, 2, 3),
r AS (SELECT *, price / lag(price) OVER w - 1 AS ret, price / max(price) OVER w - 1 AS fall, max(price) OVER w AS peak
      FROM d WINDOW w AS (PARTITION BY security_id, currency ORDER BY day)),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY security_id, currency ORDER BY fall, day) = 1),
n AS (SELECT security_id, currency, count(*) AS n_days, stddev_samp(ret) AS volatility FROM r GROUP BY 1, 2)
SELECT n.security_id, n.currency, n.n_days, n.volatility, l.fall AS max_fall,
  (SELECT max(d.day) FROM d WHERE l.fall < 0 AND d.security_id = l.security_id AND d.currency = l.currency AND d.day < l.day AND d.price = l.peak) AS peak_day,
  CASE WHEN l.fall < 0 THEN l.day END AS low_day,
  (SELECT min(d.day) FROM d WHERE l.fall < 0 AND d.security_id = l.security_id AND d.currency = l.currency AND d.day > l.day AND d.price >= l.peak) AS recovery_day
FROM n JOIN l ON l.security_id = n.security_id AND l.currency = n.currency
"""
