"""Extraction of rates and prices from landed payloads and price bars.

Each extractor runs over a whole payload table with built-in expressions
(regular expressions, variant JSON, higher-order array functions), so it
is a map-only stage: no shuffle, no Python. A bad payload never fails the
job; it yields a row with ``error`` set and ``price`` NULL.

Regular expressions use ``(?U)`` so that ``\\s``, ``\\d`` and ``\\b`` are
Unicode-aware, as in the page readers they reproduce.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.numbers import is_usable, parse_decimal_comma, parse_grouped_number
from pricetide.functions.text import decode_ticker, html_to_text
from pricetide.functions.times import at_hour, ts_literal
from pricetide.operators.common import broadcast_if_small

# Row shapes returned by the extractors.
RATE_COLUMNS = ["payload_id", "series_key", "fetched_at", "price", "error"]


def _feed(payloads: DataFrame, feed: str) -> DataFrame:
    return payloads.where(F.col("feed") == feed)


def _errors(*cases: tuple[Column, str]) -> Column:
    """First matching error code, else NULL."""
    out = None
    for cond, code in cases:
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


def _rx(pattern: str) -> Column:
    return F.lit(pattern)


def _extract(c: Column, pattern: str, group: int = 1) -> Column:
    """First match of a group, NULL when the pattern does not match."""
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


# ---------------------------------------------------------------------------
# RSS rates
# ---------------------------------------------------------------------------

ITEM_PATTERN = r"(?s)<item>(.*?)</item>"
RSS_VALUE_PATTERN = r"(?U)<cb:value>\s*([\d,.\-]+)\s*</cb:value>"


def rss_rate_pattern(rate_name: Column) -> Column:
    """Pattern of an item that names the rate, with the name taken literally."""
    literal = F.concat(F.lit(r"\Q"), F.replace(rate_name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.concat(F.lit(r"(?U)<cb:rateName>\s*"), literal, F.lit(r"\s*</cb:rateName>"))


def extract_rss_series(payloads: DataFrame, names: DataFrame) -> DataFrame:
    """Every named rate (``series_key`` of ``names``) from every RSS payload.

    Items are the texts between a literal ``<item>`` and the next
    ``</item>``, split once per payload whatever the number of names. The
    first item naming a rate exactly is chosen; its ``<cb:value>`` is read
    with a decimal comma or point and an optional minus. No such item, no
    value in it or an unreadable number is an error; later items never
    rescue an earlier match.
    """
    items = F.regexp_extract_all(F.col("body"), _rx(ITEM_PATTERN), F.lit(1))
    wanted = names.where("series_key is not null").select(F.lit("rss").alias("feed"), "series_key").distinct()
    df = (_feed(payloads, "rss").select("feed", "payload_id", "fetched_at", F.col("body").isNull().alias("_none"), items.alias("_items"))
          .join(broadcast_if_small(wanted), "feed").withColumn("_name", rss_rate_pattern(F.col("series_key")))
          .withColumn("_item", F.get(F.filter("_items", lambda x: F.rlike(x, F.col("_name"))), F.lit(0)))
          .withColumn("_txt", _extract(F.col("_item"), RSS_VALUE_PATTERN))
          .withColumn("_num", parse_decimal_comma("_txt")))
    error = _errors((F.col("_none"), "null_body"),
                    (F.col("_item").isNull(), "no_item"),
                    (F.col("_txt").isNull(), "no_value"),
                    (F.col("_num").isNull(), "bad_number"))
    return (df.withColumn("error", error)
            .select("payload_id", "series_key", "fetched_at",
                    F.when(F.col("error").isNull(), F.col("_num")).alias("price"), "error"))


def extract_rss_rates(payloads: DataFrame, rate_name: str) -> DataFrame:
    """One named rate from every RSS payload, as :func:`extract_rss_series` reads it."""
    return extract_rss_series(payloads, payloads.sparkSession.createDataFrame([(rate_name,)], "series_key string"))


# ---------------------------------------------------------------------------
# Tenor rates (product JSON)
# ---------------------------------------------------------------------------

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _json_document(body: str, schema: str) -> Column:
    """The one JSON document that a body holds, read as ``schema``; NULL if it is
    of another kind, broken, missing or followed by anything. Of repeated keys
    the last counts.

    The body is read as the only item of a list that must be closed behind it,
    because the parser alone ignores what follows a complete value."""
    framed = F.from_json(F.concat(F.lit('{"items": ['), F.col(body), F.lit('], "end": 1}')), f"items array<{schema}>, end int", _STRICT_JSON)
    whole = F.filter(F.array(framed), lambda x: (x["end"] == 1) & (F.size(x["items"]) == 1))
    return F.get(F.get(whole, 0)["items"], 0)


def _duration_is(months: float):
    return lambda x: x["m"] == F.lit(months)


def _tenor_table(payloads: DataFrame, product_type: str, tenors) -> DataFrame:
    """Per tenor payload the error code and, for each wanted tenor, whether it
    is present (``has_<months>``) and its rate (``rate_<months>``, of the last
    variant with that duration). Each step reads only what the one before
    found, so a body is parsed once."""
    product = F.get(F.filter(F.transform("_products", lambda p: F.from_json(p, "type string, variants array<string>", _STRICT_JSON)),
                             lambda p: p["type"] == F.lit(product_type)), 0)
    variants = F.transform("_product.variants", lambda v: F.from_json(v, "durationInMonths variant, rate variant", _STRICT_JSON))
    parsed = F.transform(F.coalesce(variants, F.array().cast("array<struct<durationInMonths:variant,rate:variant>>")), lambda v: F.struct(
        F.when(F.schema_of_variant(v["durationInMonths"]).rlike(_NUMERIC_TYPE),
               F.try_variant_get(v["durationInMonths"], "$", "double")).alias("m"),
        F.try_variant_get(v["rate"], "$", "double").alias("rate")))
    df = (_feed(payloads, "tenor").select("payload_id", "fetched_at", "body", _json_document("body", "array<string>").alias("_products"))
          .withColumn("_product", product)
          .withColumn("error", _errors((F.col("body").isNull(), "null_body"), (F.col("_products").isNull(), "bad_json"),
                                       (F.col("_product").isNull(), "no_product")))
          .withColumn("_variants", parsed))
    matches = {t: F.filter("_variants", _duration_is(float(t))) for t in tenors}
    return df.select("payload_id", "fetched_at", "error", *[(F.size(m) > 0).alias(f"has_{t}") for t, m in matches.items()],
                     *[F.try_element_at(m, F.lit(-1))["rate"].alias(f"rate_{t}") for t, m in matches.items()])


def extract_tenor_rates(payloads: DataFrame, product_type: str, tenors) -> DataFrame:
    """Fixed-rate mortgage rates for the wanted tenors.

    The first product whose type equals ``product_type`` exactly is used;
    for each wanted duration the last variant wins. One row per payload and
    wanted tenor present (``series_key`` = months as text); a numeric string
    rate counts as its number, a null rate stays NULL. A NULL or unreadable
    body, or no such product, gives one row with NULL ``series_key`` and
    ``error`` set. All of it is evaluated per row: no shuffle.
    """
    tenors = list(tenors)
    rows = F.array_compact(F.array(*[
        F.when(F.col(f"has_{t}"), F.struct(F.lit(str(t)).alias("series_key"),
                                           F.col(f"rate_{t}").alias("price"),
                                           F.lit(None).cast("string").alias("error")))
        for t in tenors]))
    err_row = F.array(F.struct(F.lit(None).cast("string").alias("series_key"),
                               F.lit(None).cast("double").alias("price"),
                               F.col("error").alias("error")))
    return (_tenor_table(payloads, product_type, tenors)
            .select("payload_id", "fetched_at",
                      F.inline(F.when(F.col("error").isNotNull(), err_row).otherwise(rows)))
            .select(*RATE_COLUMNS))


def tenor_curve(payloads: DataFrame, product_type: str, tenors) -> DataFrame:
    """One curve row per tenor payload that has the product, with the
    wanted tenors' rates side by side and the count of non-NULL rates."""
    tenors = list(tenors)
    rates = [f"rate_{t}" for t in tenors]
    n = sum((F.col(f"rate_{t}").isNotNull().cast("int") for t in tenors), F.lit(0))
    return (_tenor_table(payloads, product_type, tenors).where(F.col("error").isNull())
            .select("payload_id", "fetched_at", *rates, n.cast("int").alias("n_tenors")))


# ---------------------------------------------------------------------------
# Index quotes (object JSON)
# ---------------------------------------------------------------------------

def _truthy(v: Column) -> Column:
    """Whether a JSON value may be used: present, not null, not false, not
    a numeric zero and not an empty string."""
    t = F.schema_of_variant(v)
    as_double = F.try_variant_get(v, "$", "double")
    return (v.isNotNull() & (t != "VOID")
            & ~((t == "BOOLEAN") & ~F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False)))
            & ~(t.rlike(_NUMERIC_TYPE) & (as_double == 0))
            & ~((t == "STRING") & (F.try_variant_get(v, "$", "string") == "")))


def _number(v: Column) -> Column:
    """A JSON number, or a string holding one, as double; else NULL."""
    t, text = F.schema_of_variant(v), F.try_variant_get(v, "$", "string")
    typed = text.rlike(r"[\d.][dDfF]\s*$")  # a cast takes '12.5d' for a number
    return (F.when(t.rlike(_NUMERIC_TYPE), F.try_variant_get(v, "$", "double"))
            .when((t == "STRING") & ~typed, text.try_cast("double")))


def extract_json_quotes(payloads: DataFrame, field: str = "last",
                        fallback_field: str = "previousLast") -> DataFrame:
    """An index level from every quote payload.

    ``field`` is used when it is present and not null, numeric zero, false
    or an empty string; otherwise ``fallback_field``. The used value, a number or a
    numeric string, is the price ('0' gives 0.0). A body that is not a JSON
    object, or a used value that is absent, null or not numeric, is an
    error.
    """
    df = (_feed(payloads, "quote")
          .select("payload_id", "feed_key", "fetched_at", "body",
                  _json_document("body", f"struct<`{field}`:variant, `{fallback_field}`:variant>").alias("_v"))
          .withColumns({"_obj": F.col("_v").isNotNull(), "_main": F.col("_v")[field], "_fb": F.col("_v")[fallback_field]})
          .withColumn("_used", F.when(_truthy(F.col("_main")), F.col("_main")).otherwise(F.col("_fb")))
          .withColumn("_num", _number(F.col("_used"))))
    error = _errors((F.col("body").isNull(), "null_body"),
                    (F.col("_v").isNull(), "bad_json"),
                    (~F.coalesce(F.col("_obj"), F.lit(False)), "not_object"),
                    (F.col("_num").isNull(), "no_value"))
    return (df.withColumn("error", error)
            .select("payload_id", F.col("feed_key").alias("series_key"), "fetched_at",
                    F.when(F.col("error").isNull(), F.col("_num")).alias("price"), "error"))


# ---------------------------------------------------------------------------
# HTML pages
# ---------------------------------------------------------------------------

def page_text(payloads: DataFrame) -> DataFrame:
    """Plain text of every fund and coin page (NULL body gives NULL)."""
    return (payloads.where(F.col("feed").isin("fund", "coin"))
            .select("payload_id", html_to_text(F.col("body")).alias("text")))


FUND_DATE_PATTERN = r"(?U)NAV Datum\s*\n*\s*(\d{2}\.\d{2}\.\d{4})"
FUND_HEADER_DATE_PATTERN = r"(?U)[+\-]?[\d.,]+%\s*\([+\-]?[\d.,]+\)\s*(\d{2}\.\d{2}\.\d{4})"


def fund_price_pattern(currency_label: str) -> str:
    return r"(?U)\b" + re.escape(currency_label) + r"\s*\n+\s*([\d']+[.,]\d+)"


def extract_fund_navs(payloads: DataFrame, currency_label: str = "CHF") -> DataFrame:
    """A fund's NAV and NAV date from every fund page.

    On the page text, the price is the first number after the currency
    header across a line break (apostrophes dropped, comma read as the
    decimal point). The date follows ``NAV Datum``, or only if that is
    absent the percent-change header; it is set to 18:00. A missing
    pattern, an impossible date (no fallback then) or a price of zero or
    less is an error.
    """
    text = html_to_text(F.col("body"))
    df = (_feed(payloads, "fund")
          .select("payload_id", "feed_key", "fetched_at", "body", text.alias("_text"))
          .withColumn("_ptxt", _extract(F.col("_text"), fund_price_pattern(currency_label)))
          .withColumn("_dtxt", F.coalesce(_extract(F.col("_text"), FUND_DATE_PATTERN),
                                          _extract(F.col("_text"), FUND_HEADER_DATE_PATTERN)))
          .withColumn("_price", parse_grouped_number("_ptxt"))
          .withColumn("_date", F.try_to_date(F.col("_dtxt"), "dd.MM.yyyy")))
    error = _errors((F.col("body").isNull(), "null_body"),
                    (F.col("_ptxt").isNull(), "no_price"),
                    (F.col("_price").isNull(), "bad_number"),
                    (F.col("_dtxt").isNull(), "no_date"),
                    (F.col("_date").isNull(), "bad_date"),
                    (F.col("_price") <= 0, "not_positive"))
    ok = F.col("error").isNull()
    return (df.withColumn("error", error)
            .select("payload_id", F.col("feed_key").alias("series_key"), "fetched_at",
                    F.when(ok, F.col("_price")).alias("price"),
                    F.when(ok, at_hour("_date", 18)).alias("value_ts"), "error"))


STAMP_PATTERN = r"(?U)Verwendeter Kurs von:\s*(\d{2}\.\d{2}\.\d{4}\s+\d{2}:\d{2}:\d{2})"
_STAMP_PARTS = r"(?U)^(\d{2})\.(\d{2})\.(\d{4})\s+(\d{2}):(\d{2}):(\d{2})$"


def coin_price_pattern(label_pattern: str) -> str:
    return r"(?sU)" + label_pattern + r".*?([\d']+[.,]\d+)\s*\n+\s*([\d']+[.,]\d+)"


def _stamp_to_ts(c: Column) -> Column:
    day, month, year, hour, minute, second = (
        F.regexp_extract(c, _STAMP_PARTS, i).try_cast("int") for i in range(1, 7))
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when((second <= 59) & (minute <= 59) & (hour <= 23), ts)


def extract_coin_prices(payloads: DataFrame, label_pattern: str = r"20 Fr\.\s*Vreneli") -> DataFrame:
    """A coin's dealer buying price and the page's price stamp.

    After the coin label, the first two numbers separated by whitespace
    that includes a line break are the buying and selling price (shortest
    gap; the match may run into a later table row); the first is kept. The
    time is the last ``Verwendeter Kurs von:`` stamp on the page, even if an
    earlier one is newer. A missing pattern, an impossible stamp or a price
    of zero or less is an error.
    """
    text = html_to_text(F.col("body"))
    stamps = F.regexp_extract_all(F.col("_text"), _rx(STAMP_PATTERN), F.lit(1))
    df = (_feed(payloads, "coin")
          .select("payload_id", "feed_key", "fetched_at", "body", text.alias("_text"))
          .withColumn("_ptxt", _extract(F.col("_text"), coin_price_pattern(label_pattern)))
          .withColumn("_price", parse_grouped_number("_ptxt"))
          .withColumn("_stamp", F.try_element_at(stamps, F.lit(-1)))
          .withColumn("_ts", _stamp_to_ts(F.col("_stamp"))))
    error = _errors((F.col("body").isNull(), "null_body"),
                    (F.col("_ptxt").isNull(), "no_price"),
                    (F.col("_price").isNull(), "bad_number"),
                    (F.col("_stamp").isNull(), "no_stamp"),
                    (F.col("_ts").isNull(), "bad_stamp"),
                    (F.col("_price") <= 0, "not_positive"))
    ok = F.col("error").isNull()
    return (df.withColumn("error", error)
            .select("payload_id", F.col("feed_key").alias("series_key"), "fetched_at",
                    F.when(ok, F.col("_price")).alias("price"),
                    F.when(ok, F.col("_ts")).alias("value_ts"), "error"))


# ---------------------------------------------------------------------------
# Bars
# ---------------------------------------------------------------------------

def bar_window(bars: DataFrame, as_of: dt.datetime, days: int = 5) -> DataFrame:
    """Bars that count for pricing at ``as_of``: interval '1m' or '1d' and
    ``as_of - days < bar_ts <= as_of``."""
    lo = ts_literal(as_of - dt.timedelta(days=days))
    return bars.where(F.col("bar_interval").isin("1m", "1d")
                      & (F.col("bar_ts") > lo) & (F.col("bar_ts") <= ts_literal(as_of)))


def last_close(tickers: DataFrame, bars: DataFrame, symbols: DataFrame,
               as_of: dt.datetime, days: int = 5) -> DataFrame:
    """Price every ticker from the bars.

    The ticker is URL-decoded once into a symbol. A minute bar beats a daily
    bar, then the newest wins; among equal times a usable close beats a NULL
    or NaN one, then the larger close. Bars are reduced to one row per
    symbol before meeting the tickers (the aggregate combines map-side, so
    a symbol holding a large share of the bars costs no more than any
    other). ``status`` is 'no_bars', 'bad_close' or 'ok'.
    """
    best = (bar_window(bars, as_of, days)
            .groupBy("symbol")
            .agg(F.max(F.struct((F.col("bar_interval") == "1m").alias("minute"), "bar_ts",
                                is_usable("close").alias("usable"), "close")).alias("b")))
    priced = (tickers.select("security_id", decode_ticker("ticker").alias("symbol"))
              .join(best, "symbol", "left")
              .join(symbols.select("symbol", "currency"), "symbol", "left"))
    status = (F.when(F.col("b").isNull(), "no_bars")
              .when(~F.col("b.usable"), "bad_close").otherwise("ok"))
    return priced.select("security_id", "symbol",
                         F.when(status == "ok", F.col("b.close")).alias("price"),
                         "currency", status.alias("status"))


def ticker_bar_coverage(tickers: DataFrame, bars: DataFrame, as_of: dt.datetime,
                        days: int = 5) -> DataFrame:
    """Per ticker, the bars its pricing window holds and the newest one,
    plus the count of bars after ``as_of``."""
    lo, hi = ts_literal(as_of - dt.timedelta(days=days)), ts_literal(as_of)
    in_window = (F.col("bar_ts") > lo) & (F.col("bar_ts") <= hi)
    counts = (bars.where(F.col("bar_ts") > lo).groupBy("symbol")
              .agg(F.count_if(in_window & (F.col("bar_interval") == "1m")).alias("minute_bars"),
                   F.count_if(in_window & (F.col("bar_interval") == "1d")).alias("daily_bars"),
                   F.count_if(in_window & F.col("bar_interval").isin("1m", "1d")
                              & ~is_usable("close")).alias("bad_closes"),
                   F.max(F.when(in_window & F.col("bar_interval").isin("1m", "1d"),
                                F.col("bar_ts"))).alias("newest_bar_ts"),
                   F.count_if(F.col("bar_ts") > hi).alias("future_bars")))
    zero = F.lit(0).cast("long")
    return (tickers.select("security_id", decode_ticker("ticker").alias("symbol"))
            .join(counts, "symbol", "left")
            .select("security_id", "symbol",
                    F.coalesce("minute_bars", zero).alias("minute_bars"),
                    F.coalesce("daily_bars", zero).alias("daily_bars"),
                    F.coalesce("bad_closes", zero).alias("bad_closes"),
                    "newest_bar_ts",
                    F.coalesce("future_bars", zero).alias("future_bars")))
