"""Effective-dated parameter log: validity, current versions and timelines.

A log row holds one version of one parameter of one security, valid from
``valid_from`` to ``valid_to`` inclusive (NULL = open). Only ``valid_to`` is
compared with the run date, so a version starting in the future already
counts as valid; ``strict=True`` also requires ``valid_from`` on or before
the run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.config import PARAM_SOURCE, PARAM_TICKER
from pricetide.functions.times import date_literal

LOG_COLUMNS = ["security_id", "parameter_id", "parameter_value", "valid_from", "valid_to"]


def is_valid(run_date: dt.date, strict: bool = False) -> Column:
    cond = F.col("valid_to").isNull() | (F.col("valid_to") >= date_literal(run_date))
    if strict:
        cond = cond & (F.col("valid_from") <= date_literal(run_date))
    return cond


def valid_parameters(log: DataFrame, parameter_id: int, run_date: dt.date,
                     strict: bool = False) -> DataFrame:
    """Log rows of one parameter still valid on ``run_date`` (inclusive).
    Repeated rows stay repeated."""
    return (log.where((F.col("parameter_id") == parameter_id) & is_valid(run_date, strict))
            .select(*LOG_COLUMNS))


VALID_PARAMETERS_SQL = """
SELECT security_id, parameter_id, parameter_value, valid_from, valid_to FROM parameter_log
WHERE parameter_id = 21 AND (valid_to IS NULL OR valid_to >= DATE '2025-01-15')
"""


def _newest_version() -> Column:
    # Greatest valid_from, then the greater value (NULL lowest), then an open
    # valid_to, then the later valid_to.
    return F.max(F.struct("valid_from", "parameter_value",
                          F.col("valid_to").isNull().alias("open"), "valid_to")).alias("v")


def current_parameter(log: DataFrame, parameter_id: int, run_date: dt.date,
                      strict: bool = False) -> DataFrame:
    """Each security's current version of one parameter.

    Among the valid rows the greatest ``valid_from`` wins (even in the
    future unless ``strict``); ties go to the greater value, then an open
    ``valid_to``, then the later ``valid_to``. An expired newest version
    never wins; an older open one does.
    """
    return (valid_parameters(log, parameter_id, run_date, strict)
            .groupBy("security_id").agg(_newest_version())
            .select("security_id", "v.parameter_value", "v.valid_from", "v.valid_to"))


CURRENT_PARAMETER_SQL = """
SELECT security_id, parameter_value, valid_from, valid_to FROM (
  SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY valid_from DESC,
    parameter_value DESC NULLS LAST, (valid_to IS NULL) DESC, valid_to DESC NULLS LAST) AS rn
  FROM parameter_log WHERE parameter_id = 21 AND (valid_to IS NULL OR valid_to >= DATE '2025-01-15'))
WHERE rn = 1
"""


def parameter_as_of(log: DataFrame, run_date: dt.date, strict: bool = False) -> DataFrame:
    """Every security's current value of every parameter on ``run_date``."""
    return (log.where(is_valid(run_date, strict))
            .groupBy("security_id", "parameter_id").agg(_newest_version())
            .select("security_id", "parameter_id", "v.parameter_value", "v.valid_from"))


PARAMETER_AS_OF_SQL = """
SELECT security_id, parameter_id, parameter_value, valid_from FROM (
  SELECT *, row_number() OVER (PARTITION BY security_id, parameter_id ORDER BY valid_from DESC,
    parameter_value DESC NULLS LAST, (valid_to IS NULL) DESC, valid_to DESC NULLS LAST) AS rn
  FROM parameter_log WHERE valid_to IS NULL OR valid_to >= DATE '2025-01-15')
WHERE rn = 1
"""


def securities_for_source(log: DataFrame, source: str, run_date: dt.date) -> DataFrame:
    """Distinct securities with a valid data-source row naming ``source``
    exactly (case and trailing spaces matter)."""
    return (valid_parameters(log, PARAM_SOURCE, run_date)
            .where(F.col("parameter_value") == F.lit(source))
            .select("security_id").distinct())


SECURITIES_FOR_SOURCE_SQL = """
SELECT DISTINCT security_id FROM parameter_log
WHERE parameter_id = 20 AND parameter_value = 'Yahoo Finance'
  AND (valid_to IS NULL OR valid_to >= DATE '2025-01-15')
"""


def active_tickers(log: DataFrame, securities: DataFrame, source: str,
                   run_date: dt.date) -> DataFrame:
    """Securities to price from the ticker feed, with the still-encoded
    current ticker and the master name. ``is_active`` is not tested, and
    two valid source rows still give one row."""
    sourced = securities_for_source(log, source, run_date)
    tickers = current_parameter(log, PARAM_TICKER, run_date)
    return (tickers.join(sourced, "security_id", "left_semi")
            .join(securities.select("security_id", "name"), "security_id")
            .select("security_id", F.col("parameter_value").alias("ticker"), "name"))


ACTIVE_TICKERS_SQL = """
WITH t AS (""" + CURRENT_PARAMETER_SQL + """),
s AS (""" + SECURITIES_FOR_SOURCE_SQL + """)
SELECT t.security_id, t.parameter_value AS ticker, m.name FROM t
JOIN securities m ON m.security_id = t.security_id
WHERE t.security_id IN (SELECT security_id FROM s)
"""


def parameter_snapshot(log: DataFrame) -> DataFrame:
    """Security, parameter and value of every log row (validity dropped,
    expired versions and repeats kept)."""
    return log.select("security_id", "parameter_id", "parameter_value")


PARAMETER_SNAPSHOT_SQL = "SELECT security_id, parameter_id, parameter_value FROM parameter_log"


def _versions(log: DataFrame) -> DataFrame:
    """Distinct versions numbered per security and parameter by valid_from,
    value (NULL first) and valid_to (NULL last)."""
    w = (Window.partitionBy("security_id", "parameter_id")
         .orderBy(F.col("valid_from").asc(), F.col("parameter_value").asc_nulls_first(),
                  F.col("valid_to").asc_nulls_last()))
    return (log.select(*LOG_COLUMNS).distinct()
            .withColumn("version_no", F.row_number().over(w))
            .withColumn("next_valid_from", F.lead("valid_from").over(w))
            .withColumn("next_value", F.lead("parameter_value").over(w))
            .withColumn("has_next", F.lead(F.lit(True)).over(w).isNotNull()))


def parameter_timeline(log: DataFrame) -> DataFrame:
    """Ordered versions with overlap and inversion flags.

    ``overlaps_next`` is true when a next version exists and ``valid_to`` is
    open or on or after its ``valid_from``; ``inverted`` when ``valid_to``
    lies before ``valid_from``.
    """
    v = _versions(log)
    overlaps = F.col("has_next") & (F.col("valid_to").isNull()
                                    | (F.col("valid_to") >= F.col("next_valid_from")))
    inverted = F.coalesce(F.col("valid_to") < F.col("valid_from"), F.lit(False))
    return v.select("security_id", "parameter_id", "version_no", "parameter_value",
                    "valid_from", "valid_to", "next_valid_from",
                    overlaps.alias("overlaps_next"), inverted.alias("inverted"))


PARAMETER_TIMELINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM parameter_log),
v AS (SELECT *,
  CAST(row_number() OVER w AS INTEGER) AS version_no,
  lead(valid_from) OVER w AS next_valid_from,
  lead(1) OVER w AS has_next
  FROM d WINDOW w AS (PARTITION BY security_id, parameter_id
    ORDER BY valid_from ASC, parameter_value ASC NULLS FIRST, valid_to ASC NULLS LAST))
SELECT security_id, parameter_id, version_no, parameter_value, valid_from, valid_to, next_valid_from,
  (has_next IS NOT NULL AND (valid_to IS NULL OR valid_to >= next_valid_from)) AS overlaps_next,
  coalesce(valid_to < valid_from, false) AS inverted
FROM v
"""


def ticker_changes(log: DataFrame) -> DataFrame:
    """Every change of ticker between consecutive versions (compared
    exactly; two NULLs are equal), dated by the later version."""
    v = _versions(log.where(F.col("parameter_id") == PARAM_TICKER))
    return (v.where(F.col("has_next") & ~F.col("parameter_value").eqNullSafe(F.col("next_value")))
            .select("security_id", F.col("next_valid_from").alias("changed_on"),
                    F.col("parameter_value").alias("old_ticker"),
                    F.col("next_value").alias("new_ticker")))


TICKER_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM parameter_log WHERE parameter_id = 21),
v AS (SELECT *, lead(valid_from) OVER w AS next_valid_from, lead(parameter_value) OVER w AS next_value,
  lead(1) OVER w AS has_next
  FROM d WINDOW w AS (PARTITION BY security_id, parameter_id
    ORDER BY valid_from ASC, parameter_value ASC NULLS FIRST, valid_to ASC NULLS LAST))
SELECT security_id, next_valid_from AS changed_on, parameter_value AS old_ticker, next_value AS new_ticker
FROM v WHERE has_next IS NOT NULL AND parameter_value IS DISTINCT FROM next_value
"""


def duplicate_source_rows(log: DataFrame, run_date: dt.date) -> DataFrame:
    """Securities with two or more valid data-source rows on ``run_date``:
    row count (repeats included) and distinct exact values."""
    return (valid_parameters(log, PARAM_SOURCE, run_date)
            .groupBy("security_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("parameter_value").alias("n_values"))
            .where(F.col("n_rows") >= 2))


DUPLICATE_SOURCE_ROWS_SQL = """
SELECT security_id, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT parameter_value) AS BIGINT) AS n_values
FROM parameter_log WHERE parameter_id = 20 AND (valid_to IS NULL OR valid_to >= DATE '2025-01-15')
GROUP BY security_id HAVING count(*) >= 2
"""


def expired_tickers(log: DataFrame, source: str, run_date: dt.date) -> DataFrame:
    """Ticker-fed securities whose ticker versions have all expired, with
    the version of greatest ``valid_to`` (ties: later ``valid_from``, then
    the greater value)."""
    newest = F.max(F.struct("valid_to", "valid_from", "parameter_value")).alias("v")
    return (log.where(F.col("parameter_id") == PARAM_TICKER)
            .groupBy("security_id")
            .agg(newest, F.count_if(is_valid(run_date)).alias("n_valid"))
            .where(F.col("n_valid") == 0)
            .join(securities_for_source(log, source, run_date), "security_id", "left_semi")
            .select("security_id", F.col("v.parameter_value").alias("last_ticker"),
                    F.col("v.valid_to").alias("expired_on")))


EXPIRED_TICKERS_SQL = """
WITH t AS (SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY valid_to DESC NULLS LAST,
    valid_from DESC, parameter_value DESC NULLS LAST) AS rn,
  count(*) FILTER (WHERE valid_to IS NULL OR valid_to >= DATE '2025-01-15') OVER (PARTITION BY security_id) AS n_valid
  FROM parameter_log WHERE parameter_id = 21)
SELECT security_id, parameter_value AS last_ticker, valid_to AS expired_on FROM t
WHERE rn = 1 AND n_valid = 0 AND security_id IN (""" + SECURITIES_FOR_SOURCE_SQL + """)
"""


def flatten_parameter_log(log: DataFrame) -> DataFrame:
    """The log without overlaps: at most one value per security, parameter and day.

    On each day the covering version with the greatest ``valid_from`` counts, of
    equal ones that with the greater value, so an older version takes over again
    when a newer one ends first. Each row is one longest run of days with the
    same value; ``valid_to`` is NULL while it is open.

    Repeated versions are folded before they are gathered by security and
    parameter, which leaves at most one per start day and value.
    """
    key = ["security_id", "parameter_id"]
    versions = (log.where("valid_to is null or valid_to >= valid_from").groupBy(*key, "valid_from", "parameter_value")
                .agg(F.bool_or(F.col("valid_to").isNull()).alias("open"), F.max("valid_to").alias("valid_to"))
                .groupBy(*key).agg(F.collect_list(F.struct("valid_from", "parameter_value", "open", "valid_to")).alias("v")))
    ends = F.transform(F.filter("v", lambda v: ~v["open"]), lambda v: F.date_add(v["valid_to"], 1))
    starts = F.array_sort(F.array_distinct(F.concat(F.col("v.valid_from"), ends)))  # days on which the value may change

    def winner(day):
        return F.array_max(F.filter("v", lambda v: (v["valid_from"] <= day) & (v["open"] | (v["valid_to"] >= day))))

    pieces = (versions.withColumn("days", starts)
              .withColumn("piece", F.explode(F.transform("days", lambda day, i: F.struct(
                  day.alias("start"), F.date_sub(F.get("days", i + 1), 1).alias("end"), winner(day).alias("w")))))
              .where("piece.w is not null").select(*key, "piece.start", "piece.end", F.col("piece.w.parameter_value").alias("parameter_value")))
    order = Window.partitionBy(*key).orderBy("start")
    joined = F.lag("parameter_value").over(order).eqNullSafe(F.col("parameter_value")) & (F.date_add(F.lag("end").over(order), 1) == F.col("start"))
    runs = (pieces.withColumn("new", (~F.coalesce(joined, F.lit(False))).cast("int"))
            .withColumn("run", F.sum("new").over(order)))
    return (runs.groupBy(*key, "run").agg(F.first("parameter_value").alias("parameter_value"), F.min("start").alias("valid_from"),
                                          F.max(F.struct(F.col("end").isNull().alias("open"), "end")).alias("last"))
            .select(*key, "parameter_value", "valid_from", F.col("last.end").alias("valid_to")))


FLATTEN_PARAMETER_LOG_SQL = """
WITH v AS (SELECT DISTINCT * FROM parameter_log WHERE valid_to IS NULL OR valid_to >= valid_from),
b AS (SELECT security_id, parameter_id, valid_from AS d FROM v
      UNION SELECT security_id, parameter_id, valid_to + 1 FROM v WHERE valid_to IS NOT NULL),
i AS (SELECT *, lead(d) OVER (PARTITION BY security_id, parameter_id ORDER BY d) - 1 AS e FROM b),
w AS (SELECT i.security_id, i.parameter_id, i.d, i.e, v.parameter_value FROM i JOIN v ON v.security_id = i.security_id
        AND v.parameter_id = i.parameter_id AND v.valid_from <= i.d AND (v.valid_to IS NULL OR v.valid_to >= i.d)
      QUALIFY row_number() OVER (PARTITION BY i.security_id, i.parameter_id, i.d ORDER BY v.valid_from DESC, v.parameter_value DESC NULLS LAST) = 1),
c AS (SELECT *, CASE WHEN lag(e) OVER o + 1 = d AND lag(parameter_value) OVER o IS NOT DISTINCT FROM parameter_value THEN 0 ELSE 1 END AS n
      FROM w WINDOW o AS (PARTITION BY security_id, parameter_id ORDER BY d)),
g AS (SELECT *, sum(n) OVER (PARTITION BY security_id, parameter_id ORDER BY d) AS run FROM c)
SELECT security_id, parameter_id, any_value(parameter_value) AS parameter_value, min(d) AS valid_from,
  CASE WHEN count(*) = count(e) THEN max(e) END AS valid_to
FROM g GROUP BY security_id, parameter_id, run
"""
