"""The price history as Parquet partitioned by ``value_day``.

Writes replace only the days they carry (dynamic partition overwrite);
every other day keeps its files. Counts are taken before the write,
because a lazy plan over the store would re-read replaced files.
Parquet has no MERGE; a database target uses :func:`write_prices_jdbc`,
which stages rows for one set-based MERGE on the database side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide import schemas
from pricetide.functions.times import date_literal
from pricetide.operators.history import DAY, on_days, with_value_day
from pricetide.schemas import PRICE_COLUMNS
from pricetide.session import ensure_checkpoint_dir
from pricetide.sources import paths

STORE_SCHEMA = T.StructType(list(schemas.PRICES.fields) + [T.StructField(DAY, schemas.DATE)])


def by_day(rows: DataFrame) -> DataFrame:
    """Lay rows out for a day-partitioned write: range-partitioned by (day,
    security), so a large day is split over many writers while a small day
    stays in one file, and sorted by security within each file, which keeps
    Parquet row-group statistics useful for security filters."""
    return rows.repartitionByRange(DAY, "security_id").sortWithinPartitions(DAY, "security_id", "value_ts")


def read_store(spark: SparkSession, location: str) -> DataFrame:
    """The stored history with its partition column ``value_day``."""
    return spark.read.schema(STORE_SCHEMA).parquet(location)


def rewritten_history(prices: DataFrame, location: str) -> DataFrame:
    """The stored ``prices`` with the days written below ``location`` in place
    of theirs. A run thus writes the days it changes and copies nothing else."""
    spark = prices.sparkSession
    if not paths.exists(spark, location):
        return prices.select(*PRICE_COLUMNS)
    rewritten = read_store(spark, location)
    days = collect_days(rewritten.select(DAY))  # at most one per calendar day
    others = with_value_day(prices).where(~F.col(DAY).isin([date_literal(d) for d in days]))
    return others.select(*PRICE_COLUMNS).unionByName(rewritten.select(*PRICE_COLUMNS))


def init_store(prices: DataFrame, location: str) -> None:
    """Write a whole history once, partitioned by value day."""
    (by_day(with_value_day(prices).select(*PRICE_COLUMNS, DAY))
     .write.mode("overwrite").partitionBy(DAY).parquet(location))


def write_days(history: DataFrame, location: str, days: list[dt.date]) -> int:
    """Replace the given days of the store with the rows ``history`` holds
    for them and return the number of rows written. Days not listed keep
    their files; a listed day without rows is left as it was (compaction
    never empties a day, and an upsert only adds rows).

    The new rows are staged with ``checkpoint`` first, so the write never
    reads the files it replaces.
    """
    if not days:
        return 0
    ensure_checkpoint_dir(history.sparkSession)
    rows = with_value_day(on_days(history, days)).select(*PRICE_COLUMNS, DAY).checkpoint()
    n = rows.count()
    (by_day(rows).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY).parquet(location))
    return n


def write_prices_jdbc(history: DataFrame, url: str, staging_table: str, **options) -> None:
    """Stage rows in a database table for a set-based MERGE into the
    history table (run by the database, keyed on security and time)."""
    writer = history.select(*PRICE_COLUMNS).write.format("jdbc").option("url", url) \
        .option("dbtable", staging_table).mode("overwrite")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()


def collect_days(days: DataFrame) -> list[dt.date]:
    """Distinct days of a small day frame (one row per calendar day)."""
    return sorted(r[0] for r in days.distinct().collect() if r[0] is not None)


def write_prices(prices: DataFrame, location: str, days: list[dt.date] | None = None) -> int:
    """Persist a history: the whole of it when ``days`` is None (the first
    write of a store), else only the listed days, replacing them. Returns
    the number of rows written, counted before any file is replaced."""
    if days is None:
        staged = with_value_day(prices).select(*PRICE_COLUMNS, DAY)
        n = staged.count()
        init_store(staged, location)
        return n
    return write_days(prices, location, days)
