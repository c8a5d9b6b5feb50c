"""The export bundle: six datasets published as JSON with row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.config import RunConfig
from pricetide.operators import analytics, history, master, parameters
from pricetide.sinks.json_export import export_json


def bundle_datasets(securities: DataFrame, prices: DataFrame, distributions: DataFrame,
                    metric_values: DataFrame, log: DataFrame, cfg: RunConfig) -> dict[str, DataFrame]:
    """The six export datasets, by published name."""
    return {
        "securities": master.active_securities(securities),
        "prices": history.trailing_prices(prices, cfg.as_of, cfg.trailing_days),
        "latest_prices": history.latest_prices(prices),
        "distributions": analytics.distribution_history(distributions),
        "values": analytics.metric_history(metric_values),
        "parameter_log": parameters.parameter_snapshot(log),
    }


# Datasets whose defining query sorts them.
SORTED_DATASETS = ("securities", "prices", "distributions", "values")


def published_records(spark: SparkSession, path: str, datasets: list[str]) -> DataFrame:
    """The records of the array files below ``path``: ``dataset, position, security_id, date_text``.

    ``position`` is the place in the array, from 0, and NULL for datasets
    without an order; ``date_text`` is the record's time or ex-date as written.

    The export gives every record a line of its own, so a file is read in
    blocks by many tasks. Each line must hold what one JSON array has at its
    place: ``[`` or ``,`` and a record, and ``]`` at the end; else reading fails.
    """
    block = ["dataset", "block"]
    lines = (spark.read.option("lineSep", "\n").text([f"{path}/{name}.json" for name in datasets])
             .select(F.regexp_replace("_metadata.file_name", r"\.json$", "").alias("dataset"),
                     F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"), "value"))
    # A block's lines have consecutive ids, so its first id and the lines before it give their places.
    whole = Window.partitionBy("dataset")
    blocks = (lines.groupBy(*block).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
              .select(*block, F.sum("n").over(whole).alias("lines"),
                      (F.sum("n").over(whole.orderBy("block")) - F.col("n") - F.col("first")).alias("shift")))
    placed = lines.join(F.broadcast(blocks), block).withColumn("position", F.col("id") + F.col("shift"))
    start, end = F.col("position") == 0, F.col("position") == F.col("lines") - 1
    fits = (F.when(end, F.col("value") == F.when(start, "[]").otherwise("]"))
            .otherwise(F.substring("value", 1, 1) == F.when(start, "[").otherwise(",")))
    record = F.from_json(F.expr("substring(value, 2)"), "SecurityID long, ValueDate string, ExDate string", {"mode": "FAILFAST"})
    return (placed.where(F.when(fits, ~end).otherwise(F.raise_error(F.concat(F.lit("not one JSON array: "), "dataset"))))
            .withColumn("record", record)
            .select("dataset", F.when(F.col("dataset").isin(*SORTED_DATASETS), F.col("position")).alias("position"),
                    F.col("record.SecurityID").alias("security_id"), F.coalesce("record.ValueDate", "record.ExDate").alias("date_text")))


def export_bundle(datasets: dict[str, DataFrame], path: str, single_file: bool = False) -> DataFrame:
    """Write each dataset below ``path`` (replacing the previous export) and
    return one row per dataset with the number of records written, counted
    while writing. An empty dataset is still written and reported with 0."""
    spark = next(iter(datasets.values())).sparkSession
    rows = []
    for name, df in datasets.items():
        target = f"{path}/{name}.json" if single_file else f"{path}/{name}"
        rows.append((name, export_json(df, target, single_file)))
    return spark.createDataFrame(rows, "dataset string, rows bigint").select(
        "dataset", F.col("rows").cast("long"))
