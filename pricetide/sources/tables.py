"""Read the stored tables of a table folder with their declared schemas.

A table folder holds one Parquet dataset per table, named
``<table>.parquet``. Schemas are declared, never inferred, so a drifted
file fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).prices``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def scan_jdbc(spark: SparkSession, url: str, table: str, schema_name: str,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None,
              **options) -> DataFrame:
    """Read a table from a database with Spark's JDBC source.

    With a numeric ``partition_column`` and bounds the read is split into
    ``partitions`` parallel range queries. ``preferTimestampNTZ`` keeps
    database datetimes zone-less, as in the stored Parquet tables.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load()
    wanted = schemas.TABLES[schema_name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in wanted.fields])


def scan_table(spark: SparkSession, table: str, location: str, **options) -> DataFrame:
    """Read one stored table by name with its declared schema.

    ``location`` is a folder of ``<table>.parquet`` datasets, or a JDBC URL
    (``jdbc:...``), in which case ``options`` go to :func:`scan_jdbc`
    (``dbtable`` defaults to the table name).
    """
    if location.startswith("jdbc:"):
        dbtable = options.pop("dbtable", table)
        return scan_jdbc(spark, location, dbtable, table, **options)
    return read_table(spark, location, table)
