import datetime as dt
import os
import tempfile

import pytest

from pricetide import schemas


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    ckpt = tempfile.mkdtemp(prefix="run-")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", ckpt)
         .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "4096")
         .getOrCreate())
    s.sparkContext.setLogLevel("OFF")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def prices_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICES)


def quotes_df(spark, rows):
    return spark.createDataFrame(rows, schemas.QUOTES)


def payloads_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PAYLOADS)


def sorted_rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
