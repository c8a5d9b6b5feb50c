"""Helpers shared by the corpus operators."""

from __future__ import annotations

import atexit
import contextlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.session import work_dir

# Rows of a few fixed-width columns (under 64 bytes each) that may be
# broadcast: at most about 64 MB.
BROADCAST_ROWS = 1_000_000
ROWS_PER_FILE = 4_000


_folders: dict[str, str] = {}


def _remove(spark: SparkSession, folder: str) -> None:
    with contextlib.suppress(Exception):  # the session may have ended already
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def files_for(rows: int) -> int:
    """How many files suit a table of ``rows`` rows, for ``staged``."""
    return max(1, -(-rows // ROWS_PER_FILE))


def staged(df: DataFrame, files: int | None = None) -> DataFrame:
    """``df`` computed once and read back from the shared work folder, in at
    most ``files`` files if given: writing many tiny ones takes longer than
    the work itself.

    A written table also cuts what the optimizer infers about a plan; in
    loops those inferences would double with every round. The process
    removes its own staging folder when it ends."""
    spark = df.sparkSession
    app = spark.sparkContext.applicationId
    if app not in _folders:
        _folders[app] = work_dir(spark, "staged")
        atexit.register(_remove, spark, _folders[app])
    path = f"{_folders[app]}/{uuid.uuid4().hex}"
    (df.coalesce(files) if files else df).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_narrow(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a staged frame of fixed-width columns if its row
    count proves it small; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if df.count() <= rows else df


def text_keys(text: Column) -> list[Column]:
    """Two 64-bit hashes ``_k1, _k2`` that together identify a text; NULL
    counts as the empty text."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("_k1"), F.xxhash64(F.lit(1), text).alias("_k2")]
