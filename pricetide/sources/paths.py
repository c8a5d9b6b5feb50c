"""File-system checks through Spark's Hadoop configuration, so they work on
any store Spark can read (local, HDFS, object stores)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pricetide.session import work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def join_files(spark: SparkSession, folder: str, target: str, head: str = "", skip: int = 0, tail: str = "") -> None:
    """Join the part files of a folder that Spark wrote, in order, into the file
    ``target``, replacing it. The first ``skip`` bytes of the first part with
    content are left out. Bytes are copied by buffer, so no file has to fit in
    memory."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    source, parts = _fs(spark, folder)
    goal, path = _fs(spark, target)
    files = [f for f in source.listStatus(parts) if f.getPath().getName().startswith("part-") and f.getLen() > 0]
    out = goal.create(path, True)
    out.write(bytearray(head.encode()))
    for file in sorted(files, key=lambda f: f.getPath().getName()):
        part = source.open(file.getPath())
        part.seek(skip)
        skip = 0
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(part, out, conf, False)
        part.close()
    out.write(bytearray(tail.encode()))
    out.close()


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder in the shared work folder that goes when the block ends."""
    folder = work_dir(spark, job)
    try:
        yield folder
    finally:
        fs, made = _fs(spark, folder)
        fs.delete(made, True)
