"""Landed raw responses as files: ``<feed>/<feed_key>/<payload_id>.raw``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Path layout of a landed response: feed, feed key and payload id.
_PATH = r"/([^/]+)/([^/]+)/([^/]+)\.raw$"


def _keys(path_col):
    return [F.regexp_extract(path_col, _PATH, i).alias(name)
            for i, name in ((3, "payload_id"), (1, "feed"), (2, "feed_key"))]


def scan_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read every landed response below ``path``.

    Files are read with Spark's binary-file source (declared schema, one
    row per file, read in parallel). Feed, feed key and payload id come
    from the path; ``body`` is the bytes decoded as UTF-8 with each invalid
    sequence replaced by U+FFFD, so undecodable bytes never fail the job.

    File sources list zero-length files but do not read them, so the rows
    read are joined to the source's own listing; what is only listed has an
    empty body and 0 bytes.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.raw")
             .load(path))
    listed = spark.createDataFrame([(f,) for f in files.inputFiles()], "file string")
    read = files.select(F.input_file_name().alias("file"), F.col("length").alias("n_bytes"),
                        F.make_valid_utf8(F.col("content").cast("string")).alias("body"))
    name = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))  # listed names are URIs, in which + is a plain sign
    return listed.join(read, "file", "left").select(
        *_keys(name), F.coalesce("n_bytes", F.lit(0).cast("long")).alias("n_bytes"), F.coalesce("body", F.lit("")).alias("body"))
