"""Exact deduplication as a stream with keyed state.

New files are read as a stream. The state, kept on the executors' disks by
RocksDB and backed up in the checkpoint, never expires: for each digest it
has the number of copies, the id of the document that stays and the file and
row where its text lies. Rows are combined per task before they reach the
state, so a text copied millions of times costs one row per task.

A digest seen more than once is a hit. Hits are confirmed on their full
texts before they count as copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.common import broadcast_narrow, staged
from pricetide.session import work_dir
from pricetide.sources.paths import is_dir

# State on disk, without the megabytes that each of many small stores would reserve ahead.
_STATE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
          "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def update_seen(rows: DataFrame, checkpoint: str) -> DataFrame:
    """Fold all new files of the stream ``rows (digest, id, file, row)`` into
    the state under ``checkpoint``; returns ``digest, copies, stays``."""
    spark = rows.sparkSession
    seen = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.max(F.struct("id", "file", "row")).alias("stays"))
    before = {name: spark.conf.get(name, None) for name in _STATE}
    for name, value in _STATE.items():
        spark.conf.set(name, value)
    try:
        (seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
        state = spark.read.format("statestore").load(checkpoint)
        count, stays = state.schema["value"].dataType.names
        return staged(state.select("key.digest", F.col("value")[count].alias("copies"), F.col("value")[stays].alias("stays")))
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def read_growing(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table, a folder or a single file, as a stream of its files."""
    reader = spark.readStream.schema(schema)
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def exact_duplicates(spark: SparkSession, path: str, id_col: str = "doc_id", text_col: str = "text",
                     checkpoint: str | None = None, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document of the Parquet table at ``path``: ``id_col,
    keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the largest id stays; if rows repeat that
    id, the last of them by file and row. NULL counts as the empty text and
    NULL ids as the smallest. With a ``checkpoint`` from an earlier run only
    files added since are folded into its state; without one the state is
    new. Further columns are ignored.
    """
    table = spark.read.parquet(path)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def located(df: DataFrame, *more: Column) -> DataFrame:
        return df.select(digest(text).alias("digest"), F.col(id_col).alias("id"), F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.row_index").alias("row"), *more)

    stream = located(read_growing(spark, path, table.schema))
    seen = update_seen(stream, checkpoint or work_dir(spark, "exact-duplicates"))
    hits = broadcast_narrow(staged(seen.where("copies > 1").select("digest")))
    # Two texts that share a digest are told apart by a second hash.
    copies = (located(table, text.alias("text")).join(hits, "digest").groupBy("digest", "text")
              .agg(F.count(F.lit(1)).alias("copies"), F.max(F.struct("id", "file", "row")).alias("stays"))
              .select("digest", F.xxhash64("text").alias("other"), "copies", "stays"))
    rows = located(table, F.xxhash64(text).alias("other"), F.sha2(text, 256).alias("text_sha256"))
    return rows.join(staged(copies.where("copies > 1")), ["digest", "other"], "left").select(
        F.col("id").alias(id_col), F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("stays.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (F.col("copies").isNull() | (F.struct("id", "file", "row").eqNullSafe(F.col("stays")))).alias("kept"), "text_sha256")
