"""Benchmark decontamination by winnowing.

A window is ``window`` consecutive words of a benchmark item (an item with
fewer words is one window). Each window is represented by the smallest hash
of the k-word runs inside it. Texts that share a window share its smallest
run, so comparing these fingerprints finds every shared window, and each hit
is then extended to the whole window.

The corpus is read once. A bit table of fixed size, marking the benchmark's
fingerprints, lets tasks discard nearly all positions where they stand; what
survives is joined exactly with the benchmark's windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.common import staged
from pricetide.llm.words import Words, find_words, slices

TABLE_BITS = 24

_WINDOW = pa.struct([("first", pa.int32()), ("size", pa.int32()), ("print", pa.int64()), ("words", pa.int64())])


def _windows(words: Words, size: int, full: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and hash of every window of ``size`` words.

    Full windows take the smallest run of k words inside them; shorter ones
    (whole short items) are their own fingerprint."""
    hashes, whole = words.runs(size)
    if size < full:
        prints = hashes
    else:
        k = size // 2 + 1
        runs, _ = words.runs(k)
        prints = runs[:len(hashes)].copy()
        for i in range(1, size - k + 1):
            np.minimum(prints, runs[i:i + len(hashes)], out=prints)
    at = np.flatnonzero(whole)
    return at, prints[at], hashes[at]


def _benchmark_windows(window: int):
    def run(batches):
        for batch in batches:
            for first, n in slices(batch.column("text")):
                words = find_words(batch.column("text").slice(first, n))
                count = words.per_row()
                for size in range(1, window + 1):
                    at, prints, hashes = _windows(words, size, window)
                    row = words.row[at]
                    keep = (count[row] == size) | (count[row] > size) & (size == window)
                    yield pa.RecordBatch.from_pydict({
                        "item": batch.column("item").take(pa.array(row[keep] + first)),
                        "size": pa.array(np.full(keep.sum(), size, np.int32)),
                        "print": pa.array(prints[keep].view(np.int64)),
                        "words": pa.array(hashes[keep].view(np.int64))})
    return run


def _document_windows(table, sizes: list[int], window: int):
    def run(batches):
        bits = np.unpackbits(np.frombuffer(table.value, np.uint8), bitorder="little").view(bool)
        for batch in batches:
            for first, n in slices(batch.column("text")):
                words = find_words(batch.column("text").slice(first, n))
                count = words.per_row()
                begins = np.cumsum(count) - count
                found = []
                for size in sizes:
                    at, prints, hashes = _windows(words, size, window)
                    hit = bits[prints >> np.uint64(64 - TABLE_BITS)]
                    at, row = at[hit], words.row[at[hit]]
                    found.append((row, at - begins[row], np.full(len(at), size), prints[hit], hashes[hit]))
                row, at, size, prints, hashes = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.uint64)] * 5
                order = np.argsort(row, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(row.astype(np.int64), minlength=n))])
                hits = pa.StructArray.from_arrays(
                    [pa.array(at[order].astype(np.int32)), pa.array(size[order].astype(np.int32)),
                     pa.array(prints[order].view(np.int64)), pa.array(hashes[order].view(np.int64))], fields=list(_WINDOW))
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(first, n), "n_words": pa.array(count.astype(np.int64)),
                    "hits": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), hits)})
    return run


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, n_words, n_hit, n_items, items,
    contaminated``.

    ``n_hit`` counts the document's words inside any occurrence of a
    benchmark window, ``items`` lists the items with occurring windows as
    sorted strings. NULL and empty texts have no words and are clean, as are
    all documents if the benchmark is empty; items without words match nothing.
    Items without id count as hits but are not listed. Repeated rows and repeated ids are judged row by row. Further
    columns of either table are ignored.
    """
    spark = documents.sparkSession
    id_type = documents.schema[id_col].dataType.simpleString()
    items = staged(
        benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
        .mapInArrow(_benchmark_windows(window), "item string, size int, print long, words long").distinct())
    sizes = [r["size"] for r in items.select("size").distinct().collect()]
    marks = (items.select(F.shiftrightunsigned("print", 64 - TABLE_BITS).alias("bit"))
             .groupBy(F.shiftright("bit", 3).alias("byte"))
             .agg(F.bit_or(F.expr("shiftleft(1, int(bit & 7))")).alias("value")).toPandas())
    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    table[marks["byte"].to_numpy(np.int64)] = marks["value"].to_numpy(np.uint8)
    marked = staged(
        documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(_document_windows(spark.sparkContext.broadcast(table.tobytes()), sizes, window),
                    f"id {id_type}, n_words long, hits array<struct<first:int,size:int,print:long,words:long>>")
        .withColumn("row", F.monotonically_increasing_id()))
    spans = (marked.where(F.size("hits") > 0).select("row", F.inline("hits"))
             .join(items, ["print", "size", "words"])
             .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"),
                                 F.array_sort(F.collect_set(F.struct("first", (F.col("first") + F.col("size")).alias("stop")))).alias("spans")))
    covered = F.expr("""aggregate(spans, named_struct('n', 0L, 'upto', 0),
        (a, s) -> named_struct('n', a.n + greatest(0, s.stop - greatest(a.upto, s.first)), 'upto', greatest(a.upto, s.stop)),
        a -> a.n)""")
    found = spans.select("row", "items", covered.alias("n_hit"))
    return marked.drop("hits").join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))
