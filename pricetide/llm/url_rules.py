"""URL rules as a cascade of Bloom filters.

A rule is a host and a path prefix; it fits the host, its subdomains and all
paths that start with the prefix. Every URL therefore has a few candidate
keys: each ending of its host with each prefix of its path. A rule fits if its
key is among them.

A Bloom filter of the listed keys answers yes for all of them and for a few
others. As the candidate keys of the whole corpus are known, those others can
be found and put in a second filter, its false positives among the listed
keys in a third, and so on until a level has none. The cascade is then exact
for every key of the corpus, far smaller than the list and read by every task,
so that no URL is joined or shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pricetide.llm.common import staged

# Largest filter that is broadcast: 64 MB, room for about 50 million keys.
MAX_BITS = 1 << 29


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From the end of the host to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, path_sizes: list[int]) -> Column:
    """Host endings joined with path prefixes of the given sizes, longest first."""
    parts = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    prefixes = F.array(*(F.substring(path, 1, n) for n in path_sizes))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))
    longest_first = lambda a, b: F.length(b) - F.length(a)
    return F.when(host != "", F.array_sort(F.array_distinct(keys), longest_first)).otherwise(F.array().cast("array<string>"))


def _probes(hashes: np.ndarray, count: int, bits: int) -> np.ndarray:
    """``count`` bit places for each 64-bit hash."""
    low, high = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32) | np.uint64(1)
    return (low[:, None] + high[:, None] * np.arange(count, dtype=np.uint64)) % np.uint64(bits)


@dataclass
class BloomFilter:
    """Bits, read at ``count`` places of a key's hash under ``seed``."""

    seed: int
    count: int
    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, n: int, false_rate: float, seed: int) -> BloomFilter:
        """The filter of ``n`` keys in column ``key``. Spark sets the bits; the
        driver gets them as bytes, at most ``MAX_BITS``."""
        count = max(1, round(-np.log2(false_rate)))
        size = 64 * int(np.ceil(n * -np.log2(false_rate) / np.log(2) / 64))

        @arrow_udf("array<long>")
        def places(hashes: pa.Array) -> pa.Array:
            at = _probes(np.asarray(hashes).view(np.uint64), count, size).astype(np.int64)
            return pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * count, pa.int32()), pa.array(at.ravel()))

        marks = (keys.select(places(F.xxhash64(F.lit(seed), "key")).alias("at")).select(F.explode("at").alias("at"))
                 .groupBy(F.shiftright("at", 3).alias("byte"))
                 .agg(F.bit_or(F.expr("shiftleft(1, int(at & 7))")).alias("value")).toPandas())
        bits = np.zeros(size // 8, np.uint8)
        bits[marks["byte"].to_numpy(np.int64)] = marks["value"].to_numpy(np.uint8)
        return cls(seed, count, bits)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        at = _probes(hashes.view(np.uint64), self.count, 8 * len(self.bits))
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)


def build_cascade(universe: DataFrame) -> list[BloomFilter] | None:
    """Filters that answer exactly for every key of ``universe (key, listed)``,
    distinct keys with a flag; None if they would be too large to broadcast."""
    holds, others, filters = universe.where("listed").select("key"), universe.where("not listed").select("key"), []
    n, m = holds.count(), others.count()
    while n:
        rate = 0.5 if filters or not m else min(0.5, 0.7 * n / m)
        if n * -np.log2(rate) / np.log(2) > MAX_BITS:
            return None
        filters.append(BloomFilter.of(holds, n, rate, seed=len(filters)))
        passes = _passes(universe, filters[-1])
        holds, others = staged(others.where(passes(F.xxhash64(F.lit(filters[-1].seed), "key")))), holds
        n, m = holds.count(), n
    return filters


def _passes(df: DataFrame, level: BloomFilter):
    shared = df.sparkSession.sparkContext.broadcast(level)
    return arrow_udf(lambda hashes: pa.array(shared.value.passes(np.asarray(hashes))), "boolean")


def listed_keys(df: DataFrame, keys: str, filters: list[BloomFilter]) -> Column:
    """For an array column of keys, whether each is listed.

    The first level that a key fails decides: failing an even level (counted
    from 0) means not listed, an odd one listed; a key that passes all levels
    belongs to the last one."""
    shared = df.sparkSession.sparkContext.broadcast(filters)

    @arrow_udf("array<boolean>")
    def test(*hashes: pa.Array) -> pa.Array:
        flat = [np.asarray(h.flatten()) for h in hashes]
        listed, open_ = np.zeros(len(flat[0]), bool), np.ones(len(flat[0]), bool)
        for i, level in enumerate(shared.value):
            open_ &= level.passes(flat[i])
            listed[open_] = i % 2 == 0
        sizes = np.asarray(pa.compute.list_value_length(hashes[0]).fill_null(0))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(listed))

    if not filters:
        return F.transform(keys, lambda k: F.lit(False))
    hashes = lambda seed: F.transform(keys, lambda k: F.xxhash64(F.lit(seed), k))
    return test(*(hashes(f.seed) for f in filters))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """``id_col, host, path, rule, verdict`` for every page.

    ``rules (host, path, verdict)`` has the verdicts ``allow`` and ``block``.
    The longest rule that fits decides (of equally long ones that with the
    longer host; a rule listed with both verdicts blocks); ``rule`` is its
    host and path. Where none fits, ``rule`` is NULL and the verdict is
    ``otherwise``. NULL URLs and those without ``://`` have an empty host
    and path and no rule. Repeated pages are judged one by one; further
    columns are ignored. Lists too large for broadcast filters are joined
    with the corpus's keys instead.
    """
    listed = rules.where("host is not null and path is not null").select(
        F.concat(F.lower("host"), "path").alias("key"), F.length("path").alias("size"), "verdict")
    sizes = sorted(r["size"] for r in listed.select("size").distinct().collect())
    judged = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = judged.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), sizes))
    universe = judged.select(F.explode("keys").alias("key")).distinct()
    marks = listed.groupBy("key").agg(F.bool_or(F.col("verdict") == "block").alias("blocks"))
    universe = staged(universe.join(marks, "key", "left"))
    cascades = [build_cascade(universe.select("key", F.coalesce(c, F.lit(False)).alias("listed")))
                for c in (F.col("blocks"), ~F.col("blocks"))]
    if None in cascades:
        found = (judged.withColumn("row", F.monotonically_increasing_id()).select("row", "id", "host", "path", F.posexplode_outer("keys").alias("at", "key"))
                 .join(universe.where("blocks is not null"), "key", "left").groupBy("row", "id", "host", "path")
                 .agg(F.min(F.when(F.col("blocks").isNotNull(), F.struct("at", "key", "blocks"))).alias("first")))
        found = found.select("id", "host", "path", F.col("first.key").alias("rule"), F.col("first.blocks").alias("blocks"))
    else:
        blocked, allowed = (listed_keys(judged, "keys", c) for c in cascades)
        found = judged.select("id", "host", "path", F.arrays_zip("keys", blocked.alias("b"), allowed.alias("a")).alias("keys"))
        found = found.select("id", "host", "path", F.get(F.filter("keys", lambda k: k["b"] | k["a"]), F.lit(0)).alias("first"))
        found = found.select("id", "host", "path", F.col("first.keys").alias("rule"), F.col("first.b").alias("blocks"))
    verdict = F.when(F.col("blocks"), "block").when(~F.col("blocks"), "allow").otherwise(otherwise)
    return found.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"))
