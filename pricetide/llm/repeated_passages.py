"""Removal of passages that repeat word for word anywhere in the corpus.

A window is ``window`` consecutive words of one document. Windows with equal
words are found by seed and extend. Every window's seed is the smallest hash of
the shorter word runs inside it, so equal windows have equal seeds, and
neighbouring windows mostly share one. Seeds that occur once end there. Around
each of the others the match is extended both ways at once, to all neighbouring
windows with that seed; inside a long repeat this whole stretch occurs again.
Where it doesn't, at the ends of repeats, its windows are counted one by one and
those without an equal are struck out. What is left are the maximal repeats.

No two occurrences are ever paired: they are counted by seed and content, so a
passage in a third of all documents costs as much as any other text of its
length. Bloom filters of bounded size carry the seeds of interest back to the texts;
a seed marked by chance causes more counting but no other result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.common import staged
from pricetide.llm.words import mix, slices

SEED_WORDS = 24
STRETCH = 32  # windows
BITS_PER_HASH = 32
MOST_BITS = 30
PROBES = 4

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD6E8FEB86659FD93


@dataclass
class _Texts:
    """Some consecutive texts as bytes, and where their words lie."""

    raw: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray

    def first_word(self) -> np.ndarray:
        """The index of each text's first word, and the number of all words."""
        return np.searchsorted(self.start, self.offsets)

    def word_hashes(self) -> np.ndarray:
        if not len(self.start):
            return np.zeros(0, np.uint64)
        size = np.diff(np.append(self.start, len(self.raw)))
        powers = np.full(size.max(), _BYTE_STEP, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers)
        place = np.arange(self.start[0], len(self.raw)) - np.repeat(self.start, size)
        codes = np.where(_SPACE[self.raw[self.start[0]:]], np.uint64(0), _CODES[self.raw[self.start[0]:]])
        return mix(np.add.reduceat(codes * powers[place], self.start - self.start[0]))


def _split(texts: pa.Array) -> _Texts:
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~_SPACE[raw]
    border = np.zeros(len(raw) + 1, bool)
    border[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return _Texts(raw, offsets, start, end, np.searchsorted(offsets, start, side="right") - 1)


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, from runs of doubling length."""
    total, held, piece, length = np.zeros(len(words) + 1, np.uint64), 0, words, 1
    while True:
        if size & length:
            ahead = piece[held:]
            total = total[:len(ahead)] + ahead * np.uint64(pow(_WORD_STEP, held, 1 << 64))
            held += length
        if held == size:
            return mix(total)
        piece = piece[:max(0, len(piece) - length)] + piece[length:] * np.uint64(pow(_WORD_STEP, length, 1 << 64))
        length *= 2


def _sliding(pick, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` neighbouring values."""
    length = 1
    while 2 * length <= size:
        values = pick(values[:max(0, len(values) - length)], values[length:])
        length *= 2
    rest = size - length
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def _windows(texts: _Texts, words: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all seed runs, the seed of each window and which windows lie
    within one text."""
    runs = _run_hashes(words, seed)
    n = max(0, len(words) - window + 1)
    return runs, _sliding(np.minimum, runs, window - seed + 1)[:n], texts.row[:n] == texts.row[len(words) - n:]


def _count_seeds(window: int, seed: int):
    """Seeds and how often they occur in each slice of texts."""
    def run(batches):
        for batch in batches:
            for first, n in slices(batch.column("text")):
                texts = _split(batch.column("text").slice(first, n))
                if len(texts.start) < window:
                    continue
                runs, smallest, whole = _windows(texts, texts.word_hashes(), window, seed)
                span = window - seed + 1
                held = np.concatenate([np.zeros(span - 1, np.uint64), np.where(whole, smallest, np.uint64(0)), np.zeros(span - 1, np.uint64)])
                found, times = np.unique(runs[_sliding(np.maximum, held, span) == runs], return_counts=True)
                yield pa.RecordBatch.from_pydict({"seed": pa.array(found.view(np.int64)), "n": pa.array(times)})
    return run


def _marked(texts: _Texts, tables: list[_HashTable], window: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, seed and hash of the windows whose seeds all tables mark."""
    if len(texts.start) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    words = texts.word_hashes()
    _, smallest, whole = _windows(texts, words, window, seed)
    at = np.flatnonzero(whole)
    for table in tables:
        at = at[table.marks(smallest[at])]
    return at, smallest[at], _run_hashes(words, window)[at]


class _HashTable:
    """A Bloom filter of 64-bit hashes, built on the executors and shared with all tasks.

    It has ``BITS_PER_HASH`` bits for each hash, but never more than
    ``2**MOST_BITS`` (128 MB). In a corpus with more repeated seeds than that
    suits, more windows are marked by chance and counted, at worst all."""

    def __init__(self, hashes: DataFrame):
        """Marks the first column of a staged table without repeated rows."""
        self.bits = min(MOST_BITS, max(20, (BITS_PER_HASH * hashes.count()).bit_length()))
        self.mask = (1 << self.bits) - 1
        value = F.col(hashes.columns[0])
        step = F.shiftrightunsigned(value, MOST_BITS).bitwiseAND(F.lit(self.mask)).bitwiseOR(F.lit(1))
        places = F.array(*[(value.bitwiseAND(F.lit(self.mask)) + step * i).bitwiseAND(F.lit(self.mask)) + 1 for i in range(PROBES)])
        parts = (hashes.select(F.explode(places).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
        table = np.zeros((1 << self.bits) // 8, np.uint8)
        for part, bits in parts.toLocalIterator():
            table[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
        self.table = hashes.sparkSession.sparkContext.broadcast(table.tobytes())

    def marks(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes are in the table or look like it."""
        table = np.frombuffer(self.table.value, np.uint8)
        step = hashes >> np.uint64(MOST_BITS) & np.uint64(self.mask) | np.uint64(1)
        found = np.ones(len(hashes), bool)
        for i in range(PROBES):
            bit = hashes + step * np.uint64(i) & np.uint64(self.mask)
            found &= table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
        return found


def _stretches(repeated, window: int, seed: int):
    """Seeds and hashes of the stretches of neighbouring windows around them.

    The first and last window of a stretch overlap or touch, so together with
    its length they stand for all of its words."""
    longest = min(STRETCH, window)

    def run(batches):
        for batch in batches:
            for first, n in slices(batch.column("text")):
                texts = _split(batch.column("text").slice(first, n))
                at, seeds, words = _marked(texts, [repeated], window, seed)
                if not len(at):
                    continue
                row = texts.row[at]
                begin = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (seeds[1:] != seeds[:-1]) | (row[1:] != row[:-1])))
                size = np.diff(np.append(begin, len(at)))
                begin = np.flatnonzero((np.arange(len(at)) - np.repeat(begin, size)) % longest == 0)
                size = np.diff(np.append(begin, len(at)))
                whole = mix(words[begin] + mix(words[begin + size - 1] + size.astype(np.uint64)))
                yield pa.RecordBatch.from_pydict({"seed": pa.array(seeds[begin].view(np.int64)), "stretch": pa.array(whole.view(np.int64))})
    return run


def _end_windows(repeated, ends, window: int, seed: int):
    """The windows around seeds at the ends of repeats: row key, first word,
    seed, hash."""
    def run(batches):
        for batch in batches:
            for first, n in slices(batch.column("text")):
                texts = _split(batch.column("text").slice(first, n))
                at, seeds, words = _marked(texts, [repeated, ends], window, seed)
                row = texts.row[at]
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column("key").take(pa.array(row + first)), "start": pa.array((at - texts.first_word()[row]).astype(np.int32)),
                    "seed": pa.array(seeds.view(np.int64)), "words": pa.array(words.view(np.int64))})
    return run


def _cut(repeated, window: int, seed: int):
    """Each text without the words of its repeated windows: those around
    repeated seeds but for the ``single`` ones."""
    def run(batches):
        for batch in batches:
            for first, n in slices(batch.column("text")):
                texts = _split(batch.column("text").slice(first, n))
                begins = texts.first_word()
                at, _, words = _marked(texts, [repeated], window, seed)
                single = batch.column("single").slice(first, n)
                start, hashed = (np.asarray(x) for x in single.flatten().flatten())
                start = start + np.repeat(begins[:-1], np.asarray(pa.compute.list_value_length(single).fill_null(0)))
                place = np.searchsorted(at, start)  # rows with equal keys may bring each other's windows
                own = (place < len(at)) & (np.append(at, -1)[place] == start) & (np.append(words, 0)[place] == hashed.view(np.uint64))
                at = np.delete(at, place[own])
                depth = np.zeros(len(texts.start) + 1, np.int64)
                np.add.at(depth, at, 1)
                np.add.at(depth, at + window, -1)
                kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
                # Each kept word keeps the byte after it as its space, but for a text's last one.
                last = np.append(texts.row[kept][1:] != texts.row[kept][:-1], True)[:len(kept)]
                edge = np.zeros(len(texts.raw) + 2, np.int8)
                edge[texts.start[kept]] += 1
                np.add.at(edge, texts.end[kept] + ~last, -1)
                keep = np.cumsum(edge[:-2], dtype=np.int8) > 0
                raw = np.where(_SPACE[texts.raw], np.uint8(0x20), texts.raw)[keep]
                ends = np.concatenate([[0], np.cumsum(keep)])[texts.offsets]
                words = np.diff(begins)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(first, n), "n_words": pa.array(words),
                    "n_removed": pa.array(words - np.bincount(texts.row[kept], minlength=n)),
                    "text": pa.LargeStringArray.from_buffers(n, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(raw)).cast(pa.string())})
    return run


def drop_repeated_passages(documents: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, n_words, n_removed, text``.

    Words are separated by ASCII white space and compared as they are. A word
    goes if any window of ``window`` words around it also starts anywhere else,
    in the same document or another one; ``text`` holds the other words, joined
    by one space. All windows are judged on the input, so every copy of a
    passage goes.

    NULL and empty texts have no words and give an empty text; texts shorter
    than a window keep all words. Repeated rows count as copies, repeated and
    NULL ids are judged row by row, an empty table gives an empty one, and
    further columns are ignored.
    """
    if window < 2:
        raise ValueError("a window needs two words or more")
    seed = min(SEED_WORDS, window - 1)
    id_type = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("key", F.xxhash64("id", "text"))
    seeds = texts.select("text").mapInArrow(_count_seeds(window, seed), "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    repeated = _HashTable(staged(seeds.where("n > 1").drop("n")))
    stretches = texts.select("text").mapInArrow(_stretches(repeated, window, seed), "seed long, stretch long").groupBy("seed", "stretch").agg(F.count(F.lit(1)).alias("n"))
    ends = _HashTable(staged(stretches.where("n = 1").select("seed").distinct()))
    windows = texts.select("key", "text").mapInArrow(_end_windows(repeated, ends, window, seed), "key long, start int, seed long, words long")
    single = staged(windows.groupBy("seed", "words").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key"), F.min("start").alias("start"))
                    .where("n = 1").select("key", "start", "words").repartition("key")
                    .groupBy("key").agg(F.collect_list(F.struct("start", "words")).alias("single")))
    struck = _HashTable(single)

    @F.pandas_udf("boolean")
    def has_single(keys: pd.Series) -> pd.Series:
        return pd.Series(struck.marks(keys.to_numpy().view(np.uint64)))

    # Only texts that may have single windows are shuffled to meet them.
    flagged = texts.withColumn("has_single", has_single("key"))
    joined = flagged.where("has_single").join(single, "key", "left").select("id", "text", "single")
    others = flagged.where("not has_single").select("id", "text", F.lit(None).cast(single.schema["single"].dataType).alias("single"))
    return (joined.union(others).mapInArrow(_cut(repeated, window, seed), f"id {id_type}, n_words long, n_removed long, text string")
            .withColumnRenamed("id", id_col))
