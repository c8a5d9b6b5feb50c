"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by
a forward pass over its bytes; a text's score is the product over its words.
The piece probabilities are learnt by expectation maximisation: the expected
piece counts over all segmentations, from the forward and backward sums.

Both passes run on all distinct words of a slice of texts at once.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.common import broadcast_narrow, staged
from pricetide.llm.words import Words, bytes_hash, find_words, slices

LONGEST_PIECE = 8  # bytes
LONGEST_RUN = 24  # longer words are scored in runs of so many bytes
_FILTER_BITS = 20


class Pieces:
    """The vocabulary's lower-case word pieces, found by hash."""

    def __init__(self, vocabulary: list[bytes]):
        lower = {p.lower() for p in (v.strip() for v in vocabulary) if 0 < len(p) <= LONGEST_PIECE}
        word = {p for p in lower if all(b >= 0x80 or chr(b).isalnum() for b in p)}
        word |= {bytes([b]) for b in range(256) if b >= 0x80 or chr(b).isalnum() and not chr(b).isupper()}
        self.hashes = np.unique(np.array([bytes_hash(p) for p in word], np.uint64))
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are pieces, and the pieces' numbers."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        number = np.searchsorted(self.hashes, hashes[at])
        number[number == len(self.hashes)] = 0
        right = self.hashes[number] == hashes[at]
        return at[right], number[right]


def read_vocabulary(path: str) -> list[bytes]:
    """Byte strings of a rank file: base64 text and a rank on each line."""
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


@dataclass
class Lattice:
    """All pieces inside some byte runs: (start, length, runs, piece numbers)."""

    arcs: list[tuple[int, int, np.ndarray, np.ndarray]]
    sizes: np.ndarray

    @classmethod
    def of(cls, pieces: Pieces, words: Words, start: np.ndarray, end: np.ndarray) -> Lattice:
        """``start`` and ``end`` must come in order of falling length."""
        sizes, arcs = end - start, []
        for at in range(int(sizes.max(initial=0))):
            for size in range(1, LONGEST_PIECE + 1):
                n = np.searchsorted(-sizes, -(at + size), side="right")
                if n:
                    run, piece = pieces.find(words.byte_range_hash(start[:n] + at, start[:n] + at + size))
                    arcs.append((at, size, run, piece))
        return cls(arcs, sizes)

    def forward(self, p: np.ndarray) -> np.ndarray:
        """(end, run, language) summed probabilities; ``p`` is (piece, language)."""
        total = np.zeros((int(self.sizes.max(initial=0)) + 1, len(self.sizes), p.shape[1]))
        total[0] = 1
        for at, size, run, piece in self.arcs:
            total[at + size, run] += total[at, run] * p[piece]
        return total

    def expected(self, p: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Expected uses of each piece under the one language ``p``."""
        ahead = self.forward(p[:, None])[:, :, 0]
        back = np.zeros_like(ahead)
        back[self.sizes, np.arange(len(self.sizes))] = weight / ahead[self.sizes, np.arange(len(self.sizes))]
        uses = np.zeros(len(p))
        for at, size, run, piece in reversed(self.arcs):
            passed = p[piece] * back[at + size, run]
            back[at, run] += passed
            uses += np.bincount(piece, ahead[at, run] * passed, len(p))
        return uses


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words cut into byte runs, longest first: starts, ends, and for
    each run its word."""
    size = words.end - words.start
    cuts = -(-size // LONGEST_RUN)
    word = np.repeat(np.arange(len(size)), cuts)
    start = words.start[word] + (np.arange(len(word)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * LONGEST_RUN
    end = np.minimum(start + LONGEST_RUN, words.end[word])
    order = np.argsort(start - end, kind="stable")
    return start[order], end[order], word[order]


def _distinct(words: Words, mask: np.ndarray | None = None) -> tuple[Words, np.ndarray, np.ndarray]:
    at = np.arange(len(words.hash)) if mask is None else np.flatnonzero(mask)
    _, first, of, count = np.unique(words.hash[at], return_index=True, return_inverse=True, return_counts=True)
    pick = at[first]
    return Words(words.rows, words.row[pick], words.start[pick], words.end[pick], words.hash[pick], words.prefix), of, count


class WordScores:
    """Log probabilities of words under every language, remembered by word
    hash. It is broadcast as one object, so a Python worker keeps it from task
    to task; it starts afresh once it holds ``limit`` words."""

    def __init__(self, pieces: Pieces, share: np.ndarray, limit: int = 1_000_000):
        self.pieces, self.share, self.limit = pieces, share, limit
        self.hashes, self.log = np.zeros(0, np.uint64), np.zeros((0, share.shape[1]))

    def of(self, words: Words) -> np.ndarray:
        """(word, language) log probabilities of distinct words in order of hash."""
        if len(self.hashes) > self.limit:
            self.hashes, self.log = self.hashes[:0], self.log[:0]
        new = ~np.isin(words.hash, self.hashes, assume_unique=True)
        start, end, word = _runs(Words(words.rows, *(x[new] for x in (words.row, words.start, words.end, words.hash)), words.prefix))
        log = np.zeros((int(new.sum()), self.share.shape[1]))
        for a in range(0, len(start), 1 << 15):
            part = slice(a, a + (1 << 15))
            lattice = Lattice.of(self.pieces, words, start[part], end[part])
            np.add.at(log, word[part], np.log(lattice.forward(self.share)[lattice.sizes, np.arange(len(lattice.sizes))]))
        hashes = np.concatenate([self.hashes, words.hash[new]])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.log = hashes[order], np.concatenate([self.log, log])[order]
        return self.log[np.searchsorted(self.hashes, words.hash)]


def learn_pieces(labelled: DataFrame, vocabulary: list[bytes], lang_col: str = "lang", text_col: str = "text",
                 texts_per_language: int = 2000, rounds: int = 4) -> tuple[Pieces, list[str], np.ndarray]:
    """The pieces, the languages and (piece, language) log probabilities.

    The model is fitted on at most ``texts_per_language`` different texts of
    each language, those with the smallest hashes; the languages are all values
    of ``lang_col``. Rows without text or language are left out.
    """
    spark = labelled.sparkSession
    rows = (labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
            .where("lang is not null and text is not null").withColumn("k", F.xxhash64("text")))
    picked = rows.select("lang", "k").distinct()
    for group in ("lang, k & 63", "lang"):  # by parts first, so that no task ranks a whole language
        picked = (picked.selectExpr("lang", "k", f"row_number() over (partition by {group} order by k) as n")
                  .where(F.col("n") <= texts_per_language).select("lang", "k"))
    picked = staged(picked)
    languages = sorted(r["lang"] for r in picked.select("lang").distinct().collect())
    sample = staged(rows.join(broadcast_narrow(picked), ["lang", "k"]).dropDuplicates(["lang", "k"]).select("lang", "text"))
    pieces = Pieces(vocabulary)
    share = np.full((len(pieces.hashes), len(languages)), 1 / len(pieces.hashes))

    for _ in range(rounds if languages else 0):
        model = spark.sparkContext.broadcast((pieces, languages, share))

        def run(batches):
            pieces, languages, share = model.value
            uses = np.zeros_like(share)
            for batch in batches:
                lang = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
                for first, n in slices(batch.column("text")):
                    words = find_words(batch.column("text").slice(first, n))
                    for k in np.unique(lang[first:first + n]):
                        some, _, count = _distinct(words, lang[first:first + n][words.row] == k)
                        start, end, word = _runs(some)
                        if len(start):
                            uses[:, k] += Lattice.of(pieces, words, start, end).expected(share[:, k], count[word])
            piece, k = np.nonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(k), pa.array(uses[piece, k])], names=["piece", "lang", "uses"])

        uses = sample.mapInArrow(run, "piece long, lang long, uses double").groupBy("piece", "lang").agg(F.sum("uses").alias("uses")).toPandas()
        count = np.full(share.shape, 0.1)
        count[uses["piece"], uses["lang"]] += uses["uses"]
        share = count / count.sum(axis=0)
    return pieces, languages, share


def identify_language(documents: DataFrame, model: tuple[Pieces, list[str], np.ndarray], keep: dict[str, Column],
                      text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, with ``lang_pred`` and ``score``.

    ``score`` is the share of the predicted language in the per-word
    likelihood (0 to 1). Texts that are NULL or have no letters get ``und``
    and 0, as does every text if no language was learnt; ties go to the
    first language by name.
    """
    pieces, languages, share = model
    shared = documents.sparkSession.sparkContext.broadcast(WordScores(pieces, share))
    rows = documents.select(*(c.alias(n) for n, c in keep.items()), F.col(text_col).cast("string").alias("_text"),
                            F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))

    names = list(keep)

    def run(batches):
        scores = shared.value
        for batch in batches:
            for first, n in slices(batch.column("_text"), 1 << 22):
                words = find_words(batch.column("_text").slice(first, n))
                some, of, _ = _distinct(words)
                log = scores.of(some)
                total = np.stack([np.bincount(words.row, log[of, k], n) for k in range(len(languages))] or [np.zeros(n)], axis=1)
                known = np.asarray(batch.column("_letters").slice(first, n)) & (words.per_row() > 0) & bool(languages)
                each = total / np.maximum(words.per_row(), 1)[:, None]
                odds = np.exp(each - each.max(axis=1, keepdims=True))
                best = total.argmax(axis=1)
                score = np.where(known, odds.max(axis=1) / odds.sum(axis=1), 0.0)
                called = [languages[b] if k else "und" for b, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, n) for c in names), pa.array(called, pa.string()), pa.array(score)],
                    names=[*names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in keep)
    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double")
