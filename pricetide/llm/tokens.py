"""Exact token counts and token ids of whole texts, from a table in each task.

The tokenizer's split rule never joins the characters before a space with
those after it, so a text can be cut before every space that follows a
non-blank character. The pieces repeat a lot: each is looked up once for many
texts, and only pieces not met before go through the tokenizer, many at a time.
Texts with a blank before such a cut, or with one of the tokenizer's special
strings, are encoded whole.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from pricetide.llm.words import slices

# What a worker remembers before it starts again from the shared table: a
# million pieces of at most 64 characters, so never more than a few hundred MB.
WORKER_PIECES = 1_000_000
LONGEST_PIECE = 64
SLICE_BYTES = 1 << 22
ENCODED_TOGETHER = 50


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from the contents of its JSON file."""
    return Tokenizer.from_str(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token counts of the pieces that the tokenizer's own vocabulary lists as
    whole words: the most frequent ones, never more than its entries."""
    tokenizer = load_tokenizer(definition)
    words = [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())]
    words = [w[1:] for w in words if w[:1] == " " and w[1:] and not any(c.isspace() or c == "�" for c in w[1:])]
    found = tokenizer.encode_batch_fast([" " + w for w in words], add_special_tokens=False)
    return {w: len(e.ids) for w, e in zip(words, found)}


class PieceTable:
    """Encodings of text pieces: their token ids as bytes of ``dtype``, or only
    their numbers of tokens if there is none.

    It is broadcast as one object, so a Python worker keeps what it has
    learnt from task to task."""

    def __init__(self, definition: str, dtype: str | None = None, known: dict | None = None):
        self.tokenizer, self.dtype, self.known = load_tokenizer(definition), dtype, known or {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self.starts = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])  # a leading space
        self.pieces = dict(self.known)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        return [np.array(e.ids, np.int64) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def values(self, ids: np.ndarray, bounds: list[int]) -> list:
        """What is kept of the ids between neighbouring bounds."""
        if self.dtype is None:
            return [end - start for start, end in zip(bounds, bounds[1:])]
        data, size = ids.astype(self.dtype).tobytes(), np.dtype(self.dtype).itemsize
        return [data[start * size:end * size] for start, end in zip(bounds, bounds[1:])]

    def after_space(self, pieces: list[str]) -> list:
        """The values of pieces with the space before them. Many go through the
        tokenizer as one text, whose tokens are divided at the spaces."""
        groups = [pieces[i:i + ENCODED_TOGETHER] for i in range(0, len(pieces), ENCODED_TOGETHER)]
        out = []
        for group, ids in zip(groups, self.encode([" " + " ".join(g) for g in groups])):
            bounds = np.flatnonzero(self.starts[ids])
            if len(bounds) == len(group) and bounds[0] == 0:
                out += self.values(ids, [*bounds.tolist(), len(ids)])
            else:
                out += self.alone([" " + w for w in group])
        return out

    def alone(self, texts: list[str]) -> list:
        return [self.values(ids, [0, len(ids)])[0] for ids in self.encode(texts)]

    def lookup(self, texts: pa.Array) -> tuple[list, np.ndarray, np.ndarray]:
        """Values, the number of the value for every piece in order, and the
        first piece of each text (and their total)."""
        texts = texts.fill_null("")
        split = pa.compute.split_pattern(texts, " ")
        bounds = np.asarray(split.offsets).astype(np.int64)
        bounds -= bounds[0]
        coded = split.flatten().dictionary_encode()
        place, words = np.array(coded.indices, np.int64), coded.dictionary.to_pylist()
        # A piece that ends in a blank may belong together with the next one.
        loose = np.array([not w or w[-1].isspace() for w in words], bool)
        special = np.zeros(len(texts), bool)
        for text in self.special:
            special |= np.asarray(pa.compute.match_substring(texts, text))
        first = bounds[:-1]
        apart = loose[place]
        apart[first] &= (np.diff(bounds) > 1) & np.array([words[i] != "" for i in place[first]], bool)
        whole = special | (np.add.reduceat(apart, first, dtype=np.int64) > 0 if len(first) else special)

        if len(self.pieces) > WORKER_PIECES:
            self.pieces = dict(self.known)
        values = [None if blank else self.pieces.get(w) for w, blank in zip(words, loose)]
        new = [i for i, (value, blank) in enumerate(zip(values, loose)) if value is None and not blank]
        if special.any():  # their pieces are not looked up and must not be learnt
            new = [i for i in new if not any(s in words[i] for s in self.special)]
        for i, value in zip(new, self.after_space([words[i] for i in new])):
            values[i] = value
            if len(words[i]) <= LONGEST_PIECE:
                self.pieces[words[i]] = value

        # The first piece has no space before it; whole texts count as a first piece only.
        nothing = 0 if self.dtype is None else b""
        values = [nothing if value is None else value for value in values]
        values.append(nothing)
        place[np.repeat(whole, np.diff(bounds))] = len(values) - 1
        begin = [text if entire else words[i] for text, entire, i in zip(texts.to_pylist(), whole, np.asarray(coded.indices)[first])]
        place[first] = len(values) + np.arange(len(first))
        return values + self.alone(begin), place, bounds

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text, for a table without ``dtype``."""
        found = []
        for first, n in slices(texts, SLICE_BYTES):
            values, place, bounds = self.lookup(texts.slice(first, n))
            found.append(np.add.reduceat(np.array(values, np.int64)[place], bounds[:-1]))
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each text, for a table with ``dtype``."""
        values, place, bounds = self.lookup(texts)
        flat = np.frombuffer(b"".join(values), self.dtype)
        size = np.array([len(v) for v in values], np.int64) // np.dtype(self.dtype).itemsize
        begin, size = (np.cumsum(size) - size)[place], size[place]
        ends = np.concatenate([[0], np.cumsum(size)])
        return np.split(flat[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])], ends[bounds[1:-1]])


def count_tokens(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """``id_col, n_bytes, n_tokens, over_limit`` for every row.

    Counts are those of the tokenizer's own library without added tokens;
    its special strings inside texts count as it treats them. NULL counts as
    the empty text (0 tokens). Further columns are ignored, repeated rows
    stay. Nothing is shuffled: the shared table of frequent pieces goes to
    the workers, which encode what it lacks and remember it.
    """
    definition = read_definition(tokenizer_path)
    shared = documents.sparkSession.sparkContext.broadcast(PieceTable(definition, known=frequent_lengths(definition)))
    id_type = documents.schema[id_col].dataType.simpleString()

    def run(batches):
        table = shared.value
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(table.counts(batch.column("text")))],
                                             names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return (documents.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
            .mapInArrow(run, f"id {id_type}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def token_count(spark: SparkSession, tokenizer_path: str, text: Column) -> Column:
    """The number of tokens of each text, as ``count_tokens`` gives it."""
    definition = read_definition(tokenizer_path)
    shared = spark.sparkContext.broadcast(PieceTable(definition, known=frequent_lengths(definition)))

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.counts(texts))

    return count(F.coalesce(text.cast("string"), F.lit("")))


def id_type_of(definition: str) -> str:
    """The smallest little-endian integer type that holds every id."""
    return "<u2" if load_tokenizer(definition).get_vocab_size() <= 1 << 16 else "<u4"
