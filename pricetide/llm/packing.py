"""Token-id sequences of fixed length, packed by best-fit decreasing.

Documents are encoded, ended by a separator id and packed into rows of
``length`` ids. A document longer than a row is cut into full rows and a
remainder, so no token is lost. Each task packs its own documents in blocks
of bounded size; no data moves between tasks, and a task that runs again
makes the same rows.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.tokens import SLICE_BYTES, PieceTable, id_type_of, read_definition
from pricetide.llm.words import slices

BLOCK_TOKENS = 1 << 21


class CapacityTree:
    """A segment tree over free capacities, to find the fullest open row that
    still has room: the smallest capacity of at least ``size`` in use."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)

    def add(self, capacity: int, change: int = 1) -> None:
        at = capacity + self.leaves
        while at:
            self.open[at] += change
            at >>= 1

    def best(self, size: int) -> int | None:
        at = size + self.leaves
        if self.open[at]:
            return size
        while at > 1:
            if not at & 1 and self.open[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if self.open[2 * at] else 2 * at + 1
                return at - self.leaves
            at >>= 1
        return None


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers; no row's sizes sum to more than ``capacity``."""
    tree, rows, by_free = CapacityTree(capacity), [], defaultdict(list)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        free = tree.best(sizes[item])
        if free is None:
            rows.append([])
            at, free = len(rows) - 1, capacity
        else:
            at = by_free[free].pop()
            tree.add(free, -1)
        rows[at].append(item)
        by_free[free - sizes[item]].append(at)
        tree.add(free - sizes[item])
    return rows


def _pack_block(ids: list, tokens: list[np.ndarray], length: int, pad: int, id_type: pa.DataType) -> pa.RecordBatch:
    segments = [(d, at, min(length, len(t) - at)) for d, t in enumerate(tokens) for at in range(0, len(t), length)]
    rows = best_fit_decreasing([s[2] for s in segments], length)
    matrix = np.full((len(rows), length), pad, tokens[0].dtype)
    places = np.zeros((len(rows), length), "<u4")
    bounds = []
    for r, row in enumerate(rows):
        at = 0
        bounds.append([0])
        for d, start, size in (segments[i] for i in row):
            matrix[r, at:at + size] = tokens[d][start:start + size]
            places[r, at:at + size] = np.arange(size)
            at += size
            bounds[-1].append(at)
    return pa.RecordBatch.from_arrays(
        [pa.array([[ids[segments[i][0]] for i in row] for row in rows], pa.list_(id_type)),
         pa.array([[segments[i][1] for i in row] for row in rows], pa.list_(pa.int32())),
         pa.array(bounds, pa.list_(pa.int32())),
         pa.array([x.tobytes() for x in matrix], pa.binary()), pa.array([x.tobytes() for x in places], pa.binary())],
        names=["doc_ids", "doc_offsets", "segment_bounds", "token_ids", "positions"])


def pack_tokens(documents: DataFrame, tokenizer_path: str, length: int = 2048, separator: int = 50256,
                id_col: str = "doc_id", text_col: str = "text", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per packed sequence.

    * ``doc_ids`` and ``doc_offsets``: for each segment its document and the
      token of that document at which it starts;
    * ``segment_bounds``: 0 and the cumulative segment lengths;
    * ``token_ids``: ``length`` little-endian ids (16 bits if the vocabulary
      allows, else 32), padded with the separator after the last segment;
    * ``positions``: ``length`` 32-bit positions that restart at 0 in every
      segment.

    Every document ends with ``separator``, so NULL and empty texts take one
    token. Repeated rows are packed as they come; further columns are
    ignored; an empty table gives no rows.
    """
    definition = read_definition(tokenizer_path)
    dtype = id_type_of(definition)
    shared = documents.sparkSession.sparkContext.broadcast(PieceTable(definition, dtype))
    id_type = documents.schema[id_col].dataType.simpleString()

    def run(batches):
        table, kind, end = shared.value, None, np.array([separator], dtype)
        ids, tokens, held = [], [], 0
        for batch in batches:
            kind = batch.schema.field("id").type
            for first, n in slices(batch.column("text"), SLICE_BYTES):
                ids += batch.column("id").slice(first, n).to_pylist()
                for found in table.ids(batch.column("text").slice(first, n)):
                    tokens.append(np.concatenate([found, end]))
                    held += len(tokens[-1])
                if held >= block_tokens:
                    yield _pack_block(ids, tokens, length, separator, kind)
                    ids, tokens, held = [], [], 0
        if ids:
            yield _pack_block(ids, tokens, length, separator, kind)

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return documents.select(F.col(id_col).alias("id"), text.alias("text")).mapInArrow(
        run, f"doc_ids array<{id_type}>, doc_offsets array<int>, segment_bounds array<int>, token_ids binary, positions binary")
