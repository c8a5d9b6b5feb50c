"""Compression of vectors to one code per part, with exact integer codebooks.

Vectors are scaled to integers and cut into equal parts; each part position
has a codebook, and a vector is stored as the index of the nearest entry for
each of its parts.

The table is laid out once as chunks of rows. In a chunk, the points of each
part position are sorted along a Hilbert curve and cut into flat blocks, each
with the box around its points and their sum. In every round the distances
between a block's box and the codebook leave a shortlist of entries that can
be nearest to any of its points. A block with one such entry is settled by its
stored sum; the others compare their points with their shortlist only.

Chunks stay where they are: a round sends back sums for each entry, and only
codebooks reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.common import staged

CHUNK_BYTES = 1 << 24  # integers of a chunk before they are narrowed
BLOCK = 32

_CHUNK = "ids array<{id}>, labels array<{label}>, kind string, points binary, places binary, low binary, high binary, sums binary"


def usable_vector(vector: str) -> Column:
    """Whether a vector column holds an array of finite numbers only."""
    return F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def scaled_integers(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """``floor(scale * x)`` for every component, one row per vector; shorter
    vectors are filled up with zeros."""
    sizes = np.asarray(pa.compute.list_value_length(vectors)).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * np.asarray(vectors.flatten()).astype(np.float64))
    return out


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """The place of each point (one row of integers each) on a Hilbert curve
    through their common box. Only the first 62 dimensions count."""
    points = points[:, :62]
    dims = points.shape[1]
    bits = min(16, 62 // dims)
    spread = points - points.min(axis=0)
    x = list((spread >> max(0, int(spread.max()).bit_length() - bits)).T.copy())
    for level in range(bits - 1, 0, -1):  # turn each cell's quadrants into the curve's frame
        low = (1 << level) - 1
        for i in range(dims):
            inside = x[i] >> level & 1 == 1
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[i] ^= 0 if i == 0 else swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis ^ flip) >> level & 1
    return key


def _lay_out(scale: int, parts: int, width: int):
    """Chunks of rows with the Hilbert-sorted blocks of every part position."""
    rows = max(BLOCK, CHUNK_BYTES // (8 * parts * width))

    def chunk(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        values = scaled_integers(table["vector"].combine_chunks(), scale, parts * width)
        n = len(values)
        filled = -(-n // BLOCK) * BLOCK
        points, places, lows, highs, sums = [], [], [], [], []
        for part in np.split(values, parts, axis=1):
            place = np.argsort(hilbert_keys(part), kind="stable")
            ordered = part[place]
            sums.append(np.add.reduceat(ordered, np.arange(0, n, BLOCK)))
            ordered = np.concatenate([ordered, np.repeat(ordered[-1:], filled - n, axis=0)])
            blocks = ordered.reshape(-1, BLOCK, width)
            lows.append(blocks.min(axis=1))
            highs.append(blocks.max(axis=1))
            points.append(ordered)
            places.append(place)
        kind = np.result_type(np.min_scalar_type(min(-1, values.min())), np.min_scalar_type(min(-1, -1 - values.max())))
        whole = pa.array([0, n], pa.int32())
        return pa.RecordBatch.from_pydict({
            "ids": pa.ListArray.from_arrays(whole, table["id"].combine_chunks()),
            "labels": pa.ListArray.from_arrays(whole, table["label"].combine_chunks()),
            "kind": [kind.str], "points": [np.array(points, kind).tobytes()], "places": [np.array(places, np.int32).tobytes()],
            "low": [np.array(lows, kind).tobytes()], "high": [np.array(highs, kind).tobytes()], "sums": [np.array(sums).tobytes()]})

    def run(batches):
        held, count = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, rows - count)
                batch = batch.slice(part.num_rows)
                held.append(part)
                count += part.num_rows
                if count == rows:
                    yield chunk(pa.Table.from_batches(held))
                    held, count = [], 0
        if held:
            yield chunk(pa.Table.from_batches(held))
    return run


def _shortlists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each block, all entries with those first that can be nearest to a
    point in its box, and how many these are. Entries keep their order, so
    that the first of equal distances has the lower index."""
    low, high, book = low[:, None].astype(np.int64), high[:, None].astype(np.int64), book[None]
    near = np.square(np.maximum(0, np.maximum(low - book, book - high))).sum(axis=2)
    far = np.square(np.maximum(book - low, high - book)).sum(axis=2)
    out = near > far.min(axis=1, keepdims=True)
    return np.argsort(out, axis=1, kind="stable"), (~out).sum(axis=1)


def _nearest(points: np.ndarray, entries: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of each block's ``entries`` for its points, and the squared distance."""
    distance = np.zeros((*points.shape[:2], entries.shape[1]), np.int64)
    for axis in range(points.shape[2]):
        distance += np.square(points[:, :, None, axis].astype(np.int64) - book[entries, axis][:, None])
    best = distance.argmin(axis=2)
    return np.take_along_axis(entries, best, axis=1), np.take_along_axis(distance, best[:, :, None], axis=2)[:, :, 0]


def _groups(sizes: np.ndarray, entries: int, settled: int):
    """Blocks whose shortlists have about equal length, and that length; blocks
    with ``settled`` entries or fewer are left out."""
    upto = settled
    while upto < entries:
        longest = min(entries, max(1, 2 * upto))
        at = np.flatnonzero((sizes > upto) & (sizes <= longest))
        if len(at):
            yield at, longest
        upto = longest


def _chunks(batches):
    for batch in batches:
        for row in range(batch.num_rows):
            yield {name: batch.column(name)[row] for name in batch.schema.names}


def _arrays(chunk: dict, parts: int, width: int, names: list[str]) -> list[np.ndarray]:
    return [np.frombuffer(chunk[name].as_py(), chunk["kind"].as_py() if name != "sums" else np.int64).reshape(parts, -1, width) for name in names]


def _entry_sums(books: np.ndarray):
    """For each part position and entry the number and sum of its points."""
    parts, entries, width = books.shape

    def run(batches):
        for chunk in _chunks(batches):
            points, low, high, sums = _arrays(chunk, parts, width, ["points", "low", "high", "sums"])
            n = chunk["n"].as_py()
            members = np.minimum(BLOCK, n - np.arange(0, n, BLOCK))
            total, count = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
            for part, book in enumerate(books):
                order, sizes = _shortlists(low[part], high[part], book)
                alone = sizes == 1
                np.add.at(total[part], order[alone, 0], sums[part][alone])
                np.add.at(count[part], order[alone, 0], members[alone])
                blocks = points[part].reshape(-1, BLOCK, width)
                for at, longest in _groups(sizes, entries, settled=1):
                    codes, _ = _nearest(blocks[at], order[at, :longest], book)
                    real = np.arange(BLOCK) < members[at][:, None]
                    np.add.at(total[part], codes[real], blocks[at][real].astype(np.int64))
                    count[part] += np.bincount(codes[real], minlength=entries)
            part, entry = np.nonzero(count)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(part.astype(np.int32)), "entry": pa.array(entry.astype(np.int32)), "n": pa.array(count[part, entry]),
                "sums": pa.array(list(total[part, entry]), pa.list_(pa.int64()))})
    return run


def _encode(books: np.ndarray):
    """Codes and squared error of every row."""
    parts, entries, width = books.shape

    def run(batches):
        for chunk in _chunks(batches):
            points, low, high = _arrays(chunk, parts, width, ["points", "low", "high"])
            places = np.frombuffer(chunk["places"].as_py(), np.int32).reshape(parts, -1)
            n = places.shape[1]
            codes, error = np.zeros((n, parts), np.int32), np.zeros(n, np.int64)
            for part, book in enumerate(books):
                order, sizes = _shortlists(low[part], high[part], book)
                blocks = points[part].reshape(-1, BLOCK, width)
                code, away = np.zeros(blocks.shape[:2], np.int64), np.zeros(blocks.shape[:2], np.int64)
                for at, longest in _groups(sizes, entries, settled=0):
                    code[at], away[at] = _nearest(blocks[at], order[at, :longest], book)
                codes[places[part], part] = code.reshape(-1)[:n]
                error[places[part]] += away.reshape(-1)[:n]
            yield pa.RecordBatch.from_arrays(
                [chunk["ids"].values, chunk["labels"].values,
                 pa.ListArray.from_arrays(np.arange(0, (n + 1) * parts, parts, dtype=np.int32), codes.reshape(-1)), pa.array(error)],
                names=["id", "label", "codes", "error"])
    return run


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, list]:
    """``id_col, label_col, codes, error`` for each vector, and the codebooks as
    integers by part, entry and position.

    Components count as ``floor(scale * x)``. Codebooks start as the parts of
    the vectors with the ``entries`` smallest ids (of equal ids, the smaller
    vector first; with fewer vectors there are fewer entries). Each round
    assigns every part to its nearest entry by squared distance, equal ones to
    the lower index, and replaces each used entry by the mean of its parts,
    rounded down. ``codes`` and ``error``, the sum of squared distances, come
    from a last assignment.

    Rows whose vector is NULL or holds NULL or non-finite components are left
    out. Shorter vectors, and lengths that ``parts`` does not divide, are filled
    up with zeros. Repeated rows and ids are encoded row by row, labels may be
    NULL, an empty table gives an empty one and empty codebooks, and further
    columns are ignored. Squared distances must fit in 64 bits.
    """
    kept = (vectors.where(usable_vector(vector_col))
            .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")))
    types = {name: kept.schema[name].dataType.simpleString() for name in ("id", "label")}
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    laid = staged(kept.mapInArrow(_lay_out(scale, parts, width), _CHUNK.format(**types)))
    first = kept.orderBy("id", "vector").limit(entries).select("vector").collect()
    start = scaled_integers(pa.array([r[0] for r in first], pa.list_(pa.float64())), scale, parts * width)
    books = start.reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if len(first) else 0):
        sums = (laid.select(F.size("ids").alias("n"), "kind", "points", "low", "high", "sums")
                .mapInArrow(_entry_sums(books), "part int, entry int, n long, sums array<long>")
                .select("part", "entry", "n", F.posexplode("sums").alias("at", "total"))
                .groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
        for row in sums.collect():  # one number for each component of the codebooks
            books[row["part"], row["entry"], row["at"]] = row["total"] // row["n"]
    coded = laid.select("ids", "labels", "kind", "points", "places", "low", "high").mapInArrow(
        _encode(books), f"id {types['id']}, label {types['label']}, codes array<int>, error long")
    return coded.withColumnsRenamed({"id": id_col, "label": label_col}), books.tolist()
