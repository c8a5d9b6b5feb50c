"""Hard negatives: for pairs of like vectors, the unlike ones that score nearly
as high.

Every vector keeps its angles to a few reference directions. By the triangle
inequality for angles they bound the angle between any two vectors, and with
their norms the score: for a block of vectors, an anchor's scores lie between
two limits that cost a few comparisons. Only blocks whose limits overlap the
window of scores still wanted for an anchor are scored, in exact integers.

Anchors and vectors meet block by block: both are dealt into groups of bounded
size, and each task takes one group of either. What it returns is bounded too,
some rows for each anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.common import staged
from pricetide.llm.vector_codes import scaled_integers, usable_vector

REFERENCES = 16
REFERENCE_SAMPLE = 1_000  # vectors that the reference directions are chosen from
VECTORS_PER_TASK = 16_384
ANCHORS_PER_TASK = 4_096
BLOCK = 512
SLACK = 1e-6  # radians; far above the rounding errors of stored angles


def _angles(values: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles to the reference directions; those of a zero vector count as 0."""
    cosines = values @ references.T / np.maximum(norms, 1e-300)[:, None]
    return np.where(norms[:, None] > 0, np.arccos(np.clip(cosines, -1, 1)), 0)


def _spread_directions(values: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` unit vectors of a sample, each far from those before it."""
    norms = np.linalg.norm(values, axis=1)
    units = values[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, values.shape[1])
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def _measure(references: np.ndarray, scale: int):
    def run(batches):
        for batch in batches:
            values = scaled_integers(batch.column("vector"), scale, references.shape[1])
            norms = np.linalg.norm(values.astype(np.float64), axis=1)
            lists = [pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.reshape(-1))
                     for x in (values, _angles(values, norms, references))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), batch.column("anchor"), lists[0], pa.array(norms), lists[1]],
                                             names=["id", "label", "anchor", "vector", "norm", "angles"])
    return run


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    return np.asarray(table[name].combine_chunks().flatten()).reshape(table.num_rows, -1)


def _numbered(vectors: pa.Table, anchors: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """A column of both tables as numbers in the order of its values."""
    _, numbers = np.unique(np.concatenate([np.asarray(vectors[name]), np.asarray(anchors[name])]), return_inverse=True)
    return numbers[:vectors.num_rows], numbers[vectors.num_rows:]


def score_limits(angles: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Limits of the scores between vectors (``angles``, ``norms``) and any
    vector whose angles lie between ``low`` and ``high`` and whose norm lies
    between ``least`` and ``most``."""
    nearest = np.maximum(0, np.maximum(angles - high, low - angles).max(axis=1) - SLACK)
    farthest = np.minimum(np.pi, np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1) + SLACK)
    top, bottom = np.cos(nearest), np.cos(farthest)
    margin = 1e-9 * norms * most
    return (norms * bottom * np.where(bottom > 0, least, most) - margin, norms * top * np.where(top > 0, most, least) + margin)


def _exact(values: np.ndarray, others: np.ndarray, largest: float) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices in the fastest type whose products are exact integers:
    no partial sum exceeds ``largest``, the product of the greatest norms."""
    kind = np.float32 if largest < 1 << 23 else np.float64 if largest < 1 << 52 else np.int64
    return values.astype(kind), others.astype(kind)


def _best(keep: int, same_label: bool):
    """For each anchor and window (``lows``, ``highs``) of one group, the first
    ``keep`` vectors of the same or of another label in another group."""
    def run(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        if not vectors.num_rows or not anchors.num_rows:
            return _found(vectors, anchors, *[np.zeros(0, np.int64)] * 4)
        values, angles, norms = _matrix(vectors, "vector"), _matrix(vectors, "angles"), np.asarray(vectors["norm"])
        base, seen, sizes = _matrix(anchors, "vector"), _matrix(anchors, "angles"), np.asarray(anchors["norm"])
        ids, own = _numbered(vectors, anchors, "id")
        labels, own_labels = _numbered(vectors, anchors, "label")
        lows, highs = _matrix(anchors, "lows"), _matrix(anchors, "highs")
        base, values = _exact(base, values, sizes.max() * norms.max())
        nearest = angles.argmin(axis=1)
        order = np.lexsort((angles[np.arange(len(angles)), nearest], nearest))  # neighbours share a block
        blocks = [order[i:i + BLOCK] for i in range(0, len(order), BLOCK)]
        limits = [score_limits(seen, sizes, angles[b].min(axis=0), angles[b].max(axis=0), norms[b].min(), norms[b].max()) for b in blocks]
        promising = np.argmax([top for _, top in limits], axis=0)
        floors = lows.copy()  # rises to the score of the last one kept
        held = [np.zeros(0, np.int64)] * 4  # anchor, window, vector, score
        for first in (True, False):  # each anchor's most promising block, then the others
            for number, (block, (bottom, top)) in enumerate(zip(blocks, limits)):
                wanted = ((top[:, None] >= floors) & (bottom[:, None] <= highs)).any(axis=1)
                at = np.flatnonzero(wanted & ((promising == number) == first))
                if not len(at):
                    continue
                scores = (base[at] @ values[block].T).astype(np.int64)
                fits = (own_labels[at][:, None] == labels[block]) == same_label
                fits &= own[at][:, None] != ids[block]
                new = []
                for window in range(lows.shape[1]):
                    a, v = np.nonzero(fits & (scores >= floors[at, window][:, None]) & (scores <= highs[at, window][:, None]))
                    new.append((at[a], np.full(len(a), window), block[v], scores[a, v]))
                held = [np.concatenate([old, *parts]) for old, parts in zip(held, zip(*new))]
                held, full = _first(held, ids, keep, lows.shape[1])
                floors[full[0], full[1]] = full[2]
        return _found(vectors, anchors, *held)
    return run


def _first(held: list[np.ndarray], ids: np.ndarray, keep: int, windows: int) -> tuple[list[np.ndarray], tuple]:
    """The first ``keep`` of each anchor and window, and the last score of those
    that are full."""
    anchor, window, vector, score = held
    place = np.lexsort((ids[vector], -score, anchor * windows + window))
    anchor, window, vector, score = (x[place] for x in held)
    group = anchor * windows + window
    rank = np.arange(len(group)) - np.searchsorted(group, group)
    last = rank == keep - 1
    return [x[rank < keep] for x in (anchor, window, vector, score)], (anchor[last], window[last], score[last])


def _found(vectors: pa.Table, anchors: pa.Table, anchor: np.ndarray, window: np.ndarray, vector: np.ndarray, score: np.ndarray) -> pa.Table:
    return pa.table({"anchor_id": anchors["id"].take(pa.array(anchor)), "window": pa.array(window.astype(np.int32)),
                     "id": vectors["id"].take(pa.array(vector)), "score": pa.array(score)})


def _search(vectors: DataFrame, anchors: DataFrame, counts: tuple[int, int], keep: int, same_label: bool) -> DataFrame:
    """``anchor_id, window, id, score, rank`` of the first ``keep`` vectors for
    each anchor and window, greatest scores and then smallest ids first."""
    groups, parts = (max(1, -(-count // size)) for count, size in zip(counts, (VECTORS_PER_TASK, ANCHORS_PER_TASK)))

    def dealt(df: DataFrame, own: str, size: int, other: str, copies: int) -> DataFrame:
        df = df.toDF(*df.columns)  # both sides may come from one table
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(size))).withColumn(other, F.explode(F.expr(f"sequence(0L, {copies - 1}L)")))

    pairs = (dealt(vectors, "v", groups, "a", parts).groupBy("v", "a")
             .cogroup(dealt(anchors, "a", parts, "v", groups).groupBy("v", "a")))
    id_type = vectors.schema["id"].dataType.simpleString()
    found = pairs.applyInArrow(_best(keep, same_label), f"anchor_id {id_type}, window int, id {id_type}, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _hundredth(value: Column) -> Column:
    """A hundredth of a whole number, rounded down."""
    return ((value - F.pmod(value, F.lit(100))) / 100).cast("long")


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                        scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``: for the rows that ``anchor`` selects and each of their
    first ``positives`` rows of the same label, the first ``negatives`` rows of
    another label that score ``least`` to ``most`` percent of the positive.

    Components count as ``floor(scale * x)`` and a score is an inner product of
    these integers. Higher scores come first, equal ones by smaller id.

    Rows without id or label, and those whose vector is NULL or holds NULL or
    non-finite components, take no part. Of rows with equal ids the greatest by
    label and vector counts. Shorter vectors are filled up with zeros. Anchors
    without positives or negatives, and an empty table, give no rows; further
    columns are ignored. Scores must fit in 64 bits.
    """
    kept = (vectors.where(usable_vector(vector_col) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.coalesce(anchor, F.lit(False)).alias("anchor"), F.struct(F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).alias("row"))
            .groupBy("id").agg(F.max("row").alias("row"), F.max("anchor").alias("anchor")).select("id", "anchor", "row.*"))
    width = max(1, kept.agg(F.max(F.size("vector"))).first()[0] or 0)
    sample = kept.orderBy(F.xxhash64("id"), "id").limit(REFERENCE_SAMPLE).select("vector").collect()
    references = _spread_directions(scaled_integers(pa.array([r[0] for r in sample], pa.list_(pa.float64())), scale, width), REFERENCES)
    id_type, label_type = (kept.schema[name].dataType.simpleString() for name in ("id", "label"))
    measured = staged(kept.select("id", "label", "anchor", "vector").mapInArrow(
        _measure(references, scale), f"id {id_type}, label {label_type}, anchor boolean, vector array<long>, norm double, angles array<double>"))
    counts = tuple(measured.agg(F.count(F.lit(1)), F.count_if("anchor")).first())
    anchors, everything = measured.where("anchor").drop("anchor"), measured.drop("anchor")

    unbounded = anchors.withColumns({"lows": F.array(F.lit(-(1 << 63)).cast("long")), "highs": F.array(F.lit((1 << 63) - 1).cast("long"))})
    positive = staged(_search(everything, unbounded, counts, positives, same_label=True)
                      .select("anchor_id", F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).alias("p"))
                      .groupBy("anchor_id").agg(F.array_sort(F.collect_list("p")).alias("found")))
    # The scores n with least * p <= 100 * n <= most * p, one window for each positive; missing positives get an empty one.
    windows = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.get("found", i)["positive_score"])
    narrowed = anchors.join(positive.withColumnRenamed("anchor_id", "id"), "id").withColumns({
        "lows": F.transform(windows, lambda p: F.coalesce(-_hundredth(-p * least), F.lit(1).cast("long"))),
        "highs": F.transform(windows, lambda p: F.coalesce(_hundredth(p * most), F.lit(0).cast("long")))}).drop("found")
    negative = _search(everything, narrowed, counts, negatives, same_label=False)
    pair = F.get("found", F.col("window"))
    return negative.join(positive, "anchor_id").select(
        "anchor_id", pair["positive_id"].alias("positive_id"), F.col("rank"), F.col("id").alias("negative_id"),
        pair["positive_score"].alias("positive_score"), F.col("score").alias("negative_score"))
