"""Near-duplicate documents by weighted Jaccard similarity (BagMinHash).

A document is the bag of its five-word shingles, repeats counted. Every
(shingle, weight level) owns a Poisson process of random points, each point
falling on one of the signature's components; a component keeps the first
point that lands on it. Two bags agree on a component with a probability
equal to their weighted Jaccard similarity. Weight levels are grouped into
blocks that double in size, [0,1), [1,2), [2,4), ..., one process per block,
and a point counts if its level lies below the shingle's weight. A process
stops once its next point is later than all of the document's components, so
long documents need about one point per shingle.

Signatures are cut into bands; documents that agree on a whole band are
compared by their real shingle bags. Exact copies are folded into one text
first. In every bucket the first member is compared with all others, which
settles a group of near copies at once. A bucket that still holds several
classes is expanded into the pairs between them if these are few for its
size. The texts of all other buckets are searched exactly: in one common order
of shingles, rare ones first, two similar texts must share one of the first
shingles of each, so only texts that do are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.common import broadcast_narrow, files_for, staged, text_keys
from pricetide.llm.components import connected_components
from pricetide.llm.words import Words, find_words, mix, slices

SHINGLE = 5
BANDS, BAND_SIZE = 25, 5
PAIRS_PER_TEXT = 8  # pairs between classes, per text, for which a bucket is expanded
RANK_BITS = 22  # places in the table that ranks elements by how common they are
_ROW_SHIFT = np.uint64(52)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _shingle_bags(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, shingle) keys in order, and their counts. The upper 12
    bits of a key are the row. A text of fewer words is one shingle."""
    hashes, whole = words.runs(size)
    rows, found = [words.row[:len(hashes)][whole]], [hashes[whole]]
    count = words.per_row()
    for n in range(1, size):
        first = (np.cumsum(count) - count)[count == n]
        if len(first):
            rows.append(words.row[first])
            found.append(words.runs(n)[0][first])
    keys = np.concatenate(rows).astype(np.uint64) << _ROW_SHIFT | np.concatenate(found) >> np.uint64(12)
    keys.sort()
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[new], np.diff(np.append(new, len(keys)))


def bag_signatures(keys: np.ndarray, weights: np.ndarray, rows: int, size: int) -> np.ndarray:
    """(rows x size) first points of each component; infinite for empty bags."""
    first = np.full(rows * size, np.inf)
    blocks = np.where(weights > 1, np.floor(np.log2(np.maximum(weights - 1, 1))) + 2, 1).astype(np.int64)
    owner = np.repeat(np.arange(len(keys)), blocks)
    block = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    low = np.where(block > 0, 1 << np.maximum(block - 1, 0), 0)
    width = np.maximum(low, 1)
    row, weight = (keys[owner] >> _ROW_SHIFT).astype(np.int64), weights[owner]
    state = mix((keys[owner] << np.uint64(12)) + block.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    at = np.zeros(len(owner))
    while len(at):
        state = state + _STEP
        random = mix(state)
        at = at - np.log(((random >> np.uint64(24)) + np.uint64(1)) * 2.0 ** -40) / (width * size)
        part = ((random & np.uint64(0xFFFFFF)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
        level = low + ((mix(random) >> np.uint64(11)) * 2.0 ** -53 * width).astype(np.int64)
        slot = row * size + part
        counts = (level < weight) & (at < first[slot])
        np.minimum.at(first, slot[counts], at[counts])
        live = np.unique(row)
        last = np.full(rows, -np.inf)
        last[live] = first.reshape(rows, size)[live].max(axis=1)
        going = at < last[row]
        row, weight, low, width, state, at = (x[going] for x in (row, weight, low, width, state, at))
    return first.reshape(rows, size)


def _sign(shingle: int, bands: int, band_size: int):
    def run(batches):
        for batch in batches:
            for first, n in slices(batch.column("text"), 1 << 20):
                words = find_words(batch.column("text").slice(first, n))
                keys, weights = _shingle_bags(words, shingle)
                points = bag_signatures(keys, weights, n, bands * band_size)
                values = mix(points.view(np.uint64)).reshape(n, bands, band_size)
                band = np.broadcast_to(np.arange(bands, dtype=np.uint64), (n, bands)).copy()
                for i in range(band_size):
                    band = mix(band * _STEP + values[:, :, i])
                some = words.per_row() > 0
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, n) for c in ("id", "_k1", "_k2")),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32)),
                                              pa.array(band[some].ravel().view(np.int64)))],
                    names=["id", "_k1", "_k2", "bands"])
    return run


def _compare(shingle: int):
    """Weighted Jaccard similarity of the two texts of each row."""
    def run(batches):
        for batch in batches:
            for first, n in slices(batch.column("text_a"), 1 << 20):
                a, b = (_shingle_bags(find_words(batch.column(c).slice(first, n)), shingle) for c in ("text_a", "text_b"))
                _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
                row = lambda keys: (keys >> _ROW_SHIFT).astype(np.int64)
                both = np.bincount(row(a[0][at_a]), np.minimum(a[1][at_a], b[1][at_b]), n)
                total = np.bincount(row(a[0]), a[1], n) + np.bincount(row(b[0]), b[1], n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a").slice(first, n), batch.column("b").slice(first, n),
                     pa.array(both / np.maximum(total - both, 1))], names=["a", "b", "similarity"])
    return run


def _similar_pairs(pairs: DataFrame, bodies: DataFrame, shingle: int, similarity: float, files: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    side = lambda c: bodies.select(F.col("text_id").alias(c), F.col("text").alias(f"text_{c}"))
    return staged(pairs.distinct().join(side("a"), "a").join(side("b"), "b")
                  .mapInArrow(_compare(shingle), "a long, b long, similarity double")
                  .where(F.col("similarity") >= similarity).select("a", "b"), files)


def _shared(members: DataFrame, files: int) -> DataFrame:
    """The members of buckets that hold more than one class."""
    mixed = members.groupBy("band").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x <> y").select("band")
    return staged(members.join(mixed, "band"), files)


def _with_class(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Adds the present ``class`` of each text."""
    return (texts.join(classes.withColumnRenamed("id", "text_id"), "text_id", "left")
            .withColumn("class", F.coalesce("component", "text_id")).drop("component"))


def _elements(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each shingle of the texts; the n-th repeat of a shingle is
    an element of its own, which makes the weighted similarity one of plain sets."""
    keys, weights = _shingle_bags(find_words(texts), shingle)
    owner = np.repeat(np.arange(len(keys)), weights)
    repeat = np.arange(len(owner)) - np.repeat(np.cumsum(weights) - weights, weights)
    return (keys[owner] >> _ROW_SHIFT).astype(np.int64), mix((keys[owner] << np.uint64(12)) + repeat.astype(np.uint64) * _STEP)


def _element_counts(shingle: int):
    """How many elements fall on each place of the table of ranks, and the
    smallest and largest class they come from."""
    def run(batches):
        for batch in batches:
            for first, n in slices(batch.column("text"), 1 << 20):
                row, element = _elements(batch.column("text").slice(first, n), shingle)
                owner = np.asarray(batch.column("class").slice(first, n))[row]
                place = (element >> np.uint64(64 - RANK_BITS)).astype(np.int32)
                order = np.argsort(place, kind="stable")
                place, owner = place[order], owner[order]
                new = np.flatnonzero(np.diff(place, prepend=-1))
                if len(new):
                    yield pa.RecordBatch.from_pydict({
                        "place": place[new], "n": np.diff(np.append(new, len(place))),
                        "low": np.minimum.reduceat(owner, new), "high": np.maximum.reduceat(owner, new)})
    return run


def _first_elements(ranks, shingle: int, similarity: float):
    """The early elements of each text, see ``_early_elements``."""
    def run(batches):
        rank_of = np.frombuffer(ranks.value, np.uint8)
        for batch in batches:
            for first, n in slices(batch.column("text"), 1 << 20):
                row, element = _elements(batch.column("text").slice(first, n), shingle)
                size = np.bincount(row, minlength=n)
                rank = rank_of[element >> np.uint64(64 - RANK_BITS)]
                order = np.lexsort((element, rank, row))
                order = order[rank[order] > 0]
                row, element = row[order], element[order]
                left = np.cumsum(np.bincount(row, minlength=n))[row] - np.arange(len(row))
                early = left >= similarity * size[row] - 1e-6
                yield pa.RecordBatch.from_pydict({
                    "text_id": batch.column("text_id").take(pa.array(row[early] + first)), "size": size[row[early]],
                    "left": left[early], "element": element[early].view(np.int64)})
    return run


def _early_elements(members: DataFrame, bodies: DataFrame, shingle: int, similarity: float, files: int) -> DataFrame:
    """The elements by which ``members (text_id, class)`` can find all similar
    texts of other classes: ``text_id, size, left, element``.

    Of a text's n elements, at least ``similarity`` * n are in a similar text
    too. The first common element in any fixed order therefore comes early in
    both texts, and what follows it bounds the similarity. Rare elements come
    first, by a table of ranks of fixed size; elements on a place of the table
    that only one class has are left out.
    """
    texts = staged(bodies.join(members, "text_id").select("text_id", "class", "text"), files)
    counts = (texts.mapInArrow(_element_counts(shingle), "place int, n long, low long, high long")
              .groupBy("place").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
              .where("low <> high").select("place", F.least(F.lit(255), 1 + F.floor(8 * F.log2("n"))).cast("int").alias("rank")).toPandas())
    ranks = np.zeros(1 << RANK_BITS, np.uint8)
    ranks[counts["place"].to_numpy(np.int64)] = counts["rank"].to_numpy(np.uint8)
    return staged(texts.mapInArrow(_first_elements(texts.sparkSession.sparkContext.broadcast(ranks.tobytes()), shingle, similarity),
                                   "text_id long, size long, left long, element long"), files)


def _heads(early: DataFrame) -> DataFrame:
    """One text for each element: the one with the largest share of common
    elements, which differs least from the others. A long text that merely
    contains the others has more of them, but is similar to none."""
    return (early.groupBy("element").agg(F.max(F.struct(F.col("left") / F.col("size"), "left", "size", "text_id")).alias("b"))
            .select("element", "b.left", "b.size", "b.text_id"))


def _may_be_similar(similarity: float) -> Column:
    """Whether what is left of texts a and b from a common element on suffices."""
    return F.least("a.left", "b.left") >= similarity / (1 + similarity) * (F.col("a.size") + F.col("b.size")) - 1e-6


def near_duplicate_classes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                           shingle: int = SHINGLE, bands: int = BANDS, band_size: int = BAND_SIZE) -> DataFrame:
    """One row per document: ``id_col, class_id, class_size, kept, _k1, _k2``.

    A class holds the documents connected by identical texts or by texts
    whose shingle bags have a weighted Jaccard similarity of at least
    ``similarity``; ``class_id`` is the smallest id in it and ``kept`` marks
    one document of each class, that one (the first of several rows if the
    id repeats). NULL counts as the empty text; texts without words are only
    alike if identical. NULL ids sort first and give a NULL class id. Other
    columns are ignored; ``_k1, _k2`` identify the text.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = documents.select(F.col(id_col).alias("id"), text.alias("text"), *text_keys(text))
    signed = staged(source.mapInArrow(_sign(shingle, bands, band_size), f"id {id_type}, _k1 long, _k2 long, bands array<long>")
                    .withColumn("row", F.monotonically_increasing_id()))
    files = files_for(signed.count())
    texts = staged(signed.groupBy("_k1", "_k2").agg(F.first("bands").alias("bands"))
                   .select("_k1", "_k2", "bands", F.monotonically_increasing_id().alias("text_id")), files)
    members = _shared(texts.select(F.explode("bands").alias("band"), "text_id", F.col("text_id").alias("class")), files)
    wanted = staged(members.select("text_id").distinct().join(texts.select("text_id", "_k1", "_k2"), "text_id"), files)
    bodies = staged(source.join(broadcast_narrow(wanted), ["_k1", "_k2"]).select("text_id", "text").dropDuplicates(["text_id"]), files)
    heads = members.groupBy("band").agg(F.min("text_id").alias("a"))
    pairs = members.join(heads, "band").where("text_id <> a").select("a", F.col("text_id").alias("b"))
    links = _similar_pairs(pairs, bodies, shingle, similarity, files)
    classes = connected_components(links, files)
    members = _shared(_with_class(members.drop("class"), classes), files)
    if not members.isEmpty():
        buckets = staged(members.groupBy("band", "class").agg(F.count("text_id").alias("n"))
                         .groupBy("band").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"),
                                              F.max(F.struct("n", "class")).alias("main"))
                         .select("band", "main.class", (F.col("n") * F.col("n") - F.col("squares") <= 2 * PAIRS_PER_TEXT * F.col("n")).alias("few")), files)
        placed = members.join(buckets.withColumnRenamed("class", "main"), "band")
        minor = placed.where("few and class <> main").select("band", F.col("text_id").alias("a"), F.col("class").alias("own"), "main")
        pairs = minor.join(members, "band").where("class <> own and (class = main or a < text_id)").select("a", F.col("text_id").alias("b"))
        links = links.union(_similar_pairs(pairs, bodies, shingle, similarity, files))
        classes = connected_components(links, files)
        crowded = _shared(_with_class(placed.where("not few").select("band", "text_id"), classes), files).select("text_id", "class").distinct()
        if not crowded.isEmpty():
            early = _early_elements(crowded, bodies, shingle, similarity, files)
            heads = _heads(early)
            for others in (heads, early):  # one text of each element first, as its links spare most other pairs
                a, b = (_with_class(x, classes).alias(n) for x, n in ((early, "a"), (others, "b")))
                pairs = (a.join(b, (F.col("a.element") == F.col("b.element")) & (F.col("a.class") != F.col("b.class")) & _may_be_similar(similarity))
                         .select(F.least("a.text_id", "b.text_id").alias("a"), F.greatest("a.text_id", "b.text_id").alias("b")))
                links = links.union(_similar_pairs(pairs, bodies, shingle, similarity, files))
                classes = connected_components(links, files)
    named = (texts.select("_k1", "_k2", "text_id").join(classes.withColumnRenamed("id", "text_id"), "text_id", "left")
             .select("_k1", "_k2", F.coalesce("component", "text_id").alias("class")))
    rows = staged(signed.select("id", "_k1", "_k2", "row").join(named, ["_k1", "_k2"]), files)
    size = rows.groupBy("class").agg(F.count(F.lit(1)).alias("class_size"), F.min(F.struct("id", "row")).alias("first"))
    return rows.join(size, "class").select(
        F.col("id").alias(id_col), F.col("first.id").alias("class_id"), "class_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "_k1", "_k2")
