"""Toxicity by a chain of linear classifiers.

Each category has a logistic regression over the words a text contains. The
categories are predicted in a fixed order, and every later model also sees
the probabilities of the earlier ones. To train on probabilities like those
it will meet, a later model gets out-of-fold predictions: each labelled text
is scored by models fitted without it.

A model uses the words most associated with its category in the labelled
texts. Spark counts them; only the fit on those few words runs on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pricetide.llm.common import broadcast_narrow, staged
from pricetide.llm.words import find_words, slices


def _word_sets(texts: pa.Array) -> pa.Array:
    """The distinct word hashes of each text."""
    out = []
    for first, n in slices(texts):
        words = find_words(texts.slice(first, n))
        ends = np.cumsum(words.per_row())
        out += [np.unique(words.hash[a:b]).view(np.int64) for a, b in zip(np.concatenate([[0], ends]), ends)]
    return pa.array(out, pa.list_(pa.int64()))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights and bias (last) of an L2-penalised logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    ridge = np.diag(np.append(np.full(x.shape[1] - 1, penalty), 1e-6))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p)).astype(x.dtype)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def predict_logistic(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


@dataclass
class ToxicityChain:
    """``words``: hashes in order. ``weights``: for each category, in chain
    order, those of the words, of the earlier probabilities and the bias."""

    words: np.ndarray
    weights: dict[str, np.ndarray]

    def predict(self, present: np.ndarray) -> dict[str, np.ndarray]:
        """Probabilities for rows of 0/1 marks of the words."""
        x, out = present, {}
        for category, w in self.weights.items():
            out[category] = predict_logistic(w, x)
            x = np.column_stack([x, out[category]])
        return out

    def probabilities(self, text: Column) -> Column:
        """A struct of one probability for each category."""
        kinds = pa.struct([(c, pa.float64()) for c in self.weights])
        chain = self

        @arrow_udf(", ".join(f"`{c}` double" for c in self.weights))
        def score(texts: pa.Array) -> pa.Array:
            parts = [pa.array([], kinds)]
            for first, n in slices(texts):
                words = find_words(texts.slice(first, n))
                present = np.zeros((n, len(chain.words)))
                if len(chain.words):
                    at = np.minimum(np.searchsorted(chain.words, words.hash), len(chain.words) - 1)
                    hit = chain.words[at] == words.hash
                    present[words.row[hit], at[hit]] = 1
                parts.append(pa.StructArray.from_arrays([pa.array(p) for p in chain.predict(present).values()], fields=list(kinds)))
            return pa.concat_arrays(parts)

        return score(text.cast("string"))


def fit_toxicity_chain(labelled: DataFrame, categories: list[str], text_col: str = "text", max_rows: int = 20_000,
                       folds: int = 5, min_texts: int = 5, least_z: float = 5.0, max_words: int = 256) -> ToxicityChain:
    """Fit the chain on texts with a 0/1 column for each of ``categories``.

    At most ``max_rows`` texts are used, those with the smallest hashes; rows
    with a NULL label or text are left out and copies count once. A model uses up to ``max_words``
    words that at least ``min_texts`` texts have and whose count among the
    category's texts is ``least_z`` standard deviations off the expected one.
    Without labelled texts nothing speaks for a category and every
    probability is 0 (below 1e-12).
    """
    rows = (labelled.select(F.col(text_col).cast("string").alias("_text"), *(F.col(c).cast("double").alias(c) for c in categories))
            .dropna().withColumn("_key", F.xxhash64("_text")))
    picked = staged(rows.select("_key").distinct().orderBy("_key").limit(max_rows))
    sets = arrow_udf(_word_sets, "array<long>")
    sample = staged(rows.join(broadcast_narrow(picked, max_rows), "_key").dropDuplicates(["_key"])
                    .select("_key", *categories, sets("_text").alias("words")))
    n, *shares = sample.agg(F.count(F.lit(1)), *(F.avg(c) for c in categories)).first()
    counts = (sample.select(*categories, F.explode("words").alias("word")).groupBy("word")
              .agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in categories)).where(F.col("n") >= min_texts))
    chosen: set[int] = set()
    for category, share in zip(categories, shares):
        if share not in (None, 0.0, 1.0):
            z = F.abs(F.col(category) - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
            chosen |= {r["word"] for r in counts.select("word", z.alias("z")).where(F.col("z") >= least_z)
                       .orderBy(F.desc("z"), "word").limit(max_words).collect()}
    words = np.sort(np.array(sorted(chosen), np.int64).view(np.uint64))
    listed = F.array(*(F.lit(int(w)) for w in words.view(np.int64))).cast("array<long>")
    data = sample.select("_key", *categories, F.array_intersect("words", listed).alias("words")).orderBy("_key").toPandas()
    x = np.zeros((len(data), len(words)), np.float32)
    for i, found in enumerate(data["words"]):
        x[i, np.searchsorted(words, np.asarray(found, np.int64).view(np.uint64))] = 1
    fold = data["_key"].to_numpy(np.int64) % folds
    weights = {}
    for category in categories:
        y = data[category].to_numpy(float)
        weights[category] = fit_logistic(x, y) if len(y) else np.append(np.zeros(x.shape[1]), -np.inf)
        apart = np.zeros(len(y), np.float32)
        for k in np.unique(fold):
            apart[fold == k] = predict_logistic(fit_logistic(x[fold != k], y[fold != k]), x[fold == k])
        x = np.column_stack([x, apart])
    return ToxicityChain(words, weights)
