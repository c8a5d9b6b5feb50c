"""Mixing sources to target weights over a tree such as domain, language, source.

The token budget flows down the tree. Among siblings it is shared by weight;
a node that cannot use its share (its texts times ``max_epochs`` are too few)
takes what it can, and its shortage goes to its siblings, by weight again.
Because a node is never given more than its whole subtree can use, only what
all siblings together lack reaches the ancestors' siblings.

A source uses its texts in epochs: whole passes, then a prefix of one more
pass in an order that the seed and the pass number fix. The prefix ends where
the budget does. It is found without sorting a source: token sums of hash
ranges give the range in which the budget runs out, and only that range is
put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.common import broadcast_narrow, staged

RANGE_ROWS = 5_000  # rows of a source that share a hash range, on average


def space_words(text: str = "text") -> Column:
    """Words between single spaces, the plain token measure; NULL and empty: 0."""
    c = F.col(text)
    return F.when(F.coalesce(F.length(c), F.lit(0)) == 0, 0).otherwise(
        F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit(""))) + 1).cast("long")


def _path(levels: list[str]) -> Column:
    return F.to_json(F.array(*(F.col(c).cast("string") for c in levels)))


def _weight(level: str, weights: dict[str, float]) -> Column:
    chosen = F.lit(1.0)
    for value, weight in weights.items():
        chosen = F.when(F.col(level).cast("string") == value, F.lit(float(weight))).otherwise(chosen)
    return chosen


def share_budget(leaves: DataFrame, levels: list[str], budget: int, weights: dict[str, dict[str, float]],
                 max_epochs: int) -> DataFrame:
    """``leaf`` and its ``budget`` for every leaf of ``leaves (levels, leaf, tokens)``."""
    parents = leaves.sparkSession.createDataFrame([("[]", float(budget))], "parent string, given double")
    for depth in range(1, len(levels) + 1):
        nodes = (leaves.groupBy(*levels[:depth]).agg((F.sum("tokens") * float(max_epochs)).alias("most"))
                 .select(_path(levels[:depth]).alias("node"), (_path(levels[:depth - 1]) if depth > 1 else F.lit("[]")).alias("parent"),
                         "most", _weight(levels[depth - 1], weights.get(levels[depth - 1], {})).alias("weight"))
                 .withColumn("most", F.when(F.col("weight") > 0, F.col("most")).otherwise(0.0)))
        # By rising need per weight, the first nodes are used up; the rest share by weight.
        order = Window.partitionBy("parent").orderBy(F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(0.0), "node")
        before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        shared = (nodes.join(parents, "parent")
                  .withColumn("level", F.try_divide(F.col("given") - F.coalesce(F.sum("most").over(before), F.lit(0.0)), F.sum("weight").over(after)))
                  .withColumn("full", F.coalesce(F.col("most") <= F.col("level") * F.col("weight"), F.lit(True)))
                  .withColumn("level", F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "node", "level")))
                              .over(Window.partitionBy("parent"))["level"]))
        parents = staged(shared.select(F.col("node").alias("parent"),
                                       F.when(F.col("full"), F.col("most")).otherwise(F.col("level") * F.col("weight")).alias("given")))
    return parents.select(F.col("parent").alias("leaf"), F.floor(F.col("given") + 1e-6).alias("budget"))


def mix_sources(documents: DataFrame, levels: list[str], weights: dict[str, dict[str, float]] | None = None,
                budget: int | None = None, max_epochs: int = 4, seed: int = 0, id_col: str = "doc_id",
                tokens: Column | None = None) -> DataFrame:
    """The rows of ``documents`` that the mixture uses, once per epoch.

    ``levels`` names the tree's columns from the root down; ``weights`` gives
    values of a level a weight among their siblings (1 where not named, 0 to
    leave them out). ``budget`` is the number of tokens wanted, by default
    all that ``documents`` has. Added columns: ``epoch`` and ``used_tokens``,
    which is below the text's tokens only for the text at the end of a
    source's prefix. NULL in a level is a value of its own; texts without
    tokens are in every whole epoch; rows that repeat an id stand and fall
    together. An empty table gives no rows.
    """
    rows = documents.withColumns({"_leaf": _path(levels), "_tokens": space_words() if tokens is None else tokens})
    leaves = staged(rows.groupBy(*levels).agg(F.sum("_tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")))
    if budget is None:
        budget = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    plan = (leaves.select(_path(levels).alias("leaf"), "tokens", "rows")
            .join(share_budget(leaves, levels, budget, weights or {}, max_epochs), "leaf")
            .select(F.col("leaf").alias("_leaf"), F.expr("if(tokens > 0, budget div tokens, 1)").alias("_whole"),
                    F.expr("if(tokens > 0, budget % tokens, 0)").alias("_part"), F.ceil(F.col("rows") / RANGE_ROWS).alias("_ranges")))
    plan = broadcast_narrow(staged(plan))
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_whole", F.col(id_col)), 1)
    placed = rows.join(plan, "_leaf").withColumn("_order", order)
    light = (placed.where("_part > 0").select("_leaf", "_part", "_order", "_tokens",
                                              F.floor(F.col("_order") / 2.0 ** 63 * F.col("_ranges")).alias("_range")))
    upto = Window.partitionBy("_leaf").orderBy("_range")
    ends = (light.groupBy("_leaf", "_part", "_range").agg(F.sum("_tokens").alias("_sum"))
            .withColumn("_before", F.sum("_sum").over(upto) - F.col("_sum"))
            .where("_before < _part and _before + _sum >= _part").select("_leaf", "_range", "_before"))
    inside = Window.partitionBy("_leaf").orderBy("_order")
    last = (light.join(broadcast_narrow(staged(ends)), ["_leaf", "_range"]).groupBy("_leaf", "_part", "_before", "_order")
            .agg(F.sum("_tokens").alias("_sum")).withColumn("_start", F.col("_before") + F.sum("_sum").over(inside) - F.col("_sum"))
            .where("_start < _part and _start + _sum >= _part")
            .select("_leaf", F.col("_order").alias("_last"), (F.col("_part") - F.col("_start")).alias("_left")))
    extra = F.when(F.col("_order") <= F.col("_last"), 1).otherwise(0)
    return (placed.join(broadcast_narrow(staged(last)), "_leaf", "left")
            .withColumn("_epochs", (F.col("_whole") + extra).cast("int")).where("_epochs > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_epochs") - 1)))
            .withColumn("used_tokens", F.when((F.col("epoch") == F.col("_whole")) & (F.col("_order") == F.col("_last")),
                                              F.least("_tokens", "_left")).otherwise(F.col("_tokens")))
            .select(*documents.columns, "epoch", "used_tokens"))
