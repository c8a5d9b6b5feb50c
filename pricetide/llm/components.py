"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.common import staged


def connected_components(links: DataFrame, files: int | None = None) -> DataFrame:
    """``id, component`` for every id in ``links (a, b)``; the component is
    its smallest id. Staged tables have at most ``files`` files.

    Each round takes the smallest label among neighbours and then follows
    that label's own label, so chains shorten by more than half each time.
    """
    edges = staged(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), files)
    labels = staged(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
                    .select("id", F.least("id", "b").alias("component")), files)
    while True:
        near = (edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("lower"))
        jump = labels.select(F.col("id").alias("lower"), F.col("component").alias("next"))
        step = staged(lower.join(jump, "lower", "left")
                      .select("id", "component", F.least("lower", "next").alias("lower")), files)
        labels = step.select("id", F.col("lower").alias("component"))
        if step.where("lower < component").isEmpty():
            return labels
