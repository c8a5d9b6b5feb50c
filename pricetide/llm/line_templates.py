"""Recurring lines by a fixed-depth template tree.

A line goes down a tree by its number of tokens and then by its leading
tokens, where tokens with digits count as variable. Lines that reach the same
leaf and agree with its most frequent line in enough later places are one template,
whatever stands in the other places; the most frequent of the lines left over
leads the next template, until every line has one. Templates found in several
documents are dropped.

Only DataFrame functions are used. The tree's keys are hashes, so the first
pass moves a few bytes per line; line texts are moved only for leaves that
several documents reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.common import broadcast_narrow, staged

DEPTH = 3
CONSTANT_WORD = r"(?:^| )[^ \d]*\p{L}[^ \d]*(?: |$)"  # a token with letters and no digit
FORMS_PER_STEP = 200  # forms of a leaf among which one step looks for leaders


def masked(line: str) -> Column:
    """The line with every token that holds a digit replaced by ``<*>``. A line
    without a constant word, such as a row of numbers, stays as it is."""
    text = F.trim(F.col(line))
    return F.when(text.rlike(CONSTANT_WORD), F.regexp_replace(text, r"[^ ]*\d[^ ]*", "<*>")).otherwise(text)


def _document_key(id_col: str, text_col: str) -> list[Column]:
    return [F.xxhash64(id_col, text_col).alias("_d1"), F.xxhash64(F.lit(1), F.col(id_col), F.col(text_col)).alias("_d2")]


def _alike(a: Column, b: Column, likeness: float) -> Column:
    """Whether two token lists agree in a share ``likeness`` of their places,
    at least one of them constant."""
    agree = F.filter(F.zip_with(a, b, lambda x, y: F.when(x == y, x)), lambda x: x.isNotNull())
    return (F.size(agree) >= likeness * F.size(a)) & F.exists(agree, lambda x: x != "<*>")


def _templates(forms: DataFrame, likeness: float, min_documents: int) -> DataFrame:
    """``leaf, form, template`` for the distinct ``forms (leaf, form, tokens, n)``.

    By falling frequency, a form joins the first leader it is like or becomes
    a leader. Each step finds the leaders among the next forms of all leaves
    and gives them their followers. Forms left in a leaf with fewer than
    ``min_documents`` lines cannot recur and get no template.
    """
    found = None
    while True:
        order = Window.partitionBy("leaf").orderBy(F.desc("n"), "form")
        first = forms.withColumn("at", F.row_number().over(order)).where(F.col("at") <= FORMS_PER_STEP)
        inputs = F.sort_array(F.collect_list(F.struct("at", "form", "tokens")))
        none = F.filter("inputs", lambda x: F.lit(False))
        leaders = F.aggregate("inputs", none, lambda led, x: F.when(
            F.exists(led, lambda y: _alike(x["tokens"], y["tokens"], likeness)), led).otherwise(F.concat(led, F.array(x))))
        leaders = staged(first.groupBy("leaf").agg(inputs.alias("inputs")).select("leaf", leaders.alias("leaders")))
        own = F.filter("leaders", lambda y: (y["form"] == F.col("form")) | _alike(F.col("tokens"), y["tokens"], likeness))
        step = staged(forms.join(leaders, "leaf").select("leaf", "form", "tokens", "n", F.get(own, F.lit(0))["form"].alias("template")))
        done = step.where("template is not null").select("leaf", "form", "template")
        found = done if found is None else found.union(done)
        rest = step.where("template is null").drop("template")
        enough = rest.groupBy("leaf").agg(F.sum("n").alias("lines")).where(F.col("lines") >= min_documents).select("leaf")
        forms = staged(rest.join(enough, "leaf"))
        if forms.isEmpty():
            return found


def drop_recurring_lines(documents: DataFrame, min_documents: int = 3, likeness: float = 0.6, id_col: str = "doc_id",
                         text_col: str = "text", depth: int = DEPTH) -> DataFrame:
    """``documents`` with recurring lines taken out of the text, plus
    ``n_lines`` and ``n_dropped``.

    A line is dropped if at least ``min_documents`` documents have its
    template; its first ``depth`` tokens and a share ``likeness`` of the
    tokens after them agree with the template. Lines that differ are one
    template only if they share constant words. Blank lines are never dropped. NULL and
    empty texts stay as they are with 0 lines. Rows that repeat id and text
    count as one document and are treated alike. Other columns are kept.
    """
    keyed = documents.withColumns({c: k for c, k in zip(("_d1", "_d2"), _document_key(id_col, text_col))})
    lines = (keyed.select("_d1", "_d2", F.posexplode(F.split(text_col, "\n")).alias("at", "raw"))
             .where(F.trim("raw") != "").withColumn("line", masked("raw"))
             .withColumn("leaf", F.xxhash64(F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))),
                                            F.substring_index("line", " ", depth))))
    reached = lines.select("leaf", "_d1", "_d2").distinct().groupBy("leaf").count()
    shared = broadcast_narrow(staged(reached.where(F.col("count") >= min_documents).select("leaf")))
    lines = staged(lines.join(shared, "leaf").select("leaf", "_d1", "_d2", "at", "line"))
    tokens = F.when(F.col("line").rlike(CONSTANT_WORD), F.slice(F.split("line", " "), depth + 1, 1 << 30)).otherwise(F.array())
    forms = staged(lines.groupBy("leaf", "line").agg(F.count(F.lit(1)).alias("n"))
                   .select("leaf", F.xxhash64("line").alias("form"), tokens.alias("tokens"), "n"))
    forms = _templates(forms, likeness, min_documents)
    placed = staged(lines.select("leaf", F.xxhash64("line").alias("form"), "_d1", "_d2", "at").join(forms, ["leaf", "form"]))
    recurring = (placed.select("leaf", "template", "_d1", "_d2").distinct().groupBy("leaf", "template").count()
                 .where(F.col("count") >= min_documents).select("leaf", "template"))
    drops = (placed.join(broadcast_narrow(staged(recurring)), ["leaf", "template"]).groupBy("_d1", "_d2")
             .agg(F.collect_set("at").alias("_drops")))
    every = F.split(text_col, "\n")
    left = F.array_join(F.filter(every, lambda x, i: ~F.array_contains("_drops", i)), "\n")
    return (keyed.join(drops, ["_d1", "_d2"], "left").withColumns({
        "n_lines": F.when(F.coalesce(F.length(text_col), F.lit(0)) == 0, 0).otherwise(F.size(every)),
        "n_dropped": F.coalesce(F.size("_drops"), F.lit(0)),
        text_col: F.when(F.col("_drops").isNull(), F.col(text_col)).otherwise(left)}).drop("_d1", "_d2", "_drops"))
