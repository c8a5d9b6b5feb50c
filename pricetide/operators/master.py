"""Security master: active list, name resolution, parent chains and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.text import fold_name
from pricetide.operators.common import broadcast_if_small

SECURITY_COLUMNS = ["security_id", "main_id", "name", "is_active", "currency", "comment"]


def active_securities(securities: DataFrame) -> DataFrame:
    """Active rows of the master (``is_active`` true; false and NULL left
    out), ordered by name as stored (code point order, NULL first), then id."""
    return (securities.where(F.col("is_active"))
            .select(*SECURITY_COLUMNS)
            .orderBy(F.col("name").asc_nulls_first(), "security_id"))


ACTIVE_SECURITIES_SQL = """
SELECT security_id, main_id, name, is_active, currency, comment FROM securities
WHERE is_active ORDER BY name ASC NULLS FIRST, security_id
"""


def name_ids(securities: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Highest security id per exact name. With ``names`` (a frame with a
    ``name`` column, such as the configured feed series) the master is
    first reduced to those names."""
    m = securities.select("name", "security_id").where(F.col("name").isNotNull())
    if names is not None:
        m = m.join(broadcast_if_small(names.select("name").distinct()), "name", "left_semi")
    return m.groupBy("name").agg(F.max("security_id").alias("security_id"))


def resolve_names(rows: DataFrame, securities: DataFrame) -> DataFrame:
    """Attach ``security_id`` to rows by exact name: case, spaces and Unicode
    form matter and nothing is trimmed. When several securities share the
    name the highest id wins; no match or a NULL name gives NULL."""
    ids = name_ids(securities, rows)
    return rows.join(ids, "name", "left")


def resolve_series(feed_series: DataFrame, securities: DataFrame) -> DataFrame:
    """One row per configured feed series with its resolved security id."""
    return (resolve_names(feed_series.select("feed", "series_key", "name"), securities)
            .select("feed", "series_key", "name", "security_id"))


RESOLVE_NAMES_SQL = """
SELECT f.feed, f.series_key, f.name, (SELECT max(s.security_id) FROM securities s WHERE s.name = f.name)
  AS security_id FROM feed_series f
"""


def ambiguous_names(securities: DataFrame) -> DataFrame:
    """Name keys (NFC, trimmed, lower-cased) held by two or more securities,
    with the count of securities, of exact spellings and the highest id."""
    keyed = (securities.where(F.col("name").isNotNull())
             .select("security_id", "name", fold_name("name").alias("name_key")))
    return (keyed.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("n_securities"),
                 F.countDistinct("name").alias("n_spellings"),
                 F.max("security_id").alias("max_security_id"))
            .where(F.col("n_securities") >= 2))


AMBIGUOUS_NAMES_SQL = """
SELECT lower(trim(nfc_normalize(name))) AS name_key, CAST(count(*) AS BIGINT) AS n_securities,
  CAST(count(DISTINCT name) AS BIGINT) AS n_spellings, max(security_id) AS max_security_id
FROM securities WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def unresolved_series(feed_series: DataFrame, securities: DataFrame) -> DataFrame:
    """Configured series whose name resolves to no security, with the
    highest id whose folded name equals the folded series name."""
    missing = resolve_series(feed_series, securities).where(F.col("security_id").isNull())
    wanted = missing.select(fold_name("name").alias("name_key"))
    candidates = (securities.where(F.col("name").isNotNull())
                  .select("security_id", fold_name("name").alias("name_key"))
                  .join(broadcast_if_small(wanted.distinct()), "name_key", "left_semi")
                  .groupBy("name_key").agg(F.max("security_id").alias("candidate_id")))
    return (missing.withColumn("name_key", fold_name("name"))
            .join(candidates, "name_key", "left")
            .select("feed", "series_key", "name", "candidate_id"))


UNRESOLVED_SERIES_SQL = """
SELECT f.feed, f.series_key, f.name,
  (SELECT max(s.security_id) FROM securities s
   WHERE lower(trim(nfc_normalize(s.name))) = lower(trim(nfc_normalize(f.name)))) AS candidate_id
FROM feed_series f
WHERE NOT EXISTS (SELECT 1 FROM securities s WHERE s.name = f.name)
"""


# ---------------------------------------------------------------------------
# Main-security chains
# ---------------------------------------------------------------------------

def main_security_roots(securities: DataFrame) -> DataFrame:
    """Follow each security's ``main_id`` chain to its root.

    A move goes to ``main_id`` while it is not NULL, differs from the
    current id and exists in the master. ``depth`` counts the moves. Every
    security whose chain enters a cycle gets NULL root and depth.

    Pointer jumping: each round joins the frame with itself so that every
    pointer skips twice as far, so a chain of length L resolves in about
    log2(L) rounds. A round that resolves no further security ends the
    loop: the unresolved member of a chain nearest its root always points
    at a resolved member, so while a chain is unresolved every round
    resolves at least one member; what is left then lies on or leads into a
    cycle. Each round is cut from the lineage with ``checkpoint``.
    """
    from pricetide.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(securities.sparkSession)
    ids = securities.select(F.col("security_id").alias("main_id"), F.lit(True).alias("_known"))
    first = (securities.select("security_id", "main_id")
             .join(ids, "main_id", "left")
             .select("security_id",
                     F.when(F.col("_known") & (F.col("main_id") != F.col("security_id")),
                            F.col("main_id")).alias("nxt")))
    state = first.select(
        "security_id",
        F.coalesce("nxt", "security_id").alias("ptr"),
        F.when(F.col("nxt").isNotNull(), 1).otherwise(0).alias("depth"),
        F.col("nxt").isNull().alias("root"),
    )
    # 'done' marks a pointer that has reached a root. Only unresolved rows
    # take part in a round's join; resolved rows pass through, so many
    # securities sharing one root do not pile onto one join key.
    state = state.withColumn("done", F.col("root")).checkpoint()
    unresolved = state.where(~F.col("done")).count()
    while unresolved:
        b = state.select(F.col("security_id").alias("ptr"), F.col("ptr").alias("ptr2"),
                         F.col("depth").alias("depth2"), F.col("done").alias("done2"))
        moved = (state.where(~F.col("done")).join(b, "ptr")
                 .select("security_id", F.col("ptr2").alias("ptr"),
                         (F.col("depth") + F.col("depth2")).alias("depth"), "root",
                         F.col("done2").alias("done")))
        state = state.where(F.col("done")).unionByName(moved).checkpoint()
        left = state.where(~F.col("done")).count()
        if left == unresolved:
            break
        unresolved = left
    return state.select("security_id",
                        F.when(F.col("done"), F.col("ptr")).alias("root_id"),
                        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"))


MAIN_SECURITY_ROOTS_SQL = """
WITH RECURSIVE nxt AS (
  SELECT s.security_id, CASE WHEN s.main_id IS NOT NULL AND s.main_id <> s.security_id
    AND s.main_id IN (SELECT security_id FROM securities) THEN s.main_id END AS nxt
  FROM securities s),
walk(start, cur, depth, seen) AS (
  SELECT security_id, security_id, 0, [security_id] FROM nxt
  UNION ALL
  SELECT w.start, n.nxt, w.depth + 1, list_append(w.seen, n.nxt)
  FROM walk w JOIN nxt n ON n.security_id = w.cur
  WHERE n.nxt IS NOT NULL AND NOT list_contains(w.seen, n.nxt)),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start)
SELECT l.start AS security_id, CASE WHEN n.nxt IS NULL THEN l.cur END AS root_id,
  CASE WHEN n.nxt IS NULL THEN CAST(l.depth AS INTEGER) END AS depth
FROM last l JOIN nxt n ON n.security_id = l.cur
"""


# ---------------------------------------------------------------------------
# Orphans
# ---------------------------------------------------------------------------

def orphan_rows(securities: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and security id that no master row has.

    Each table is first counted per id (combined map-side), so only one row
    per (table, id) meets the anti join with the master.
    """
    ids = securities.select("security_id")
    parts = []
    for name, df in tables.items():
        counted = (df.groupBy("security_id").agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(name).alias("table_name"), "security_id", "n_rows"))
        parts.append(counted)
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.join(ids, "security_id", "left_anti").select("table_name", "security_id", "n_rows")


ORPHAN_ROWS_SQL = """
SELECT table_name, security_id, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT 'parameter_log' AS table_name, security_id FROM parameter_log
  UNION ALL SELECT 'prices', security_id FROM prices
  UNION ALL SELECT 'quotes', security_id FROM quotes
  UNION ALL SELECT 'distributions', security_id FROM distributions
  UNION ALL SELECT 'metric_values', security_id FROM metric_values) t
WHERE security_id NOT IN (SELECT security_id FROM securities)
GROUP BY 1, 2
"""
