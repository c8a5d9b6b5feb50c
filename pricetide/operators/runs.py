"""Apply many collection runs to the history in run order, in one job.

A run upserts its quotes (one winner per key within the run) and then
compacts every day its quotes touch, across all securities of that day.
Applying runs one after another is exact but slow; this module applies a
whole batch of runs at once and gives the same result.

Per (security_id, value_day) group:

* Days no run touches pass through untouched.
* A group in which no key is written twice (counting the stored rows as a
  write) ends as the one-shot compaction of all its rows: every row that
  is the final high, low or last also wins each earlier compaction, and a
  row lost earlier is beaten in all three orders by rows that stay. These
  groups, nearly all of them, go through the compaction aggregate, which
  combines map-side before the shuffle.
* A group with a rewritten key depends on the order of events (a rewrite
  can lower the stored high after its runner-up was deleted), so it is
  replayed in run order with ``mapInPandas`` over rows partitioned and
  sorted by group, holding one group at a time. Its input is first reduced
  exactly, with aggregates that combine map-side:

  - of the stored rows only the high, low and last of those not
    overwritten by the day's first run can survive its first compaction;
  - of a run's quotes only the run's own high, low and last can survive
    that run's compaction; any other quote only removes the version it
    overwrites, so it becomes a tombstone when its key was written before,
    and is dropped otherwise.

  A replayed group therefore holds at most three stored rows and, per run,
  three quotes plus its rewrites, however many rows the group has.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.times import micros_to_ts, ts_to_micros
from pricetide.operators.history import DAY, daily_keepers, with_value_day
from pricetide.schemas import PRICE_COLUMNS, PRICE_KEY

RUN_COLUMNS = ["run_ts", "run_id"]

# Arrow turns NaN into NULL on the way back from pandas, so the fold
# returns explicit NULL and NaN flags next to the price.
_FOLD_SCHEMA = ("security_id long, ts_us long, price double, price_null boolean, "
                "price_nan boolean, currency string, source string")


def _run_winners(quotes: DataFrame) -> DataFrame:
    """One quote per key and run: greater price, then currency, then source."""
    win = F.max(F.struct("price", "currency", "source")).alias("w")
    return (quotes.groupBy(*PRICE_KEY, *RUN_COLUMNS).agg(win)
            .select(*PRICE_KEY, "w.price", "w.currency", "w.source", *RUN_COLUMNS))


def _price_key(price, is_null):
    # NULL lowest, NaN highest.
    if is_null:
        return (0, 0.0)
    if math.isnan(price):
        return (2, 0.0)
    return (1, price)


def _top3(state: dict) -> dict:
    if len(state) <= 1:
        return state
    items = list(state.items())
    last = max(items, key=lambda kv: kv[0])[0]
    high = max(items, key=lambda kv: (_price_key(kv[1][0], kv[1][1]), kv[0]))[0]
    low = min(items, key=lambda kv: (_price_key(kv[1][0], kv[1][1]), -kv[0]))[0]
    return {ts: state[ts] for ts in {last, high, low}}


def _replay(group: list) -> dict:
    """Replay one (security, day) group given as tuples (kind, ts_us, price,
    price_null, currency, source, run_ts, run_id, ft_ts, ft_id): stored rows
    (kind 0) first, then each run's quotes (kind 1) and tombstones (kind 2,
    remove the key) followed by a compaction. The day's first compaction
    happens at the first run touching the day, even without quotes of this
    group."""
    first_touch = (group[0][8], group[0][9])
    state: dict = {}
    fed = []
    for r in group:
        if r[0] == 0:
            state[r[1]] = (r[2], r[3], r[4], r[5])
        else:
            fed.append(r)
    fed.sort(key=lambda r: (r[6], r[7]))
    if not fed or (fed[0][6], fed[0][7]) != first_touch:
        state = _top3(state)
    k = 0
    while k < len(fed):
        run = (fed[k][6], fed[k][7])
        while k < len(fed) and (fed[k][6], fed[k][7]) == run:
            r = fed[k]
            if r[0] == 2:
                state.pop(r[1], None)
            else:
                state[r[1]] = (r[2], r[3], r[4], r[5])
            k += 1
        state = _top3(state)
    return state


_REPLAY_INPUT = ["kind", "ts_us", "price", "price_null", "currency", "source",
                 "run_ts", "run_id", "ft_ts", "ft_id"]


def _replay_partition(batches):
    """``mapInPandas`` body: the rows arrive sorted by (security, day), so
    groups are consecutive; one group is held at a time."""
    out = {c: [] for c in ("security_id", "ts_us", "price", "price_null", "price_nan",
                           "currency", "source")}

    def emit(sec, group):
        for ts, (price, is_null, ccy, src) in _replay(group).items():
            out["security_id"].append(sec)
            out["ts_us"].append(ts)
            out["price"].append(price)
            out["price_null"].append(is_null)
            out["price_nan"].append((not is_null) and math.isnan(price))
            out["currency"].append(ccy)
            out["source"].append(src)

    current, group = None, []
    for pdf in batches:
        secs = pdf["security_id"].tolist()
        days = pdf[DAY].tolist()
        cols = [pdf[c].tolist() for c in _REPLAY_INPUT]
        for i in range(len(secs)):
            key = (secs[i], days[i])
            if key != current:
                if group:
                    emit(current[0], group)
                current, group = key, []
            group.append((int(cols[0][i]), int(cols[1][i]), float(cols[2][i]), bool(cols[3][i]),
                          cols[4][i], cols[5][i],
                          int(cols[6][i]) if cols[6][i] == cols[6][i] else 0, str(cols[7][i]),
                          int(cols[8][i]), str(cols[9][i])))
    if group:
        emit(current[0], group)
    yield pd.DataFrame(out)


def _keepers(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., value_ts) of the high, low and last row per group of
    ``keys``, by the compaction rules; an aggregate that combines map-side."""
    neg_ts = (-ts_to_micros("value_ts")).alias("neg_ts")
    agg = rows.groupBy(*keys).agg(
        F.max(F.struct("price", "value_ts")).alias("hi"),
        F.min(F.struct(F.col("price"), neg_ts, "value_ts")).alias("lo"),
        F.max("value_ts").alias("last"))
    kept = F.array_distinct(F.array(F.col("hi.value_ts"), F.col("lo.value_ts"), F.col("last")))
    return agg.select(*keys, F.explode(kept).alias("value_ts"))


def _reduce_for_replay(rows: DataFrame, first_touch: DataFrame) -> DataFrame:
    """Shrink the rows of complex groups to what the replay can use (see
    the module notes): kind 0 stored rows, kind 1 quotes, kind 2
    tombstones."""
    keys = ["security_id", DAY]
    stored = rows.where(F.col("kind") == 0)
    fed = rows.where(F.col("kind") == 1)
    ft = F.broadcast(first_touch.select(DAY, "ft_ts", "ft_id"))  # one row per calendar day
    at_first = (fed.join(ft, DAY)
                .where((F.col("run_ts") == F.col("ft_ts")) & (F.col("run_id") == F.col("ft_id")))
                .select(*keys, "value_ts"))
    stored_rest = stored.join(at_first, keys + ["value_ts"], "left_anti")
    stored_kept = stored_rest.join(_keepers(stored_rest, keys), keys + ["value_ts"], "left_semi")

    run_keys = keys + RUN_COLUMNS
    winners = _keepers(fed, run_keys).withColumn("_top", F.lit(True))
    earlier = Window.partitionBy(*keys, "value_ts").orderBy("kind", "run_ts", "run_id")
    rewrites = (rows.withColumn("_n", F.row_number().over(earlier))
                .where((F.col("kind") == 1) & (F.col("_n") > 1))
                .select(*run_keys, "value_ts", F.lit(True).alias("_rewrite")))
    flagged = (fed.join(winners, run_keys + ["value_ts"], "left")
               .join(rewrites, run_keys + ["value_ts"], "left"))
    quotes_kept = flagged.where(F.col("_top")).select(*rows.columns)
    tombstones = (flagged.where(F.col("_top").isNull() & F.col("_rewrite"))
                  .select(*[F.lit(2).alias(c) if c == "kind" else F.col(c) for c in rows.columns]))
    return stored_kept.select(*rows.columns).unionByName(quotes_kept).unionByName(tombstones)


def apply_runs(history: DataFrame, quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply runs of quotes to ``history`` in run order.

    ``quotes`` has the price columns plus ``run_ts`` (long) and ``run_id``
    (string); runs take effect in ascending (run_ts, run_id). Returns the
    whole resulting history and the touched days (one row per day with
    the first run touching it).

    The run winners are checkpointed (they are far smaller than the
    history and may come from an expensive extraction), and the touched
    days, at most one row per calendar day, are collected so the history
    is split by a literal day list that prunes partitions at planning time.
    """
    from pricetide.session import ensure_checkpoint_dir

    spark = history.sparkSession
    ensure_checkpoint_dir(spark)
    q = with_value_day(_run_winners(quotes)).checkpoint()
    ft_rows = (q.groupBy(DAY).agg(F.min(F.struct(*RUN_COLUMNS)).alias("ft"))
               .select(DAY, F.col("ft.run_ts").alias("ft_ts"), F.col("ft.run_id").alias("ft_id"))
               .collect())
    first_touch = spark.createDataFrame(ft_rows, f"{DAY} date, ft_ts long, ft_id string")
    day_lits = [F.lit(r[0].isoformat()).cast("date") for r in ft_rows]
    hist = with_value_day(history).select(*PRICE_COLUMNS, DAY)
    if not day_lits:
        return hist.select(*PRICE_COLUMNS), first_touch.select(DAY)
    on_touched = F.col(DAY).isin(day_lits)
    untouched = hist.where(~on_touched).select(*PRICE_COLUMNS)
    stored = (hist.where(on_touched)
              .select(*PRICE_COLUMNS, DAY, F.lit(0).alias("kind"),
                      F.lit(None).cast("long").alias("run_ts"), F.lit(None).cast("string").alias("run_id")))
    fed = q.select(*PRICE_COLUMNS, DAY, F.lit(1).alias("kind"), *RUN_COLUMNS)
    rows = stored.unionByName(fed)

    # A group is complex when some key occurs twice in it. Counting writes
    # per key combines map-side; the complex groups are few and their rows
    # are split off with a join, so the simple groups keep the map-side
    # compaction aggregate.
    keys = ["security_id", DAY]
    complex_groups = (rows.groupBy(*keys, "value_ts").agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") > 1).select(*keys).distinct().checkpoint())
    simple = rows.join(complex_groups, keys, "left_anti").select(*PRICE_COLUMNS, DAY)
    simple_out = (daily_keepers(simple).select("security_id", F.inline("kept"))
                  .select(*PRICE_COLUMNS))
    # The complex groups' rows are a small share; staged once, they feed the
    # several reduction aggregates without recomputing the union.
    replay = _reduce_for_replay(rows.join(complex_groups, keys, "left_semi").checkpoint(), first_touch)

    folded_in = (replay.join(F.broadcast(first_touch), DAY)  # one row per calendar day
                 .select("security_id", DAY, ts_to_micros("value_ts").alias("ts_us"),
                         F.coalesce(F.col("price"), F.lit(0.0)).alias("price"),
                         F.col("price").isNull().alias("price_null"),
                         "currency", "source", "kind", "run_ts", "run_id", "ft_ts", "ft_id"))
    ordered = (folded_in.repartition("security_id", DAY)
               .sortWithinPartitions("security_id", DAY))
    folded = (ordered.mapInPandas(_replay_partition, _FOLD_SCHEMA)
              .select("security_id", micros_to_ts("ts_us").alias("value_ts"),
                      F.when(F.col("price_nan"), F.lit(float("nan")))
                      .when(~F.col("price_null"), F.col("price")).alias("price"),
                      "currency", "source"))
    out = untouched.unionByName(simple_out).unionByName(folded)
    return out, first_touch.select(DAY)
