"""Physical plans: pushdown, pruning, shuffles and no Python in the hot path."""

import datetime as dt
import os
import tempfile

from pricetide.config import DEFAULT
from pricetide.operators import extract, history, parameters
from pricetide.sinks import history_store
from pricetide.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_history_and_extraction(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    frames = [history.compact_prices(history.dedupe_quotes(t.quotes)),
              history.upsert_prices(t.prices, t.quotes),
              extract.extract_fund_navs(t.payloads), extract.extract_coin_prices(t.payloads),
              extract.extract_tenor_rates(t.payloads, "FIXED", (12, 60)),
              parameters.active_tickers(t.parameter_log, t.securities, "Yahoo Finance", DEFAULT.run_date)]
    for df in frames:
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_rank_daily_prices_single_exchange(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(history.rank_daily_prices(t.prices))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1


def test_day_filters_prune_partitions_and_push_down(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    store = f"{tempfile.mkdtemp(prefix='run-')}/h"
    history_store.init_store(t.prices, store)
    stored = history_store.read_store(spark, store)
    day = history.prices_on_day(stored, dt.date(2025, 1, 15))
    plan = _plan(day)
    assert "PartitionFilters: [isnotnull(value_day" in plan and "PushedFilters" in plan
    trail = _plan(history.trailing_prices(stored, DEFAULT.as_of, 400))
    assert "PartitionFilters: [isnotnull(value_day" in trail
    assert day.count() == history.prices_on_day(t.prices, dt.date(2025, 1, 15)).count()


def test_scan_prunes_columns(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(history.latest_timestamps(t.prices))
    assert "ReadSchema: struct<security_id:bigint,value_ts:timestamp_ntz>" in plan


def test_write_days_keeps_other_days(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    store = f"{tempfile.mkdtemp(prefix='run-')}/h"
    history_store.init_store(t.prices, store)
    other = f"{store}/value_day=2024-01-02"
    before = {f: os.stat(os.path.join(other, f)).st_mtime_ns for f in os.listdir(other)} \
        if os.path.isdir(other) else None
    stored = history_store.read_store(spark, store)
    n = history_store.write_days(history.compact_prices(stored, [dt.date(2025, 1, 15)]), store,
                                 [dt.date(2025, 1, 15)])
    assert n == history.prices_on_day(history.compact_prices(t.prices, [dt.date(2025, 1, 15)]),
                                      dt.date(2025, 1, 15)).count()
    if before is not None:
        after = {f: os.stat(os.path.join(other, f)).st_mtime_ns for f in os.listdir(other)}
        assert before == after
    assert history_store.read_store(spark, store).count() == \
        history.compact_prices(t.prices, [dt.date(2025, 1, 15)]).count()
