"""Streams against their batch forms, with restarts from the checkpoint."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricetide import schemas
from pricetide.config import DEFAULT
from pricetide.operators.runs import apply_runs
from pricetide.plans import collect
from pricetide.sources.tables import Tables
from pricetide.streaming import history as stream_history
from pricetide.streaming import latest as stream_latest


def _norm(rows):
    return sorted((tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows),
                  key=repr)


def _split(df, folder, column, parts):
    """Write ``df`` as one Parquet folder per slice of ``column``, in order."""
    bounds = df.approxQuantile(column, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(column) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(column) <= edges[i + 1])
        df.where(cond).coalesce(1).write.parquet(f"{folder}/part{i}")


def _split_hash(df, folder, parts):
    for i in range(parts):
        df.where(F.pmod(F.hash(*df.columns), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part{i}")


def _stream_of(spark, schema, folder):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_stream_prices_restart_equals_batch(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    work = tempfile.mkdtemp(prefix="run-")
    staged = f"{work}/staged"
    _split(t.quotes, staged, "seq", 4)
    incoming = f"{work}/incoming"
    os.makedirs(incoming)
    store, ckpt = f"{work}/history", f"{work}/ckpt"
    for i, batch in enumerate([["part0", "part1"], ["part2", "part3"]]):
        for p in batch:
            os.rename(f"{staged}/{p}", f"{incoming}/{p}")
        q = stream_history.stream_prices(_stream_of(spark, schemas.QUOTES, incoming), t.prices, store, ckpt, DEFAULT)
        q.awaitTermination()
    streamed = stream_history.streamed_history(t.prices, store).collect()
    batch, _ = apply_runs(t.prices, collect.quote_runs(t.quotes, DEFAULT))
    assert _norm(streamed) == _norm(batch.collect())


def test_stream_latest_prices_and_closes(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    work = tempfile.mkdtemp(prefix="run-")
    _split(t.quotes.orderBy(F.rand(3)), f"{work}/q", "seq", 3)
    q = stream_latest.stream_latest_prices(_stream_of(spark, schemas.QUOTES, f"{work}/q"),
                                           f"{work}/out", f"{work}/ck", DEFAULT)
    q.awaitTermination()
    want = stream_latest.latest_quotes(t.quotes, DEFAULT).collect()
    assert _norm(spark.read.parquet(f"{work}/out").collect()) == _norm(want)

    _split_hash(t.bars, f"{work}/b", 3)
    q = stream_latest.stream_last_close(_stream_of(spark, schemas.BARS, f"{work}/b"),
                                        f"{work}/bout", f"{work}/bck")
    q.awaitTermination()
    assert _norm(spark.read.parquet(f"{work}/bout").collect()) == _norm(stream_latest.latest_closes(t.bars).collect())


def test_stream_run_report_equals_batch(spark, data_dir):
    from pricetide.operators import feeds

    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    work = tempfile.mkdtemp(prefix="run-")
    t.payloads.write.parquet(f"{work}/p/part0")
    q = stream_latest.stream_run_report(_stream_of(spark, schemas.PAYLOADS, f"{work}/p"), f"{work}/out",
                                        f"{work}/ck", t.feed_series, t.securities, DEFAULT)
    q.awaitTermination()
    q = stream_latest.stream_run_report(_stream_of(spark, schemas.PAYLOADS, f"{work}/p"), f"{work}/out",
                                        f"{work}/ck", t.feed_series, t.securities, DEFAULT)
    q.awaitTermination()
    got = stream_latest.report_from_counts(spark.read.parquet(f"{work}/out")).collect()
    want = feeds.run_report(t.payloads, t.feed_series, t.securities, DEFAULT).collect()
    assert _norm(got) == _norm(want)


def test_payload_stream_restart_equals_backfill(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    work = tempfile.mkdtemp(prefix="run-")
    staged = f"{work}/staged"
    _split_hash(t.payloads, staged, 3)
    incoming = f"{work}/incoming"
    os.makedirs(incoming)
    store, ckpt = f"{work}/history", f"{work}/ckpt"
    for batch in (["part0"], ["part1", "part2"]):
        for p in batch:
            os.rename(f"{staged}/{p}", f"{incoming}/{p}")
        q = stream_history.stream_feed_payloads(_stream_of(spark, schemas.PAYLOADS, incoming), t.prices, store, ckpt, t.feed_series, t.securities, DEFAULT)
        q.awaitTermination()
    streamed = stream_history.streamed_history(t.prices, store).collect()
    run = collect.backfill_feed_prices(t.prices, t.payloads, t.feed_series, t.securities, DEFAULT)
    assert _norm(streamed) == _norm(run.history.collect())
    assert spark.read.parquet(f"{store}/errors").count() > 0
    assert sorted(os.listdir(work)) == ["ckpt", "history", "incoming", "staged"]


def test_batch_replay_after_crash_is_applied_once(spark, monkeypatch):
    import datetime as dt

    from tests.conftest import prices_df

    t0 = dt.datetime(2024, 1, 15, 10, 0)
    hist = prices_df(spark, [(1, t0 + dt.timedelta(minutes=i), float(p), None, "h")
                             for i, p in enumerate([5, 9, 1, 4])])
    runs = spark.createDataFrame(
        [(1, t0, 7.0, None, "q", 1, ""), (1, t0 + dt.timedelta(minutes=1), 2.0, None, "q", 2, "")],
        "security_id long, value_ts timestamp_ntz, price double, currency string, source string, "
        "run_ts long, run_id string")

    def applied(crash):
        store = f"{tempfile.mkdtemp(prefix='run-')}/h"
        if crash:  # after the quotes were added, before the day was rebuilt
            def failing(*a):
                raise RuntimeError("lost executor")
            monkeypatch.setattr(stream_history, "write_days", failing)
            with pytest.raises(RuntimeError):
                stream_history.apply_batch(hist, store, runs)
            monkeypatch.undo()
        stream_history.apply_batch(hist, store, runs)
        stream_history.apply_batch(hist, store, runs)
        return _norm(stream_history.streamed_history(hist, store).collect())

    clean = applied(False)
    assert clean == applied(True)
    once, _ = apply_runs(hist, runs)
    assert clean == _norm(once.collect())


def test_payload_stream_out_of_order_equals_backfill(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    work = tempfile.mkdtemp(prefix="run-")
    ordered = t.payloads.withColumn("_r", F.percent_rank().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.col("fetched_at").desc())))
    for i, (lo, hi) in enumerate([(-1, 0.34), (0.34, 0.67), (0.67, 2)]):
        (ordered.where((F.col("_r") > lo) & (F.col("_r") <= hi)).drop("_r").coalesce(1)
         .write.parquet(f"{work}/p/part{i}"))
    store, ckpt = f"{work}/history", f"{work}/ckpt"
    q = stream_history.stream_feed_payloads(_stream_of(spark, schemas.PAYLOADS, f"{work}/p"), t.prices, store, ckpt, t.feed_series, t.securities, DEFAULT)
    q.awaitTermination()
    streamed = stream_history.streamed_history(t.prices, store).collect()
    run = collect.backfill_feed_prices(t.prices, t.payloads, t.feed_series, t.securities, DEFAULT)
    assert _norm(streamed) == _norm(run.history.collect())


def test_payload_stream_orders_rewrites_across_batches(spark):
    # Two fetches of one fund page with the same NAV date but other prices,
    # and a coin page; the bodies are made up for the test.
    import datetime as dt

    page = "<b>CHF</b><p>{}</p><p>NAV Datum</p><p>15.01.2025</p>"
    older = ("a1", "fund", "f1", dt.datetime(2025, 1, 15, 19, 0), page.format("10.00"))
    newer = ("a2", "fund", "f1", dt.datetime(2025, 1, 15, 20, 0), page.format("12.00"))
    work = tempfile.mkdtemp(prefix="run-")
    for i, row in enumerate([newer, older]):
        spark.createDataFrame([row], schemas.PAYLOADS).coalesce(1).write.parquet(f"{work}/p/part{i}")
    fs = spark.createDataFrame([("fund", "f1", "Fund One", "CHF", "Valbank Börse")], schemas.FEED_SERIES)
    sec = spark.createDataFrame([(7, 7, "Fund One", True, "CHF", None)], schemas.SECURITIES)
    prices = spark.createDataFrame([], schemas.PRICES)
    store = f"{work}/history"
    q = stream_history.stream_feed_payloads(_stream_of(spark, schemas.PAYLOADS, f"{work}/p"), prices, store, f"{work}/ck", fs, sec, DEFAULT)
    q.awaitTermination()
    got = [tuple(r) for r in stream_history.streamed_history(prices, store).collect()]
    assert got == [(7, dt.datetime(2025, 1, 15, 18, 0), 12.0, "CHF", "Valbank Börse")]


def test_runs_split_over_batches_equal_the_batch_form(spark):
    """Late runs and a run in two batches, on a day with and one without stored rows."""
    import datetime as dt

    from tests.conftest import prices_df

    def at(day, minute):
        return dt.datetime(2024, 1, day, 10, minute)

    hist = prices_df(spark, [(1, at(15, 7), 6.0, None, "h")])
    # (run, minute, price, batch), made up for the test
    runs = [(0, 0, 3.0, 0), (1, 0, 5.0, 1), (2, 2, 4.0, 0), (2, 2, 9.0, 1), (3, 0, 3.0, 1), (4, 3, 2.0, 0)]
    schema = ("security_id long, value_ts timestamp_ntz, price double, currency string, source string, "
              "run_ts long, run_id string, batch int")
    rows = spark.createDataFrame([(1, at(day, m), p, None, "q", r, "", b) for day in (15, 16) for r, m, p, b in runs], schema)
    store = f"{tempfile.mkdtemp(prefix='run-')}/h"
    for batch in (0, 1):
        stream_history.apply_batch(hist, store, rows.where(F.col("batch") == batch).drop("batch"))
    whole, _ = apply_runs(hist, rows.drop("batch"))
    assert _norm(stream_history.streamed_history(hist, store).collect()) == _norm(whole.collect())
