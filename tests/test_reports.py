"""What runs leave beside the history: changed days, counts, errors, exports."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricetide.config import DEFAULT, FEEDS
from pricetide.operators import feeds, master
from pricetide.plans import jobs
from pricetide.sources.tables import Tables


def counts(spark, folder):
    return {(r.part, r.measure): r.n for r in spark.read.parquet(f"{folder}/counts").collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_run_stores_counts_errors_and_exports(spark, data_dir, tmp_path, scale):
    root, t = os.path.join(data_dir, scale), Tables(spark, os.path.join(data_dir, scale))
    returned = {(r.part, r.measure): r.n for r in jobs.collect_and_export(spark, root, folder=str(tmp_path)).collect()}
    stored = counts(spark, tmp_path)
    assert returned == stored

    status = Counter(r.status for r in jobs.last_close(spark, root).collect())
    assert [stored["tickers", m] for m in ("attempted", "written", "no_bars", "bad_close")] == [
        sum(status.values()), status["ok"], status["no_bars"], status["bad_close"]]
    used = feeds.newest_payloads(t.payloads, DEFAULT.as_of)
    for r in feeds.run_report(used, t.feed_series, t.securities, DEFAULT).collect():
        assert [stored[r.feed, m] for m in ("attempted", "accepted", "rejected")] == [r.series_rows, r.accepted, r.rejected]
    assert {part for part, _ in stored} == {"tickers", "feeds", "export", *FEEDS}

    assert stored["export", "securities"] == sum(1 for name in os.listdir(f"{tmp_path}/export/securities") if name.startswith("part-")
                                                 for _ in open(f"{tmp_path}/export/securities/{name}", encoding="utf-8"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_collection_errors_list_everything_without_a_price(spark, data_dir, tmp_path, scale):
    root, t = os.path.join(data_dir, scale), Tables(spark, os.path.join(data_dir, scale))
    got = [tuple(r) for r in jobs.collection_errors(spark, root, folder=str(tmp_path)).collect()]
    want = [("ticker", r.symbol, r.security_id, None, r.status) for r in jobs.last_close(spark, root).collect() if r.status != "ok"]
    used = feeds.newest_payloads(t.payloads, DEFAULT.as_of)
    series = {(r.feed, r.series_key): r.security_id for r in master.resolve_series(t.feed_series, t.securities).collect()}
    want += [(r.feed, r.series_key, series.get((r.feed, r.series_key)), r.payload_id, r.reason)
             for r in feeds.extraction_errors(used, t.feed_series, t.securities, DEFAULT).collect()]
    seen = {(r.feed, r.series_key) for r in feeds.combine_feeds(used, t.feed_series, DEFAULT).collect()}
    want += [(*key, sec, None, "no_data") for key, sec in series.items() if key not in seen]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_only_changed_days_are_written(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    jobs.collect_ticker_prices(spark, root, folder=f"{tmp_path}/run")
    day = Tables(spark, root).prices.where(F.to_date("value_ts") == F.lit(DEFAULT.run_date))
    keys = {(r.security_id, r.value_ts) for r in day.collect()}
    keys |= {(r.security_id, DEFAULT.run_minute) for r in jobs.last_close(spark, root).collect() if r.status == "ok"}
    assert counts(spark, f"{tmp_path}/run")["tickers", "deleted"] == len(keys) - spark.read.parquet(f"{tmp_path}/run/history").count() > 0
    assert [d for d in os.listdir(f"{tmp_path}/run/history") if "=" in d] == [f"value_day={DEFAULT.run_date}"]
    assert sorted(os.listdir(f"{tmp_path}/run")) == ["counts", "errors", "history"]
    jobs.compact_backfill(spark, root, folder=f"{tmp_path}/compact")
    lost = spark.read.parquet(f"{tmp_path}/compact/deleted").where("deleted > 0").collect()
    assert {d for d in os.listdir(f"{tmp_path}/compact/history") if "=" in d} == {f"value_day={r.value_day}" for r in lost}


def test_a_second_backfill_adds_nothing(spark, data_dir, tmp_path):
    from pricetide.plans import collect

    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    once = jobs.backfill_ticker_prices(spark, t.root, folder=str(tmp_path))
    filled = counts(spark, tmp_path)["tickers", "gaps_filled"]
    assert once.count() == t.prices.count() + filled and filled > 0
    again = collect.backfill_ticker_prices(once, t.parameter_log, t.securities, t.bars, t.symbols, DEFAULT)
    assert again.quotes.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_array_files_hold_every_record_in_order(spark, data_dir, tmp_path, scale):
    root = os.path.join(data_dir, scale)
    rows = jobs.export_json_files(spark, root, folder=str(tmp_path)).collect()
    sizes = {r.dataset: r.rows for r in spark.read.parquet(f"{tmp_path}/counts").collect()}
    assert len(sizes) == 6 and Counter(r.dataset for r in rows) == {k: n for k, n in sizes.items() if n}
    for name in sizes:
        with open(f"{tmp_path}/{name}.json", encoding="utf-8") as file:
            records = json.load(file)
        got = sorted(((r.position, r.security_id, r.date_text) for r in rows if r.dataset == name), key=repr)
        ordered = name not in ("latest_prices", "parameter_log")
        assert got == sorted(((i if ordered else None, r["SecurityID"], r.get("ValueDate", r.get("ExDate"))) for i, r in enumerate(records)), key=repr)
    with open(f"{tmp_path}/distributions.json", encoding="utf-8") as file:
        assert [r["DistributionID"] for r in json.load(file)] == [r.distribution_id for r in jobs.distribution_history(spark, root).collect()]
