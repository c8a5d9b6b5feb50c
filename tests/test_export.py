import datetime as dt
import decimal
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricetide.sinks.json_export import encode_records, export_json


def test_record_encoding(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 10, 0, 0, 120000),
          decimal.Decimal("1.5"), None, "Börse", dt.date(2024, 1, 2))],
        "distribution_id long, value_ts timestamp_ntz, pay_ts timestamp_ntz, amount decimal(18,6), "
        "currency string, source string, ex_date date")
    [row] = df.select(encode_records(df).alias("j")).collect()
    assert '"Börse"' in row.j
    obj = json.loads(row.j)
    assert list(obj) == ["DistributionID", "ValueDate", "pay_ts", "Amount", "Currency", "Source", "ExDate"]
    assert obj["ValueDate"] == "2024-01-01T10:00:00"
    assert obj["pay_ts"] == "2024-01-01T10:00:00.120000"
    assert obj["Amount"] == "1.500000" and obj["Currency"] is None and obj["ExDate"] == "2024-01-02"


def test_export_writes_and_counts(spark):
    df = spark.createDataFrame([(i,) for i in range(5)], "security_id long").orderBy("security_id")
    folder = tempfile.mkdtemp(prefix="run-")
    assert export_json(df, f"{folder}/a") == 5
    assert export_json(df.limit(2), f"{folder}/a") == 2
    assert spark.read.text(f"{folder}/a").count() == 2
    assert export_json(df, f"{folder}/one.json", single_file=True) == 5
    with open(f"{folder}/one.json", encoding="utf-8") as f:
        assert [o["SecurityID"] for o in json.load(f)] == [0, 1, 2, 3, 4]
    assert export_json(df.limit(0), f"{folder}/empty.json", single_file=True) == 0
    with open(f"{folder}/empty.json", encoding="utf-8") as f:
        assert f.read() == "[]"
    assert os.path.exists(f"{folder}/one.json")


def test_bundle_round_trip(spark, data_dir):
    import glob

    from pricetide.config import DEFAULT
    from pricetide.plans import export as export_plan
    from pricetide.sources.tables import Tables

    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    datasets = export_plan.bundle_datasets(t.securities, t.prices, t.distributions, t.metric_values,
                                           t.parameter_log, DEFAULT)
    out = tempfile.mkdtemp(prefix="run-")
    report = {r.dataset: r.rows for r in export_plan.export_bundle(datasets, out).collect()}
    assert report == {name: df.count() for name, df in datasets.items()}

    def records(name):
        lines = []
        for part in sorted(glob.glob(f"{out}/{name}/part-*")):
            with open(part, encoding="utf-8") as f:
                lines += [json.loads(line) for line in f if line.strip()]
        return lines

    dist = records("distributions")
    want = datasets["distributions"].collect()
    assert [d["DistributionID"] for d in dist] == [r.distribution_id for r in want]
    assert all(d["Amount"] is None or d["Amount"] == f"{r.amount:.6f}" for d, r in zip(dist, want))
    prices = records("prices")
    keys = [(p["SecurityID"], p["ValueDate"]) for p in prices]
    assert keys == sorted(keys) and set(prices[0]) == {"SecurityID", "ValueDate", "PriceLC", "Currency", "Source"}
    assert report["securities"] == len(records("securities"))


def test_array_files_are_read_back_in_blocks(spark):
    from pricetide.plans.export import published_records

    folder, n = tempfile.mkdtemp(prefix="run-"), 5000
    rows = spark.range(n).select((n - F.col("id")).alias("security_id"), F.lit("ö\n,[").alias("name"))
    assert export_json(rows.orderBy(F.desc("security_id")), f"{folder}/securities.json", single_file=True) == n
    assert export_json(rows.limit(1), f"{folder}/prices.json", single_file=True) == 1
    assert export_json(rows.limit(0), f"{folder}/values.json", single_file=True) == 0
    names, size = ["securities", "prices", "values"], "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "20000")
        records = published_records(spark, folder, names).withColumn("task", F.spark_partition_id()).collect()
        assert len({r.task for r in records if r.dataset == "securities"}) > 5
        assert sorted((r.position, r.security_id) for r in records if r.dataset == "securities") == [(i, n - i) for i in range(n)]
        assert [r.position for r in records if r.dataset != "securities"] == [0]
        folder = tempfile.mkdtemp(prefix="run-")
        with open(f"{folder}/values.json", "w", encoding="utf-8") as f:
            f.write('[{"SecurityID":1}\n')  # made up for the test: an array that does not end
        with pytest.raises(Exception, match="not one JSON array"):
            published_records(spark, folder, ["values"]).collect()
    finally:
        spark.conf.set(size, before)
