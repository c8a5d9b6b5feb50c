"""Learned checks measured on held-out rows with injected faults."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pricetide.config import DEFAULT
from pricetide.operators import layout, outliers
from pricetide.sources.tables import Tables


def test_outlier_model_flags_injected_errors(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.1"))
    cut = DEFAULT.as_of - dt.timedelta(days=3)
    cut_lit = F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")
    train = t.prices.where(F.col("value_ts") <= cut_lit)
    held = (t.prices.where((F.col("value_ts") > cut_lit) & (F.col("value_ts") <= F.lit(DEFAULT.as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
                           & F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") > 0))
            .withColumn("seq", F.lit(0).cast("long")))
    model = outliers.fit_price_model(train, cut)
    # Faults made up for the test: unit slips (x100, /100) and sign flips on a
    # third of the held-out rows each; the rest stay as stored.
    bucket = F.pmod(F.hash("security_id", "value_ts"), F.lit(6))
    faulty = (held.withColumn("fault", F.when(bucket == 0, "x100").when(bucket == 1, "div100")
                              .when(bucket == 2, "neg"))
              .withColumn("price", F.when(F.col("fault") == "x100", F.col("price") * 100)
                          .when(F.col("fault") == "div100", F.col("price") / 100)
                          .when(F.col("fault") == "neg", -F.col("price")).otherwise(F.col("price"))))
    scored = outliers.score_quotes(model, faulty.drop("fault")).join(
        faulty.select("security_id", "value_ts", "fault"), ["security_id", "value_ts"])
    rows = scored.where(F.col("flag").isNull() | (F.col("flag") != "no_history")).collect()
    bad = [r for r in rows if r.fault is not None]
    good = [r for r in rows if r.fault is None]
    assert len(bad) > 100 and len(good) > 100
    recall = sum(r.flag is not None for r in bad) / len(bad)
    false_alarms = sum(r.flag is not None for r in good) / len(good)
    assert recall >= 0.95 and false_alarms <= 0.05, (recall, false_alarms)


def test_layout_drift_flags_changed_pages(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    pages = t.payloads.where(F.col("feed").isin("fund", "coin") & F.col("body").isNotNull())
    # Layout changes made up for the test: on half of the pages the price
    # block moves into new tags and the anchors are renamed.
    changed = F.pmod(F.hash("payload_id"), F.lit(2)) == 0
    drifted = (pages.withColumn("changed", changed)
               .withColumn("body", F.when(F.col("changed"), F.regexp_replace(
                   F.regexp_replace(F.regexp_replace(F.regexp_replace("body", "<span", "<widget"), "<td", "<cell"),
                                    "NAV Datum", "Valuation date"), "Verwendeter Kurs von:", "Rates as of:"))
                           .otherwise(F.col("body"))))
    scored = layout.page_layout_drift(drifted.drop("changed"), DEFAULT).join(
        drifted.select("payload_id", "changed"), "payload_id").collect()
    changed_rows = [r for r in scored if r.changed]
    same_rows = [r for r in scored if not r.changed]
    assert changed_rows and same_rows
    assert sum(r.drifted for r in changed_rows) / len(changed_rows) >= 0.9
    intact = layout.page_layout_drift(pages, DEFAULT).collect()
    ok_pages = [r for r in intact if r.anchors_ok]
    assert sum(r.drifted for r in ok_pages) / len(ok_pages) <= 0.1
