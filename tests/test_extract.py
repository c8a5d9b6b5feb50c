"""Extractors on small invented payloads (bodies are made up for the test)."""

import datetime as dt

from pricetide.operators import extract
from pricetide.schemas import BARS, SYMBOLS
from tests.conftest import payloads_df

T0 = dt.datetime(2024, 1, 15, 10, 11, 59)


def _run(spark, feed, bodies):
    rows = [(f"p{i}", feed, "k", T0, b) for i, b in enumerate(bodies)]
    return payloads_df(spark, rows)


def _by_id(df):
    return {r.payload_id: r for r in df.collect()}


def test_rss_first_matching_item(spark):
    bodies = [
        "<item><cb:rateName>R10</cb:rateName><cb:value>-0,25</cb:value></item>"
        "<item><cb:rateName>R10</cb:rateName><cb:value>0.50</cb:value></item>",
        "<item><cb:rateName>R100</cb:rateName><cb:value>1</cb:value></item>",
        "<item><cb:rateName> R10 </cb:rateName></item><item><cb:rateName>R10</cb:rateName><cb:value>2</cb:value></item>",
        '<item id="1"><cb:rateName>R10</cb:rateName><cb:value>1</cb:value></item>',
        None,
        "<item><cb:rateName>R10</cb:rateName><cb:value>1.2.3</cb:value></item>",
    ]
    out = _by_id(extract.extract_rss_rates(_run(spark, "rss", bodies), "R10"))
    assert out["p0"].price == -0.25 and out["p0"].error is None
    for pid in ("p1", "p2", "p3", "p4", "p5"):
        assert out[pid].price is None and out[pid].error is not None
    assert out["p0"].series_key == "R10"


def test_tenor_first_fixed_last_duplicate(spark):
    bodies = [
        '[{"type":"VARIABLE","variants":[{"durationInMonths":12,"rate":9}]},'
        '{"type":"FIXED","variants":[{"durationInMonths":12,"rate":1.1},{"durationInMonths":24,"rate":1.3},'
        '{"durationInMonths":12,"rate":1.2},{"durationInMonths":60,"rate":"2.5"},'
        '{"durationInMonths":120,"rate":null}]},'
        '{"type":"FIXED","variants":[{"durationInMonths":180,"rate":3}]}]',
        '[{"type":"fixed","variants":[]}]',
        "not json",
        None,
    ]
    df = extract.extract_tenor_rates(_run(spark, "tenor", bodies), "FIXED", (12, 60, 120, 180))
    rows = sorted((r.payload_id, r.series_key, r.price, r.error is None) for r in df.collect())
    assert rows[:3] == [("p0", "12", 1.2, True), ("p0", "120", None, True), ("p0", "60", 2.5, True)]
    errors = {r[0] for r in rows if not r[3]}
    assert errors == {"p1", "p2", "p3"}
    assert all(r[1] is None for r in rows if not r[3])
    curve = _by_id(extract.tenor_curve(_run(spark, "tenor", bodies), "FIXED", (12, 60, 120, 180)))
    assert set(curve) == {"p0"}
    assert (curve["p0"].rate_12, curve["p0"].rate_60, curve["p0"].n_tenors) == (1.2, 2.5, 2)


def test_json_quote_fallback_truthiness(spark):
    bodies = ['{"last":0,"previousLast":5}', '{"last":null,"previousLast":5}', '{"last":"","previousLast":5}',
              '{"previousLast":5}', '{"last":"0","previousLast":5}', "{}", '{"last":0}',
              '{"last":"512.5"}', "[1]", '{"last":false,"previousLast":"7"}', None]
    out = _by_id(extract.extract_json_quotes(_run(spark, "quote", bodies)))
    assert [out[f"p{i}"].price for i in range(5)] == [5.0, 5.0, 5.0, 5.0, 0.0]
    assert out["p5"].error and out["p6"].error and out["p8"].error and out["p10"].error
    assert out["p7"].price == 512.5 and out["p9"].price == 7.0
    assert all((r.error is None) == (r.price is not None) for r in out.values())


def test_json_bodies_must_be_one_whole_value(spark):
    bodies = ['{"last": 5} trailing', '{"last": "12.5d"}', '{"last": 5},{"last": 6}', "", ' {"last": 5} ']
    out = _by_id(extract.extract_json_quotes(_run(spark, "quote", bodies)))
    assert [out[f"p{i}"].price for i in range(5)] == [None, None, None, None, 5.0]
    tenor = '[{"type":"FIXED","variants":[{"durationInMonths":12,"rate":1}]}]'
    rows = extract.extract_tenor_rates(_run(spark, "tenor", [tenor, tenor + " more", tenor + "] x"]), "FIXED", (12,)).collect()
    assert sorted((r.payload_id, r.price, r.error) for r in rows) == [("p0", 1.0, None), ("p1", None, "bad_json"), ("p2", None, "bad_json")]


def test_text_behind_a_closing_bracket_is_an_error(spark):
    bodies = ['{"last":5}]', '{"last": 5}] trailing', '{"last":5', "{'last':5}", "null", "5"]
    out = _by_id(extract.extract_json_quotes(_run(spark, "quote", bodies)))
    assert [r.error for r in out.values()] == ["bad_json"] * len(bodies)


def test_last_of_repeated_json_keys_counts(spark):
    bodies = ['{"last":1,"last":2}', '{"other":{"x":1,"x":2},"last":3}', '{"last":4,"last":0,"previousLast":5}']
    out = _by_id(extract.extract_json_quotes(_run(spark, "quote", bodies)))
    assert [out[f"p{i}"].price for i in range(3)] == [2.0, 3.0, 5.0]
    tenors = ['[{"type":"X","type":"FIXED","variants":[{"durationInMonths":60,"durationInMonths":12,"rate":1,"rate":2}]}]',
              '[1,null,{"type":"FIXED","variants":[7,{"durationInMonths":12,"rate":3}]}]']
    rows = extract.extract_tenor_rates(_run(spark, "tenor", tenors), "FIXED", (12, 60)).collect()
    assert sorted(tuple(r[i] for i in (0, 1, 3)) for r in rows) == [("p0", "12", 2.0), ("p1", "12", 3.0)]


def test_html_to_text_example(spark):
    body = '<SCRIPT>x="</p>"</SCRIPT><p>A  &amp; B&nbsp;C</p>'
    df = _run(spark, "fund", [body, None])
    out = _by_id(extract.page_text(df))
    assert out["p0"].text == " \nA & B&nbsp;C\n"
    assert out["p1"].text is None


FUND = ("<b>CHF</b><p>{price}</p><p>+0.50% (+6.00) 16.01.2024</p>{nav}")


def test_fund_nav_price_and_date(spark):
    bodies = [FUND.format(price="1'204.50", nav="<p>NAV Datum</p><p>15.01.2024</p>"),
              FUND.format(price="1'204.50", nav=""),
              FUND.format(price="1'234,56", nav=""),
              FUND.format(price="1,234.56", nav=""),
              FUND.format(price="135", nav=""),
              FUND.format(price="1’234.56", nav=""),
              "<p>CHF 135.30</p>",
              FUND.format(price="12.00", nav="<p>NAV Datum</p><p>31.02.2024</p>"),
              FUND.format(price="0.00", nav="")]
    out = _by_id(extract.extract_fund_navs(_run(spark, "fund", bodies)))
    assert (out["p0"].price, out["p0"].value_ts) == (1204.5, dt.datetime(2024, 1, 15, 18, 0))
    assert (out["p1"].price, out["p1"].value_ts) == (1204.5, dt.datetime(2024, 1, 16, 18, 0))
    assert out["p2"].price == 1234.56 and out["p3"].price == 1.234
    for pid in ("p4", "p5", "p6", "p7", "p8"):
        assert out[pid].error is not None and out[pid].price is None and out[pid].value_ts is None


COIN = ("<tr><td>20 Fr. Vreneli</td><td>{buy}</td><td>{sell}</td></tr>"
        "<tr><td>Other</td><td>99.00</td><td>101.00</td></tr>{stamps}")


def test_coin_price_and_last_stamp(spark):
    stamp = "<p>Verwendeter Kurs von: {}</p>"
    bodies = [COIN.format(buy="601.50", sell="640.00", stamps=stamp.format("15.01.2024 10:30:05")),
              COIN.format(buy="601.50", sell="640.00",
                          stamps=stamp.format("16.01.2024 10:30:05") + stamp.format("15.01.2024  09:00:00")),
              COIN.format(buy="", sell="", stamps=stamp.format("15.01.2024 10:30:05")),
              COIN.format(buy="601.50", sell="640.00", stamps=""),
              COIN.format(buy="601.50", sell="640.00", stamps=stamp.format("31.02.2024 10:30:05")),
              COIN.format(buy="0.00", sell="1.00", stamps=stamp.format("15.01.2024 10:30:05"))]
    out = _by_id(extract.extract_coin_prices(_run(spark, "coin", bodies)))
    assert (out["p0"].price, out["p0"].value_ts) == (601.5, dt.datetime(2024, 1, 15, 10, 30, 5))
    assert out["p1"].value_ts == dt.datetime(2024, 1, 15, 9, 0, 0)
    assert out["p2"].price == 99.0
    for pid in ("p3", "p4", "p5"):
        assert out[pid].error is not None and out[pid].price is None


def test_last_close_prefers_minute_bars(spark):
    as_of = dt.datetime(2025, 1, 15, 16, 45, 30)
    tickers = spark.createDataFrame(
        [(1, "%5EABC"), (2, "A+B"), (3, "50%"), (4, "%255E"), (5, "NONE")],
        "security_id long, ticker string")
    bars = spark.createDataFrame([
        ("^ABC", "1d", dt.datetime(2025, 1, 15, 0, 0), 1.0),
        ("^ABC", "1m", dt.datetime(2025, 1, 15, 16, 0), 2.0),
        ("^ABC", "1m", dt.datetime(2025, 1, 15, 16, 50), 3.0),
        ("A+B", "1d", dt.datetime(2025, 1, 14, 0, 0), 4.0),
        ("A+B", "1d", dt.datetime(2025, 1, 10, 0, 0), 5.0),
        ("50%", "1d", dt.datetime(2025, 1, 14, 0, 0), float("nan")),
        ("%5E", "1m", dt.datetime(2025, 1, 15, 10, 0), None),
        ("%5E", "1m", dt.datetime(2025, 1, 15, 10, 0), 6.0),
    ], BARS)
    symbols = spark.createDataFrame([("^ABC", "GBp")], SYMBOLS)
    out = {r.security_id: r for r in extract.last_close(tickers, bars, symbols, as_of).collect()}
    assert (out[1].symbol, out[1].price, out[1].currency, out[1].status) == ("^ABC", 2.0, "GBp", "ok")
    assert (out[2].symbol, out[2].price) == ("A+B", 4.0)
    assert (out[3].symbol, out[3].status, out[3].price) == ("50%", "bad_close", None)
    assert (out[4].symbol, out[4].price) == ("%5E", 6.0)
    assert out[5].status == "no_bars"
