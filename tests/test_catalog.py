import datetime as dt

from pricetide import schemas
from pricetide.operators import master, parameters

RUN = dt.date(2025, 1, 15)
D = dt.date.fromisoformat


def _log(spark, rows):
    return spark.createDataFrame(rows, schemas.PARAMETER_LOG)


def test_valid_to_inclusive(spark):
    log = _log(spark, [(1, 21, "A", D("2024-01-01"), None), (2, 21, "B", D("2024-01-01"), RUN),
                       (3, 21, "C", D("2024-01-01"), D("2025-01-14"))])
    assert {r.security_id for r in parameters.valid_parameters(log, 21, RUN).collect()} == {1, 2}


def test_current_parameter_rules(spark):
    log = _log(spark, [
        (1, 21, "NOW", D("2024-01-01"), None), (1, 21, "NEXT", D("2026-01-01"), None),
        (2, 21, "OLD", D("2020-01-01"), None), (2, 21, "GONE", D("2024-06-01"), D("2024-12-31")),
        (3, 21, "A", D("2024-01-01"), None), (3, 21, "B", D("2024-01-01"), None),
        (4, 21, None, D("2024-01-01"), None), (4, 21, "X", D("2024-01-01"), RUN),
    ])
    cur = {r.security_id: r.parameter_value for r in parameters.current_parameter(log, 21, RUN).collect()}
    assert cur == {1: "NEXT", 2: "OLD", 3: "B", 4: "X"}
    strict = {r.security_id: r.parameter_value
              for r in parameters.current_parameter(log, 21, RUN, strict=True).collect()}
    assert strict[1] == "NOW"


def test_active_tickers_one_row_and_exact_source(spark):
    log = _log(spark, [
        (1, 20, "Yahoo Finance", D("2024-01-01"), None), (1, 20, "Yahoo Finance", D("2024-02-01"), None),
        (1, 21, "%5EABC", D("2024-01-01"), None),
        (2, 20, "Yahoo Finance ", D("2024-01-01"), None), (2, 21, "X", D("2024-01-01"), None),
        (3, 20, "Yahoo Finance", D("2024-01-01"), None),
        (4, 20, "Yahoo Finance", D("2024-01-01"), None), (4, 21, "Y", D("2024-01-01"), None),
    ])
    sec = spark.createDataFrame([(1, None, "One", False, "CHF", None), (2, None, "Two", True, None, None),
                                 (3, None, "Three", True, None, None)], schemas.SECURITIES)
    out = parameters.active_tickers(log, sec, "Yahoo Finance", RUN).collect()
    assert [(r.security_id, r.ticker, r.name) for r in out] == [(1, "%5EABC", "One")]


def test_timeline_and_ticker_changes(spark):
    log = _log(spark, [
        (1, 21, "A", D("2024-01-01"), D("2024-06-30")), (1, 21, "A", D("2024-01-01"), D("2024-06-30")),
        (1, 21, "a", D("2024-06-01"), None), (1, 21, None, D("2024-09-01"), D("2024-08-01")),
    ])
    tl = sorted(parameters.parameter_timeline(log).collect(), key=lambda r: r.version_no)
    assert [(r.version_no, r.parameter_value, r.overlaps_next, r.inverted) for r in tl] == [
        (1, "A", True, False), (2, "a", True, False), (3, None, False, True)]
    ch = sorted((r.changed_on, r.old_ticker, r.new_ticker) for r in parameters.ticker_changes(log).collect())
    assert ch == [(D("2024-06-01"), "A", "a"), (D("2024-09-01"), "a", None)]


def test_main_security_roots_chains_and_cycles(spark):
    rows = [(1, 1, "a"), (2, 1, "b"), (3, 2, "c"), (4, 3, "d"), (5, None, "e"), (6, 99, "f"),
            (7, 8, "g"), (8, 7, "h"), (9, 7, "i")]
    sec = spark.createDataFrame([(i, m, n, True, None, None) for i, m, n in rows], schemas.SECURITIES)
    out = {r.security_id: (r.root_id, r.depth) for r in master.main_security_roots(sec).collect()}
    assert out == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (5, 0), 6: (6, 0),
                   7: (None, None), 8: (None, None), 9: (None, None)}


def test_long_chain_resolves(spark):
    n = 300
    sec = spark.createDataFrame([(i, i - 1 if i > 1 else None, str(i), True, None, None)
                                 for i in range(1, n + 1)], schemas.SECURITIES)
    out = {r.security_id: (r.root_id, r.depth) for r in master.main_security_roots(sec).collect()}
    assert out[n] == (1, n - 1) and out[1] == (1, 0)


def test_name_resolution_exact_and_lenient(spark):
    # Names are made up for the test; one is written in decomposed Unicode.
    sec = spark.createDataFrame([(1, None, "ABC AG", True, None, None), (2, None, "abc ag ", True, None, None),
                                 (3, None, "Café SA", True, None, None), (4, None, "ABC AG", None, None, None)],
                                schemas.SECURITIES)
    fs = spark.createDataFrame([("fund", "1", "ABC AG", "CHF", "s"), ("fund", "2", "Café SA", "CHF", "s"),
                                ("fund", "3", None, "CHF", "s")], schemas.FEED_SERIES)
    res = {r.series_key: r.security_id for r in master.resolve_series(fs, sec).collect()}
    assert res == {"1": 4, "2": None, "3": None}
    un = {r.series_key: r.candidate_id for r in master.unresolved_series(fs, sec).collect()}
    assert un == {"2": 3, "3": None}
    amb = {r.name_key: (r.n_securities, r.n_spellings, r.max_security_id)
           for r in master.ambiguous_names(sec).collect()}
    assert amb == {"abc ag": (3, 2, 4)}
