import os
import tempfile
import time

from pricetide.sources.files import scan_payloads


def test_scan_payloads_replaces_bad_bytes_and_keeps_empty_files(spark):
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{root}/fund/101")
    os.makedirs(f"{root}/rss/main")
    # Made-up response bodies for the test; one starts with an invalid UTF-8 sequence.
    damaged = b"\xc3\x28<b>CHF</b> B\xc3\xb6rse"
    with open(f"{root}/fund/101/a7.raw", "wb") as f:
        f.write(damaged)
    with open(f"{root}/rss/main/b1.raw", "wb") as f:
        f.write(b"")
    with open(f"{root}/rss/main/ignored.txt", "wb") as f:
        f.write(b"x")
    rows = {r.payload_id: r for r in scan_payloads(spark, root).collect()}
    assert set(rows) == {"a7", "b1"}
    assert (rows["a7"].feed, rows["a7"].feed_key, rows["a7"].n_bytes) == ("fund", "101", len(damaged))
    assert rows["a7"].body == "�(<b>CHF</b> Börse"
    assert (rows["b1"].feed, rows["b1"].n_bytes, rows["b1"].body) == ("rss", 0, "")


def test_scan_payloads_keeps_names_with_signs(spark):
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{root}/quote/a b+c%2B")
    names = {"full é+%41": b"x", "empty é+%41": b""}  # made up for the test
    for name, data in names.items():
        with open(f"{root}/quote/a b+c%2B/{name}.raw", "wb") as f:
            f.write(data)
    assert ({(r.payload_id, r.feed_key, r.n_bytes) for r in scan_payloads(spark, root).collect()}
            == {(name, "a b+c%2B", len(data)) for name, data in names.items()})


def test_scan_payloads_asks_the_file_system_by_folder_not_by_file(spark):
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{root}/quote/1")
    for i in range(3000):
        with open(f"{root}/quote/1/{i}.raw", "wb") as f:
            f.write(b"x" * (i % 2))
    start = time.monotonic()
    files = scan_payloads(spark, root)
    assert time.monotonic() - start < 6  # a call for each file takes 15 seconds
    assert files.where("n_bytes = 0 and body = ''").count() == files.where("n_bytes = 1 and body = 'x'").count() == 1500


def test_scan_table_declared_schema(spark, data_dir):
    from pricetide import schemas
    from pricetide.sources.tables import scan_table

    df = scan_table(spark, "prices", os.path.join(data_dir, "sf0.001"))
    assert df.schema == schemas.PRICES
    assert df.count() > 0
