"""pricetide: security prices and rates as Spark jobs.

The package extracts quotes from landed feed payloads and price bars,
resolves them against a security master and an effective-dated parameter
log, upserts them into a price history keyed by (security_id, value_ts),
compacts each day to its high, low and last rows, and publishes the
results as JSON, in batch or with Structured Streaming.

Sub-packages:

* ``functions`` - column expressions (time, text, numbers, ordering keys)
* ``sources`` / ``sinks`` - table, payload-file and JSON/history I/O
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans`` - collection runs, export and the named jobs over a table folder
* ``streaming`` - Structured Streaming versions of the runs
"""

__version__ = "0.1.0"
