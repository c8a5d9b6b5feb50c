"""Structured Streaming versions of the runs.

* ``history`` - quotes or payloads as a stream, each micro-batch upserted
  and compacted into the day-partitioned history (the history is the only
  state besides the checkpoint).
* ``latest`` - stateful aggregates kept in the state store: newest
  accepted quote per security, newest close per symbol and interval, and
  running per-feed counts.
"""
