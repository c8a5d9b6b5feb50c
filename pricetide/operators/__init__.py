"""DataFrame-in, DataFrame-out operators.

Modules: ``history`` (upsert, compaction, ranks, day filters), ``runs``
(run-by-run application), ``parameters`` (effective-dated log),
``master`` (security master and name resolution), ``extract`` (payload
and bar extraction), ``feeds`` (stacking, reporting and quarantine of
extracted rows), ``quotes`` (validation and normalization), ``quality``
(history checks), ``analytics`` (summaries and sketches), ``outliers`` and
``layout`` (learned checks).
"""
