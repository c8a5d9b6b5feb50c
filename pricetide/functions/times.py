"""Zone-free time expressions.

All times are ``timestamp_ntz``. Spark's ``date_trunc`` and
``to_timestamp`` work in the session time zone, so times are built from
their parts or shifted from a fixed epoch instead; none of these
expressions depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (Python datetimes would become zoned)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def day_of(c) -> Column:
    """Calendar date of a ``timestamp_ntz``."""
    return _col(c).cast("date")


def floor_minute(c) -> Column:
    """Truncate to the whole minute without any time-zone conversion."""
    c = _col(c)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0)
    )


def micros_to_ts(c) -> Column:
    """Microseconds since 1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.expr(f"timestampadd(MICROSECOND, {_sql(c)}, {_EPOCH})")


def ts_to_micros(c) -> Column:
    """A zone-less timestamp as microseconds since 1970-01-01 00:00:00."""
    c = _col(c)  # from its parts, so that the session time zone plays no role
    seconds = F.unix_date(c.cast("date")).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def at_hour(date_col, hour: int) -> Column:
    """A date at a whole hour, as ``timestamp_ntz``."""
    d = _col(date_col)
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(hour), F.lit(0), F.lit(0)
    )


def micros_of(value: dt.datetime) -> int:
    delta = value - dt.datetime(1970, 1, 1)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _sql(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name")
