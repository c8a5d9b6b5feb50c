"""Number parsing and NaN-aware predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_comma(c) -> Column:
    """Read a number whose decimal separator may be a comma ('-0,25')."""
    return F.translate(_col(c), ",", ".").try_cast("double")


def parse_grouped_number(c) -> Column:
    """Read a page number: apostrophes (thousands marks) dropped, a comma
    read as the decimal point. '1'234,56' is 1234.56; '1,234.56' is 1.234."""
    return F.translate(_col(c), ",'", ".").try_cast("double")


def is_missing(c) -> Column:
    """NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def is_usable(c) -> Column:
    """Neither NULL nor NaN."""
    return ~is_missing(c)
