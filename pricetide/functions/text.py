"""String expressions: ticker decoding, currency codes, HTML to text and
lenient name folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_ticker(c) -> Column:
    """URL-decode a stored ticker once.

    ``%`` plus two hex digits becomes that byte (bytes read as UTF-8, bad
    sequences replaced), ``+`` stays ``+`` and any other ``%`` stays, so
    ``%255E`` gives ``%5E``. Spark's ``url_decode`` reads ``+`` as a space
    and rejects a lone ``%``, so both are escaped first.
    """
    escaped = F.regexp_replace(_col(c), r"\+", "%2B")
    escaped = F.regexp_replace(escaped, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(escaped)


def normalize_currency(c) -> Column:
    """First three characters, upper-cased; empty becomes NULL.

    ``GBp`` (pence) becomes ``GBP`` without rescaling the price and
    ``usdt`` becomes ``USD``.
    """
    return F.nullif(F.upper(F.substring(_col(c), 1, 3)), F.lit(""))


def clean_currency(c) -> Column:
    """Trimmed and upper-cased currency; empty becomes NULL."""
    return F.nullif(F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", "")), F.lit(""))


# The page reader's clean-up, in order: script blocks and style blocks to a
# space, every tag to a line feed, '&amp;' to '&', runs of spaces and tabs to
# one space.
HTML_STEPS = (
    (r"(?is)<script[^>]*>.*?</script>", " "),
    (r"(?is)<style[^>]*>.*?</style>", " "),
    (r"<[^>]+>", "\n"),
    (r"&amp;", "&"),
    (r"[ \t]+", " "),
)


def html_to_text(c) -> Column:
    """Plain text of an HTML page the way the page extractors read it.

    No trimming; entities other than ``&amp;`` stay. NULL stays NULL.
    """
    out = _col(c)
    for pattern, replacement in HTML_STEPS:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def _fold(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


@F.pandas_udf(T.StringType())
def _fold_udf(names: pd.Series) -> pd.Series:
    return names.map(_fold, na_action="ignore")


def fold_name(c) -> Column:
    """Lenient name key: Unicode NFC, surrounding whitespace removed,
    lower-cased. Spark SQL has no NFC function, so this one step runs as an
    Arrow-batched pandas UDF."""
    return _fold_udf(_col(c))
