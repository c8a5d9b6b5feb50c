"""Declared schemas of the stored, working and derived tables."""

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DBL = T.DoubleType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SECURITIES = _schema(
    ("security_id", LONG), ("main_id", LONG), ("name", STR),
    ("is_active", BOOL), ("currency", STR), ("comment", STR),
)

PARAMETER_LOG = _schema(
    ("security_id", LONG), ("parameter_id", INT), ("parameter_value", STR),
    ("valid_from", DATE), ("valid_to", DATE),
)

PRICES = _schema(
    ("security_id", LONG), ("value_ts", TS), ("price", DBL),
    ("currency", STR), ("source", STR),
)

QUOTES = _schema(
    ("security_id", LONG), ("value_ts", TS), ("price", DBL),
    ("currency", STR), ("source", STR), ("seq", LONG),
)

BARS = _schema(("symbol", STR), ("bar_interval", STR), ("bar_ts", TS), ("close", DBL))

SYMBOLS = _schema(("symbol", STR), ("currency", STR))

DISTRIBUTIONS = _schema(
    ("distribution_id", LONG), ("security_id", LONG), ("ex_date", DATE),
    ("pay_date", DATE), ("amount", T.DecimalType(18, 6)), ("currency", STR),
    ("distribution_type", STR),
)

METRIC_VALUES = _schema(
    ("security_id", LONG), ("value_ts", TS), ("parameter_id", INT),
    ("metric_value", DBL), ("currency", STR),
)

PAYLOADS = _schema(
    ("payload_id", STR), ("feed", STR), ("feed_key", STR),
    ("fetched_at", TS), ("body", STR),
)

FEED_SERIES = _schema(
    ("feed", STR), ("series_key", STR), ("name", STR),
    ("currency", STR), ("source", STR),
)

EXTRACTED = _schema(
    ("payload_id", STR), ("feed", STR), ("series_key", STR), ("fetched_at", TS),
    ("price", DBL), ("value_ts", TS), ("error", STR),
)

TABLES = {
    "securities": SECURITIES,
    "parameter_log": PARAMETER_LOG,
    "prices": PRICES,
    "quotes": QUOTES,
    "bars": BARS,
    "symbols": SYMBOLS,
    "distributions": DISTRIBUTIONS,
    "metric_values": METRIC_VALUES,
    "payloads": PAYLOADS,
    "feed_series": FEED_SERIES,
}

PRICE_COLUMNS = [f.name for f in PRICES.fields]
QUOTE_COLUMNS = [f.name for f in QUOTES.fields]
PRICE_KEY = ["security_id", "value_ts"]

# Column names under which the export publishes each internal column.
PUBLISHED_NAMES = {
    "security_id": "SecurityID",
    "main_id": "MainID",
    "name": "Name",
    "is_active": "IsActive",
    "currency": "Currency",
    "comment": "Comment",
    "value_ts": "ValueDate",
    "price": "PriceLC",
    "source": "Source",
    "distribution_id": "DistributionID",
    "ex_date": "ExDate",
    "pay_date": "PayDate",
    "amount": "Amount",
    "distribution_type": "DistributionType",
    "parameter_id": "ParameterID",
    "metric_value": "MetricValue",
    "parameter_value": "ParameterValue",
}
