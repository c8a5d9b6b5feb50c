"""JSON encoding of export datasets.

Records are JSON objects with the published column names in column order.
Integers stay numbers, dates are 'YYYY-MM-DD', timestamps
'YYYY-MM-DDTHH:MM:SS' with '.ffffff' only when fractional, decimals are
strings with all their scale digits, NULLs are present as null and
non-ASCII text is written unescaped.

The default sink is distributed JSON Lines (one part file per partition,
in partition order, so a sorted dataset keeps its order across files).
The single-file form holds one JSON array. Its records are encoded and written
by all executors; the part files are then joined, byte by byte and in order, on
the file system that the session writes to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.schemas import PUBLISHED_NAMES
from pricetide.sources.paths import join_files, scratch_folder


def _encode(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampNTZType):
        text = F.replace(c.cast("string"), F.lit(" "), F.lit("T"))  # no session time zone
        return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)
    if isinstance(field.dataType, T.TimestampType):
        whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        frac = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        return F.when(F.date_format(c, "SSSSSS") == "000000", whole).otherwise(frac)
    if isinstance(field.dataType, T.DecimalType):
        return c.cast("string")
    return c


def encode_records(df: DataFrame, published: bool = True) -> Column:
    """The JSON text of each row, with published names when ``published``."""
    fields = []
    for f in df.schema.fields:
        name = PUBLISHED_NAMES.get(f.name, f.name) if published else f.name
        fields.append(_encode(f).alias(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _write_text(text: DataFrame, path: str) -> int:
    obs = Observation("export")
    text.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite") \
        .option("encoding", "UTF-8").text(path)
    return int(obs.get["rows"])


def export_json(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as JSON, replacing what ``path`` held, and return the
    number of records written."""
    record = encode_records(df)
    if not single_file:
        return _write_text(df.select(record.alias("value")), path)
    with scratch_folder(df.sparkSession, "json-parts") as parts:
        rows = _write_text(df.select(F.concat(F.lit(","), record).alias("value")), parts)
        join_files(df.sparkSession, parts, path, head="[", skip=1, tail="]")  # no comma before the first record
    return rows
