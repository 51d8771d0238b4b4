"""CSV files as devices send them, kept one file per row, read into typed records.

Each file names its columns itself, so fields are found by the file's own header.  Types are declared, never
inferred: inference would turn a device ID such as ``0012`` into a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType

from trailpulse.schemas import BIDIRECTIONAL, INFRARED, OBJECTS, VIBRATION, WEATHER, WIFI

#: How uploads write a missing value.
MISSING_VALUES = ("", "NA", "NaN")
#: Records of one upload take this many bits of ``seq``; a text column holds less than 2 to this power bytes, and so fewer records.
RECORD_BITS = 31
#: A comma with an even number of quotes after it stands between fields.
_SEPARATOR = ',(?=[^"]*+(?:"[^"]*+"[^"]*+)*+$)'
#: Every measure of the six feeds; battery columns, which several feeds share, come last.
MEASURES = dict(sorted(((m, spec.dtype(m)) for spec in (WEATHER, WIFI, OBJECTS, BIDIRECTIONAL, INFRARED, VIBRATION)
                        for m in spec.measures), key=lambda m: m[0].startswith("battery")))

_WHOLE = r"^([+-]?\d+)(\.0*)?\z"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _typed(text: Column, kind: DataType) -> Column:
    if isinstance(kind, LongType):
        return F.regexp_extract(text, _WHOLE, 1).try_cast("bigint")
    return F.when(text.rlike(_NUMBER), text.try_cast("double")) if isinstance(kind, DoubleType) else text


def _cells(line: Column) -> Column:
    """Fields of a line; a quoted field may hold commas and doubled quotes."""
    unquoted = F.transform(F.split(line, _SEPARATOR), lambda c: F.replace(F.regexp_replace(c, '^ *"|" *$', ""), F.lit('""'), F.lit('"')))
    return F.when(F.contains(line, F.lit('"')), unquoted).otherwise(F.split(line, ","))


def upload_records(uploads: DataFrame) -> DataFrame:
    """``upload_id, record, family, site, seq, dev_id, datetime`` and every measure, for each record of the files.

    ``uploads`` has ``upload_id, family, site, content``; a file is read as a whole.  ``record`` counts a file's records from 1 and
    ``seq`` rises with the upload and the record.  Columns that a file lacks are NULL, as are values that are
    missing or not of the column's type; a count may end in a zero decimal part.  Quoted fields may
    hold commas and quotes, but no field holds a line break.
    """
    content = F.regexp_replace("content", "^﻿", "")
    files = uploads.select("upload_id", "family", "site", F.filter(
        F.split(content, r"\r\n|\n|\r"), lambda line: F.trim(line) != "").alias("lines"))
    header = _cells(F.get("lines", F.lit(0)))
    columns = {"dev_id": None, "datetime": None, **MEASURES}
    places = F.struct(*[(F.array_position(header, name) - 1).cast("int").alias(name) for name in columns])
    body = F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))
    files = files.select("upload_id", "family", "site", places.alias("places"), body.alias("body"))
    rows = files.select("upload_id", "family", "site", "places", F.posexplode("body").alias("at", "line")).select(
        "upload_id", "family", "site", "places", (F.col("at") + 1).alias("record"), _cells(F.col("line")).alias("cells"))

    def value(name: str) -> Column:
        text = F.get("cells", F.col(f"places.{name}"))
        return _typed(F.when(~text.isin(*MISSING_VALUES), text), columns[name]).alias(name)

    seq = F.shiftleft("upload_id", RECORD_BITS) + F.col("record")
    return rows.select("upload_id", "record", "family", "site", seq.alias("seq"), *map(value, columns))
