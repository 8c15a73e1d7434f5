"""Deterministic trip keys.

``unique_row_id`` is the lower-case hex MD5 of seven fields rendered as text
and concatenated with no separator, NULL counting as empty: vendor, pickup
time, drop-off time, pickup zone id, drop-off zone id, fare and distance.
Because there is no separator, ids (1, 23) and (12, 3) give the same key, and
because tips and totals are not hashed, a corrected copy of a trip keeps the
key of the original.  Both properties are kept so that keys stay compatible
with tables loaded earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from faregrid.functions.text import double_text, timestamp_text
from faregrid.schemas import TripLayout


def _field_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return timestamp_text(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return double_text(c)
    if isinstance(dtype, DateType):
        return c.cast("string")
    return c.cast("string")


def trip_key_column(df: DataFrame, fields: list[str]) -> Column:
    """Key expression over ``fields`` of ``df``, each rendered by its type."""
    return F.md5(F.concat_ws("", *[_field_text(df, f) for f in fields]))


def trip_key(df: DataFrame, layout: TripLayout, name: str = "unique_row_id") -> DataFrame:
    """Add the trip key column ``name`` to a frame holding the layout's fields."""
    return df.withColumn(name, trip_key_column(df, layout.key_fields))
