"""Joins of trips to the zone lookup.

Spark broadcasts the zone table where its size is below the session's limit and
shuffles otherwise.  Ids are not assumed unique: a
trip matches every zone row with its id, and NULL or unknown ids drop out of
an inner join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_zone(trips: DataFrame, zones: DataFrame, id_column: str,
              zone_columns: tuple[str, ...] = ("Borough", "Zone", "service_zone"),
              how: str = "inner") -> DataFrame:
    """Attach zone columns to each trip through ``id_column`` = ``LocationID``."""
    lookup = zones.select(F.col("LocationID").cast("bigint").alias("__zone_id"), *zone_columns)
    joined = trips.join(lookup, F.col(id_column).cast("bigint") == F.col("__zone_id"), how)
    return joined.drop("__zone_id")


def join_pickup_zone(trips: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """Zone details through the pickup id."""
    return join_zone(trips, zones, "PULocationID", **kw)


def join_dropoff_zone(trips: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """Zone details through the drop-off id."""
    return join_zone(trips, zones, "DOLocationID", **kw)
