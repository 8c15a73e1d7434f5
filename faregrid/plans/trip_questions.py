"""Time- and zone-based questions about trips.

Each question is a function of DataFrames and parameters, plus an entry point
of ``(spark, folder)`` that reads the stored ``green_trips``, ``yellow_trips``
and ``zones`` tables from a folder.  Every question reads whole tables:
repeated trips count each time, zones match on equal ids (every zone row with
the id), and zone names group by their exact text.

Plan shape: filters reach the Parquet scan, the zone lookup is broadcast after
a size check, sums run as partial + final hash aggregates, and single-row
answers use a top-1 sort that each task pre-reduces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators.aggregates import count_rows, min_max, sum_by, table_profile
from faregrid.operators.filters import comparisons, in_month, on_day, time_range
from faregrid.operators.joins import join_dropoff_zone, join_pickup_zone
from faregrid.operators.ordering import top_k, top_per_group, with_position
from faregrid.sources.tables import read_table

GREEN_PICKUP = "lpep_pickup_datetime"
YELLOW_PICKUP = "tpep_pickup_datetime"


def _green(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "green_trips")


def _yellow(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "yellow_trips")


def _zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "zones")


# --- questions over DataFrames ------------------------------------------------

def short_trip_count(trips: DataFrame, start="2025-11-01", end="2025-12-01",
                     max_distance: float = 1.0, pickup: str = GREEN_PICKUP) -> DataFrame:
    """Trips picked up in [start, end) with distance at most ``max_distance``."""
    kept = trips.where(time_range(pickup, start, end) & (F.col("trip_distance") <= F.lit(max_distance)))
    return count_rows(kept, "count")


def daily_distance(trips: DataFrame, pickup: str = GREEN_PICKUP, limit: float | None = None,
                   date_alias: str = "date_trip", count_alias: str | None = None) -> DataFrame:
    """Summed distance per pickup date (NULL date is a group), optionally under a limit."""
    if limit is not None:
        trips = trips.where(F.col("trip_distance") < F.lit(limit))
    return sum_by(trips, [F.to_date(F.col(pickup)).alias(date_alias)], "trip_distance",
                  "total_trip_distance", count_alias)


def top_day_by_distance(trips: DataFrame, limit: float = 100.0, pickup: str = GREEN_PICKUP) -> DataFrame:
    """The pickup date with the largest summed distance among trips under ``limit``."""
    return top_k(daily_distance(trips, pickup, limit), "total_trip_distance", ["date_trip"], 1)


def top_days_by_distance(trips: DataFrame, k: int = 3, pickup: str = GREEN_PICKUP) -> DataFrame:
    """The ``k`` dates with the largest summed distance, ranked 1..k."""
    best = top_k(daily_distance(trips, pickup), "total_trip_distance", ["date_trip"], k)
    ranked = with_position(best, "total_trip_distance", ["date_trip"], "rank")
    return ranked.select("rank", "date_trip", "total_trip_distance")


def zone_sums(trips: DataFrame, zones: DataFrame, measure: str = "total_amount",
              alias: str = "zone_amount", role: str = "pickup") -> DataFrame:
    """Sum ``measure`` per exact zone name reached through the pickup or drop-off id."""
    joined = (join_pickup_zone if role == "pickup" else join_dropoff_zone)(
        trips.select("PULocationID", "DOLocationID", measure), zones, zone_columns=("Zone",))
    return sum_by(joined, ["Zone"], measure, alias)


def top_pickup_zone(trips: DataFrame, zones: DataFrame, day="2025-11-18",
                    pickup: str = GREEN_PICKUP) -> DataFrame:
    """Pickup zone with the largest summed total amount on one calendar day."""
    sums = zone_sums(trips.where(on_day(pickup, day)), zones, "total_amount", "zone_amount")
    return top_k(sums, "zone_amount", ["Zone"], 1)


def top_dropoff_zone(trips: DataFrame, zones: DataFrame, pickup_id: int = 74, month: int = 11,
                     pickup: str = GREEN_PICKUP) -> DataFrame:
    """Drop-off zone with the largest summed ``extra`` from one pickup id in a month of any year."""
    kept = trips.where((F.col("PULocationID") == F.lit(pickup_id)) & in_month(pickup, month))
    sums = zone_sums(kept, zones, "extra", "total_zone_tip", role="dropoff")
    return top_k(sums, "total_zone_tip", ["Zone"], 1)


def pickup_years(trips: DataFrame, pickup: str = GREEN_PICKUP) -> DataFrame:
    """Distinct pickup years, NULL included when a pickup is unknown."""
    return trips.select(F.year(F.col(pickup)).cast("int").alias("pickup_year")).distinct()


def pickup_time_bounds(trips: DataFrame, pickup: str = GREEN_PICKUP) -> DataFrame:
    """Earliest and latest pickup."""
    return min_max(trips, pickup, "min", "max")


def dropoff_zones_reached(trips: DataFrame, zones: DataFrame, pickup_id: int = 74,
                          start="2025-11-01", end="2025-12-01", pickup: str = GREEN_PICKUP) -> DataFrame:
    """Distinct drop-off zone names reached from one pickup id in [start, end)."""
    kept = trips.where((F.col("PULocationID") == F.lit(pickup_id)) & time_range(pickup, start, end))
    joined = join_dropoff_zone(kept.select("DOLocationID"), zones, zone_columns=("Zone",))
    return joined.select("Zone").distinct()


def zone_day_totals(trips: DataFrame, zones: DataFrame, pickup: str = YELLOW_PICKUP) -> DataFrame:
    """Trips and summed total amount per pickup date and pickup zone name."""
    joined = join_pickup_zone(trips.select(pickup, "PULocationID", "total_amount"), zones,
                              zone_columns=("Zone",))
    return (joined.groupBy(F.to_date(F.col(pickup)).alias("pickup_date"), "Zone")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("zone_amount")))


def zone_pair_extra_totals(trips: DataFrame, zones: DataFrame, month: int = 11,
                           pickup: str = YELLOW_PICKUP) -> DataFrame:
    """Trips and summed ``extra`` per pickup id and drop-off zone name in a month of any year."""
    kept = trips.where(in_month(pickup, month) & F.col("PULocationID").isNotNull())
    joined = join_dropoff_zone(kept.select("PULocationID", "DOLocationID", "extra"), zones,
                               zone_columns=("Zone",))
    return (joined.groupBy("PULocationID", "Zone")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("extra").alias("total_extra")))


def top_pickup_zone_per_day(trips: DataFrame, zones: DataFrame, pickup: str = GREEN_PICKUP) -> DataFrame:
    """For every pickup date, the pickup zone with the largest summed total amount."""
    joined = join_pickup_zone(trips.select(pickup, "PULocationID", "total_amount"), zones,
                              zone_columns=("Zone",))
    sums = sum_by(joined, [F.to_date(F.col(pickup)).alias("pickup_date"), "Zone"],
                  "total_amount", "zone_amount")
    return top_per_group(sums, "pickup_date", "zone_amount", ["Zone"]).select(
        "pickup_date", "Zone", "zone_amount")


def ranked_zone_sums(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """All pickup zone sums with their 1-based position, largest (NULL) first."""
    sums = zone_sums(trips, zones, "total_amount", "zone_amount")
    return with_position(sums, "zone_amount", ["Zone"]).select("position", "Zone", "zone_amount")


def keep_compared(trips: DataFrame, conditions=(("trip_distance", "<", 100.0),
                                                  ("PULocationID", "=", 74))) -> DataFrame:
    """Rows meeting every comparison."""
    return trips.where(comparisons(conditions))


def project_trip_fields(trips: DataFrame, pickup: str = GREEN_PICKUP) -> DataFrame:
    """File, position, pickup zone id, pickup date and total amount of each trip."""
    return trips.select("file_name", "line_no",
                        F.col("PULocationID").alias("pickup_zone_id"),
                        F.to_date(F.col(pickup)).alias("date_trip"),
                        "total_amount")


# --- entry points over a folder of stored tables -------------------------------

def count_short_green_trips(spark: SparkSession, folder: str, **given) -> DataFrame:
    return short_trip_count(_green(spark, folder), **given)


def green_top_day_by_distance(spark: SparkSession, folder: str, **given) -> DataFrame:
    return top_day_by_distance(_green(spark, folder), **given)


def green_top_pickup_zone(spark: SparkSession, folder: str, **given) -> DataFrame:
    return top_pickup_zone(_green(spark, folder), _zones(spark, folder), **given)


def green_top_dropoff_zone(spark: SparkSession, folder: str, **given) -> DataFrame:
    return top_dropoff_zone(_green(spark, folder), _zones(spark, folder), **given)


def green_pickup_years(spark: SparkSession, folder: str) -> DataFrame:
    return pickup_years(_green(spark, folder))


def green_pickup_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return pickup_time_bounds(_green(spark, folder))


def green_dropoff_zones_reached(spark: SparkSession, folder: str, **given) -> DataFrame:
    return dropoff_zones_reached(_green(spark, folder), _zones(spark, folder), **given)


def yellow_daily_distance_totals(spark: SparkSession, folder: str) -> DataFrame:
    return daily_distance(_yellow(spark, folder), YELLOW_PICKUP, 100.0, "pickup_date", "trips").select(
        "pickup_date", "trips", "total_trip_distance")


def yellow_zone_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    return zone_day_totals(_yellow(spark, folder), _zones(spark, folder))


def yellow_zone_pair_extra_totals(spark: SparkSession, folder: str) -> DataFrame:
    return zone_pair_extra_totals(_yellow(spark, folder), _zones(spark, folder))


def green_top_pickup_zone_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return top_pickup_zone_per_day(_green(spark, folder), _zones(spark, folder))


def green_top_days_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    return top_days_by_distance(_green(spark, folder), 3)


def green_distance_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return daily_distance(_green(spark, folder))


def green_amount_by_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    return zone_sums(_green(spark, folder), _zones(spark, folder))


def green_zone_amounts_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return ranked_zone_sums(_green(spark, folder), _zones(spark, folder))


def green_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    return count_rows(_green(spark, folder), "count")


def green_trips_in_range(spark: SparkSession, folder: str) -> DataFrame:
    return _green(spark, folder).where(time_range(GREEN_PICKUP, "2025-11-01", "2025-12-01"))


def green_trips_compared(spark: SparkSession, folder: str) -> DataFrame:
    return keep_compared(_green(spark, folder))


def green_trips_on_day(spark: SparkSession, folder: str) -> DataFrame:
    return _green(spark, folder).where(on_day(GREEN_PICKUP, dt.date(2025, 11, 18)))


def green_trips_in_month(spark: SparkSession, folder: str) -> DataFrame:
    return _green(spark, folder).where(in_month(GREEN_PICKUP, 11))


def green_pickup_zone_details(spark: SparkSession, folder: str) -> DataFrame:
    trips = _green(spark, folder).select("file_name", "line_no", "PULocationID")
    return join_pickup_zone(trips, _zones(spark, folder))


def green_dropoff_zone_details(spark: SparkSession, folder: str) -> DataFrame:
    trips = _green(spark, folder).select("file_name", "line_no", "DOLocationID")
    return join_dropoff_zone(trips, _zones(spark, folder))


def green_projected_fields(spark: SparkSession, folder: str) -> DataFrame:
    return project_trip_fields(_green(spark, folder))


def green_pickup_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _green(spark, folder).select("file_name", "line_no",
                                        F.to_date(GREEN_PICKUP).alias("pickup_date"))


def green_pickup_year_month(spark: SparkSession, folder: str) -> DataFrame:
    p = F.col(GREEN_PICKUP)
    return _green(spark, folder).select("file_name", "line_no",
                                        F.year(p).cast("int").alias("pickup_year"),
                                        F.month(p).cast("int").alias("pickup_month"))


def yellow_fare_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return min_max(_yellow(spark, folder), "fare_amount")


def yellow_dropoff_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _yellow(spark, folder).select("DOLocationID").distinct()


def yellow_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and each column's type of the stored yellow table."""
    return table_profile(_yellow(spark, folder))


# --- expected-result SQL (DuckDB, over tables registered under their names) -------

SHORT_TRIP_COUNT_SQL = """
SELECT count(*) AS count FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND lpep_pickup_datetime < TIMESTAMP '2025-12-01'
  AND trip_distance <= 1
"""

TOP_DAY_BY_DISTANCE_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS date_trip, sum(trip_distance) AS total_trip_distance
FROM green_trips WHERE trip_distance < 100 GROUP BY 1
ORDER BY total_trip_distance DESC NULLS FIRST, date_trip ASC NULLS FIRST LIMIT 1
"""

TOP_PICKUP_ZONE_SQL = """
SELECT z."Zone" AS "Zone", sum(t.total_amount) AS zone_amount
FROM green_trips t JOIN zones z ON t."PULocationID" = z."LocationID"
WHERE CAST(t.lpep_pickup_datetime AS DATE) = DATE '2025-11-18'
GROUP BY z."Zone" ORDER BY zone_amount DESC NULLS FIRST, "Zone" ASC NULLS FIRST LIMIT 1
"""

TOP_DROPOFF_ZONE_SQL = """
SELECT z."Zone" AS "Zone", sum(t.extra) AS total_zone_tip
FROM green_trips t JOIN zones z ON t."DOLocationID" = z."LocationID"
WHERE t."PULocationID" = 74 AND month(t.lpep_pickup_datetime) = 11
GROUP BY z."Zone" ORDER BY total_zone_tip DESC NULLS FIRST, "Zone" ASC NULLS FIRST LIMIT 1
"""

PICKUP_YEARS_SQL = """
SELECT DISTINCT CAST(year(lpep_pickup_datetime) AS INTEGER) AS pickup_year FROM green_trips
"""

PICKUP_TIME_BOUNDS_SQL = """
SELECT min(lpep_pickup_datetime) AS "min", max(lpep_pickup_datetime) AS "max" FROM green_trips
"""

DROPOFF_ZONES_REACHED_SQL = """
SELECT DISTINCT z."Zone" AS "Zone"
FROM green_trips t JOIN zones z ON t."DOLocationID" = z."LocationID"
WHERE t."PULocationID" = 74
  AND t.lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND t.lpep_pickup_datetime < TIMESTAMP '2025-12-01'
"""

DAILY_DISTANCE_TOTALS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(trip_distance) AS total_trip_distance
FROM yellow_trips WHERE trip_distance < 100 GROUP BY 1
"""

ZONE_DAY_TOTALS_SQL = """
SELECT CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date, z."Zone" AS "Zone", count(*) AS trips,
       sum(t.total_amount) AS zone_amount
FROM yellow_trips t JOIN zones z ON t."PULocationID" = z."LocationID" GROUP BY 1, 2
"""

ZONE_PAIR_EXTRA_TOTALS_SQL = """
SELECT t."PULocationID" AS "PULocationID", z."Zone" AS "Zone", count(*) AS trips, sum(t.extra) AS total_extra
FROM yellow_trips t JOIN zones z ON t."DOLocationID" = z."LocationID"
WHERE month(t.tpep_pickup_datetime) = 11 AND t."PULocationID" IS NOT NULL GROUP BY 1, 2
"""

TOP_PICKUP_ZONE_PER_DAY_SQL = """
WITH sums AS (
  SELECT CAST(t.lpep_pickup_datetime AS DATE) AS pickup_date, z."Zone" AS "Zone",
         sum(t.total_amount) AS zone_amount
  FROM green_trips t JOIN zones z ON t."PULocationID" = z."LocationID" GROUP BY 1, 2)
SELECT pickup_date, "Zone", zone_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_date
                               ORDER BY zone_amount DESC NULLS FIRST, "Zone" ASC NULLS FIRST) AS rn
  FROM sums) WHERE rn = 1
"""

ZONE_AMOUNTS_RANKED_SQL = """
WITH sums AS (
  SELECT z."Zone" AS "Zone", sum(t.total_amount) AS zone_amount
  FROM green_trips t JOIN zones z ON t."PULocationID" = z."LocationID" GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY zone_amount DESC NULLS FIRST, "Zone" ASC NULLS FIRST) AS INTEGER)
       AS position, "Zone", zone_amount FROM sums
"""

TOP_DAYS_BY_DISTANCE_SQL = """
WITH sums AS (
  SELECT CAST(lpep_pickup_datetime AS DATE) AS date_trip, sum(trip_distance) AS total_trip_distance
  FROM green_trips GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_trip_distance DESC NULLS FIRST, date_trip ASC NULLS FIRST)
              AS INTEGER) AS rank, date_trip, total_trip_distance FROM sums) WHERE rank <= 3
"""

DISTANCE_BY_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS date_trip, sum(trip_distance) AS total_trip_distance
FROM green_trips GROUP BY 1
"""

AMOUNT_BY_PICKUP_ZONE_SQL = """
SELECT z."Zone" AS "Zone", sum(t.total_amount) AS zone_amount
FROM green_trips t JOIN zones z ON t."PULocationID" = z."LocationID" GROUP BY 1
"""

COUNT_ROWS_SQL = "SELECT count(*) AS count FROM green_trips"

TRIPS_IN_RANGE_SQL = """
SELECT * FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND lpep_pickup_datetime < TIMESTAMP '2025-12-01'
"""

TRIPS_COMPARED_SQL = """SELECT * FROM green_trips WHERE trip_distance < 100 AND "PULocationID" = 74"""

TRIPS_ON_DAY_SQL = """SELECT * FROM green_trips WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2025-11-18'"""

TRIPS_IN_MONTH_SQL = """SELECT * FROM green_trips WHERE month(lpep_pickup_datetime) = 11"""

PICKUP_ZONE_DETAILS_SQL = """
SELECT t.file_name, t.line_no, t."PULocationID", z."Borough", z."Zone", z.service_zone
FROM green_trips t JOIN zones z ON t."PULocationID" = z."LocationID"
"""

DROPOFF_ZONE_DETAILS_SQL = """
SELECT t.file_name, t.line_no, t."DOLocationID", z."Borough", z."Zone", z.service_zone
FROM green_trips t JOIN zones z ON t."DOLocationID" = z."LocationID"
"""

PROJECTED_FIELDS_SQL = """
SELECT file_name, line_no, "PULocationID" AS pickup_zone_id,
       CAST(lpep_pickup_datetime AS DATE) AS date_trip, total_amount FROM green_trips
"""

PICKUP_DATES_SQL = """
SELECT file_name, line_no, CAST(lpep_pickup_datetime AS DATE) AS pickup_date FROM green_trips
"""

PICKUP_YEAR_MONTH_SQL = """
SELECT file_name, line_no, CAST(year(lpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(lpep_pickup_datetime) AS INTEGER) AS pickup_month FROM green_trips
"""

FARE_BOUNDS_SQL = "SELECT min(fare_amount) AS min_value, max(fare_amount) AS max_value FROM yellow_trips"

DROPOFF_IDS_SQL = 'SELECT DISTINCT "DOLocationID" FROM yellow_trips'


# --- monitoring questions -----------------------------------------------------------

def file_period_quality(trips: DataFrame, pickup: str = YELLOW_PICKUP, dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """Per monthly file: records, pickups outside the file's month, odd durations and refunds.

    ``late_pickups`` fall before the file's month, ``future_pickups`` after
    it, ``far_pickups`` more than a year away from it; ``negative_durations``
    end before they start; ``refunds`` have a negative total.  One hash
    aggregate with a map-side partial step; the file's month comes from its
    name.
    """
    period = F.to_timestamp_ntz(F.concat(F.regexp_extract("file_name", r"(\d{4}-\d{2})", 1), F.lit("-01 00:00:00")))
    start, end = period, F.timestamp_add("MONTH", F.lit(1), period)
    p, d = F.col(pickup), F.col(dropoff)

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return trips.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        flag(p.isNull()).alias("missing_pickups"),
        flag(p < start).alias("late_pickups"),
        flag(p >= end).alias("future_pickups"),
        flag((p < F.timestamp_add("YEAR", F.lit(-1), start)) | (p >= F.timestamp_add("YEAR", F.lit(1), end)))
        .alias("far_pickups"),
        flag(d < p).alias("negative_durations"),
        flag(F.col("total_amount") < 0).alias("refunds"),
    )


def zone_hour_demand(trips: DataFrame, zones: DataFrame, pickup: str = YELLOW_PICKUP) -> DataFrame:
    """Trips and summed total amount per pickup zone name and hour of day (0-23)."""
    joined = join_pickup_zone(trips.select(pickup, "PULocationID", "total_amount"), zones, zone_columns=("Zone",))
    return (joined.groupBy("Zone", F.hour(F.col(pickup)).cast("int").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("zone_amount")))


def yellow_file_period_quality(spark: SparkSession, folder: str) -> DataFrame:
    return file_period_quality(_yellow(spark, folder))


def yellow_zone_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    return zone_hour_demand(_yellow(spark, folder), _zones(spark, folder))


FILE_PERIOD_QUALITY_SQL = """
WITH t AS (SELECT *, CAST(substr(file_name, 17, 7) || '-01' AS TIMESTAMP) AS s FROM yellow_trips)
SELECT file_name, count(*) AS records,
  CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS BIGINT) AS missing_pickups,
  CAST(count(*) FILTER (WHERE tpep_pickup_datetime < s) AS BIGINT) AS late_pickups,
  CAST(count(*) FILTER (WHERE tpep_pickup_datetime >= s + INTERVAL 1 MONTH) AS BIGINT) AS future_pickups,
  CAST(count(*) FILTER (WHERE tpep_pickup_datetime < s - INTERVAL 1 YEAR
                           OR tpep_pickup_datetime >= s + INTERVAL 1 MONTH + INTERVAL 1 YEAR) AS BIGINT) AS far_pickups,
  CAST(count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS BIGINT) AS negative_durations,
  CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS refunds
FROM t GROUP BY file_name
"""

ZONE_HOUR_DEMAND_SQL = """
SELECT z."Zone" AS "Zone", CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       sum(t.total_amount) AS zone_amount
FROM yellow_trips t JOIN zones z ON t."PULocationID" = z."LocationID" GROUP BY 1, 2
"""
