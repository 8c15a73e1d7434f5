"""Reports over the trips of both colours: travel times, monthly answers and the published trip table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.keys import trip_key
from faregrid.operators.merge import first_per_key
from faregrid.plans.trip_keys import key_sql
from faregrid.schemas import LAYOUTS, YELLOW, TripLayout
from faregrid.sinks import tables
from faregrid.sinks.storage import run_storage
from faregrid.sources.tables import read_table


def both_colors(spark: SparkSession, folder: str) -> DataFrame:
    """All yellow and green trips with ``color`` first and times named ``pickup_datetime`` and ``dropoff_datetime``.

    Columns that only green files have are NULL for yellow trips.
    """
    def one(color: str, layout: TripLayout) -> DataFrame:
        trips = read_table(spark, folder, f"{color}_trips").withColumnsRenamed(
            {layout.pickup: "pickup_datetime", layout.dropoff: "dropoff_datetime"})
        return trips.select(F.lit(color).alias("color"), "*")

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (one(*item) for item in LAYOUTS.items()))


# --- travel times -----------------------------------------------------------------

def wall_micros(time: Column) -> Column:
    """Microseconds of a wall-clock time since 1970, whatever the session's zone."""
    of_day = (F.hour(time) * 60 + F.minute(time)) * 60 + F.date_part(F.lit("SECOND"), time)
    return F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long") * 86_400_000_000 + (of_day * 1_000_000).cast("long")


def _at_places(counted: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group and wanted ``place``, the value that stands there in ascending order and the place within its equals.

    ``counted`` holds distinct values with their number ``n`` and the group's ``places``.
    """
    before = F.coalesce(F.expr(f"sum(n) OVER (PARTITION BY {', '.join(group)} ORDER BY {value} "
                               "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"), F.lit(0))
    placed = counted.withColumn("before", before).select("*", F.explode("places").alias("wanted"))
    return (placed.where("wanted.place > before and wanted.place <= before + n")
            .select(*group, value, "wanted.name", (F.col("wanted.place") - F.col("before")).alias("place")))


def route_travel_times(trips: DataFrame, layout: TripLayout = YELLOW) -> DataFrame:
    """Trips, median and 90th-percentile travel time of every route, as durations of actual trips.

    A route is a pair of pickup and drop-off ids; trips that lack an id or a
    time, or don't end after they start, are left out.  With ``n`` trips the
    two durations stand at places ``n/2`` and ``9n/10`` in ascending order, each
    rounded up.  Trips are first counted per whole second and then, only within
    the seconds that hold a wanted place, per microsecond.  So what a task sorts
    for one route grows with the span of its durations, not with its trips.
    """
    route = ["PULocationID", "DOLocationID"]
    lasted = trips.where(F.col(layout.dropoff) > F.col(layout.pickup)).dropna(subset=route).select(
        *route, (wall_micros(F.col(layout.dropoff)) - wall_micros(F.col(layout.pickup))).alias("micros"))
    seconds = F.floor(F.col("micros") / 1_000_000).alias("second")
    per_second = lasted.groupBy(*route, seconds).agg(F.count(F.lit(1)).alias("n"))
    totals = per_second.groupBy(*route).agg(F.sum("n").alias("trips"))
    places = F.array(F.struct(F.lit("median").alias("name"), F.expr("(trips + 1) div 2").alias("place")),
                     F.struct(F.lit("p90").alias("name"), F.expr("(9 * trips + 9) div 10").alias("place")))
    in_second = _at_places(per_second.join(totals.withColumn("places", places), route), route, "second")
    wanted = in_second.groupBy(*route, "second").agg(F.collect_list(F.struct("name", "place")).alias("places"))
    per_micro = (lasted.withColumn("second", seconds).groupBy(*route, "second", "micros").agg(F.count(F.lit(1)).alias("n"))
                 .join(wanted, [*route, "second"]))
    exact = _at_places(per_micro, [*route, "second"], "micros")

    def named(name: str) -> Column:
        return F.max(F.when(F.col("name") == name, F.col("micros") / 1_000_000)).alias(f"{name}_seconds")

    return exact.groupBy(*route).agg(named("median"), named("p90")).join(totals, route).select(*route, "trips", "median_seconds", "p90_seconds")


def yellow_route_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and slow travel time of every route of the stored yellow trips."""
    return route_travel_times(read_table(spark, folder, "yellow_trips"))


# --- the four trip questions for every month ---------------------------------------

def monthly_trip_report(spark: SparkSession, folder: str, short_distance: float = 1.0, limit: float = 100.0, pickup_id: int = 74) -> DataFrame:
    """Per colour and pickup month: short trips, the day with most distance and the two leading zones.

    * ``short_trips``: trips of at most ``short_distance`` miles;
    * ``top_day``: largest summed distance among trips under ``limit`` miles;
    * ``top_pickup_zone``: largest summed total amount;
    * ``top_dropoff_zone``: largest summed extra charge among trips from ``pickup_id``.

    Sums are compared to the cent and a NULL sum ranks first; ties go to the
    earliest day or the first zone name, NULL before others.  Trips without a
    pickup time are left out.  One scan reduces the trips to sums per day and
    pair of zones, which then compete for all three titles together.
    """
    distance, day = F.col("trip_distance"), F.to_date("pickup_datetime")
    from_zone = F.coalesce(F.col("PULocationID") == pickup_id, F.lit(False))
    sums = both_colors(spark, folder).where("pickup_datetime IS NOT NULL").groupBy(
        "color", day.alias("day"), "PULocationID", from_zone.alias("from_zone"), F.when(from_zone, F.col("DOLocationID")).alias("DOLocationID")).agg(
            F.count_if(distance <= short_distance).alias("short"), F.sum(F.when(distance < limit, distance)).alias("distance"),
            F.sum("total_amount").alias("amount"), F.sum("extra").alias("extra"))
    names = read_table(spark, folder, "zones").groupBy("LocationID").agg(F.collect_list(F.struct("Zone")).alias("zones"))
    sums = (sums.join(names.withColumnsRenamed({"LocationID": "PULocationID", "zones": "pickup_zones"}), "PULocationID", "left")
            .join(names.withColumnsRenamed({"LocationID": "DOLocationID", "zones": "dropoff_zones"}), "DOLocationID", "left"))

    def entry(title: str, value: Column, zone: Column | None = None, count: Column | None = None) -> Column:
        return F.struct(F.lit(title).alias("title"), (F.col("day") if zone is None else F.lit(None).cast("date")).alias("day"),
                        (F.lit(None).cast("string") if zone is None else zone).alias("zone"), value.alias("value"),
                        (F.lit(0).cast("long") if count is None else count).alias("short"))

    def zones(title: str, held: str, value: str) -> Column:
        return F.transform(F.coalesce(F.col(held), F.array()), lambda z: entry(title, F.col(value), z["Zone"]))

    entries = F.concat(F.array(entry("day", F.col("distance"), count=F.col("short"))), zones("pickup", "pickup_zones", "amount"),
                       F.when(F.col("from_zone"), zones("dropoff", "dropoff_zones", "extra")).otherwise(F.array()))
    totals = (sums.select("color", F.trunc("day", "month").alias("pickup_month"), F.explode(entries).alias("e")).select("color", "pickup_month", "e.*")
              .groupBy("color", "pickup_month", "title", "day", "zone").agg(F.sum("value").alias("value"), F.sum("short").alias("short")))
    rank = F.struct(F.col("value").isNotNull(), -F.round("value", 2), "day", "zone")

    def winner(title: str, column: str, also: Column | None = None) -> Column:
        held = F.col("title") == title
        return F.min_by(column, F.when(held if also is None else held & also, rank))

    return totals.groupBy("color", "pickup_month").agg(
        F.sum("short").alias("short_trips"), winner("day", "day", F.col("value").isNotNull()).alias("top_day"),
        winner("pickup", "zone").alias("top_pickup_zone"), winner("dropoff", "zone").alias("top_dropoff_zone"))


# --- the published trip table ---------------------------------------------------------

FACT_COLUMNS = ["color", "unique_row_id", "filename", "VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "pickup_borough",
                "pickup_zone", "DOLocationID", "dropoff_borough", "dropoff_zone", "passenger_count", "trip_distance", "RatecodeID",
                "store_and_fwd_flag", "payment_type", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                "ehail_fee", "improvement_surcharge", "total_amount", "congestion_surcharge"]


def one_zone_per_id(zones: DataFrame) -> DataFrame:
    """One row per zone id: of several, the one with the smallest borough, then zone name, NULL last."""
    first = F.min(F.struct(F.col("Borough").isNull(), "Borough", F.col("Zone").isNull(), "Zone")).alias("z")
    return zones.groupBy("LocationID").agg(first).select("LocationID", "z.Borough", "z.Zone")


def trip_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip of both colours once, with borough and zone of both ends.

    Rows of one colour with the same key are one trip; the row of the earliest
    file and line stands for it.  A trip whose zone id is unknown stays, with
    NULL names.
    """
    firsts = []
    for color, layout in LAYOUTS.items():
        keyed = trip_key(read_table(spark, folder, f"{color}_trips"), layout)
        firsts.append(first_per_key(keyed, "unique_row_id", ["file_name", "line_no"]).withColumnsRenamed(
            {layout.pickup: "pickup_datetime", layout.dropoff: "dropoff_datetime", "file_name": "filename"}).withColumn("color", F.lit(color)))
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), firsts)
    for end, key in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        names = one_zone_per_id(read_table(spark, folder, "zones")).toDF(key, f"{end}_borough", f"{end}_zone")
        facts = facts.join(names, key, "left")
    return facts.select(*FACT_COLUMNS)


def publish_trip_facts(spark: SparkSession, folder: str, table: str = "trip_facts", location: str | None = None) -> DataFrame:
    """Write the trip facts as ``table``, replacing what it held, and return it."""
    tables.replace_table(trip_facts(spark, folder), table, location or run_storage(spark, table))
    return spark.table(table)


# --- expected-result SQL (DuckDB) -------------------------------------------------

ROUTE_TRAVEL_TIMES_SQL = """
WITH t AS (SELECT "PULocationID", "DOLocationID", epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS us
           FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND "PULocationID" IS NOT NULL AND "DOLocationID" IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY "PULocationID", "DOLocationID" ORDER BY us) AS place,
                  count(*) OVER (PARTITION BY "PULocationID", "DOLocationID") AS n FROM t)
SELECT "PULocationID", "DOLocationID", count(*) AS trips, max(us) FILTER (place = (n + 1) // 2) / 1e6 AS median_seconds,
       max(us) FILTER (place = (9 * n + 9) // 10) / 1e6 AS p90_seconds
FROM r GROUP BY ALL
"""

_TRIPS_SQL = " UNION ALL ".join(f"""
SELECT '{color}' AS color, file_name, {layout.pickup} AS pickup, {layout.dropoff} AS dropoff, trip_distance, total_amount, extra,
       "PULocationID", "DOLocationID" FROM {color}_trips""" for color, layout in LAYOUTS.items())

MONTHLY_TRIP_REPORT_SQL = f"""
WITH t AS (SELECT *, CAST(date_trunc('month', pickup) AS DATE) AS pickup_month, CAST(pickup AS DATE) AS day FROM ({_TRIPS_SQL}) WHERE pickup IS NOT NULL),
d AS (SELECT color, pickup_month, day, round(sum(trip_distance), 2) AS s FROM t WHERE trip_distance < 100 GROUP BY ALL),
p AS (SELECT color, pickup_month, "Zone" AS zone, round(sum(total_amount), 2) AS s FROM t JOIN zones ON "PULocationID" = "LocationID" GROUP BY ALL),
o AS (SELECT color, pickup_month, "Zone" AS zone, round(sum(extra), 2) AS s FROM t JOIN zones ON "DOLocationID" = "LocationID"
      WHERE "PULocationID" = 74 GROUP BY ALL),
d1 AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY color, pickup_month ORDER BY s DESC NULLS FIRST, day) = 1),
p1 AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY color, pickup_month ORDER BY s DESC NULLS FIRST, zone NULLS FIRST) = 1),
o1 AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY color, pickup_month ORDER BY s DESC NULLS FIRST, zone NULLS FIRST) = 1),
m AS (SELECT color, pickup_month, count(*) FILTER (trip_distance <= 1) AS short_trips FROM t GROUP BY ALL)
SELECT color, pickup_month, short_trips, d1.day AS top_day, p1.zone AS top_pickup_zone, o1.zone AS top_dropoff_zone
FROM m LEFT JOIN d1 USING (color, pickup_month) LEFT JOIN p1 USING (color, pickup_month) LEFT JOIN o1 USING (color, pickup_month)
"""

_FACT_FIELDS = {"color": "t.color", "unique_row_id": "unique_row_id", "filename": "file_name", "pickup_borough": "p.\"Borough\"",
                "pickup_zone": "p.\"Zone\"", "dropoff_borough": "d.\"Borough\"", "dropoff_zone": "d.\"Zone\""}
_FIRST_TRIPS_SQL = " UNION ALL BY NAME ".join(f"""
SELECT '{color}' AS color, * RENAME ({layout.pickup} AS pickup_datetime, {layout.dropoff} AS dropoff_datetime),
       {key_sql(layout.pickup, layout.dropoff)} AS unique_row_id
FROM {color}_trips QUALIFY row_number() OVER (PARTITION BY {key_sql(layout.pickup, layout.dropoff)} ORDER BY file_name, line_no) = 1"""
                                              for color, layout in LAYOUTS.items())

TRIP_FACTS_SQL = f"""
WITH t AS ({_FIRST_TRIPS_SQL}),
z AS (SELECT * FROM zones QUALIFY row_number() OVER (PARTITION BY "LocationID" ORDER BY "Borough" NULLS LAST, "Zone" NULLS LAST) = 1)
SELECT {", ".join(f'{_FACT_FIELDS.get(c, f't."{c}"')} AS "{c}"' for c in FACT_COLUMNS)}
FROM t LEFT JOIN z p ON t."PULocationID" = p."LocationID" LEFT JOIN z d ON t."DOLocationID" = d."LocationID"
"""
