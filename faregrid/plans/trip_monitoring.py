"""What changes as monthly files arrive: restated revenue, drifting columns, and cabs on the road."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregrid.plans.trip_reports import both_colors
from faregrid.schemas import LAYOUTS
from faregrid.sources.tables import read_table


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Per colour, pickup month and file: what the file added to the month, and what was then known of it in all.

    A file counts from its first arrival; files without one are left out.  Files
    that arrive together follow each other by name.  Trips are summed per month
    and file before anything is put in order.
    """
    arrived = read_table(spark, folder, "file_arrivals").groupBy("color", "file_name").agg(F.min("landed_at").alias("known_at"))
    added = both_colors(spark, folder).where("pickup_datetime IS NOT NULL").groupBy(
        "color", F.trunc("pickup_datetime", "month").alias("pickup_month"), "file_name").agg(
            F.count(F.lit(1)).alias("new_trips"), F.sum("total_amount").alias("new_revenue"))
    so_far = Window.partitionBy("color", "pickup_month").orderBy("known_at", "file_name").rowsBetween(Window.unboundedPreceding, 0)
    return added.join(arrived, ["color", "file_name"]).select(
        "color", "pickup_month", F.col("file_name").alias("filename"), "known_at", "new_trips", "new_revenue",
        F.sum("new_trips").over(so_far).alias("trips"), F.sum("new_revenue").over(so_far).alias("revenue"))


# Trips whose starts and ends one task counts.
TRIPS_A_TASK = 250_000


def trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Per colour and day, the most trips under way at one moment and the first such moment.

    A trip is under way from its pickup until just before its drop-off, on every
    day that it touches.  Starts and ends are netted per moment, and each day
    opens with the trips that run over its midnight, so days are counted apart
    from each other.  Moments are dealt out before they are counted, to as many
    tasks as the number of trips asks for, so a task's memory does not grow with
    the tables.
    """
    lasted = both_colors(spark, folder).where("dropoff_datetime > pickup_datetime")
    change = F.explode(F.array(F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("n")),
                               F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("n"))))
    changes = lasted.select("color", change.alias("c")).select("color", "c.at", "c.n")
    tasks = 1 + lasted.count() // TRIPS_A_TASK
    by_day = Window.partitionBy("color").orderBy("day")
    days = (changes.groupBy("color", F.to_date("at").alias("day")).agg(F.sum("n").alias("n"))
            .select("color", "day", F.sum("n").over(by_day).alias("after"), F.lead("day").over(by_day).alias("next")))
    # Every day after one that ends with trips under way opens with those, up to the next day with a change.
    opened = (days.where("after > 0").select("color", F.explode(F.sequence(F.date_add("day", 1), F.col("next"))).alias("day"), "after")
              .select("color", F.col("day").cast("timestamp_ntz").alias("at"), F.col("after").alias("n")))
    moments = (changes.unionByName(opened).repartition(tasks, "color", "at").groupBy("color", "at").agg(F.sum("n").alias("n"))
               .withColumn("day", F.to_date("at")).repartition(tasks, "color", "day"))
    so_far = Window.partitionBy("color", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    busiest = moments.withColumn("running", F.sum("n").over(so_far)).groupBy("color", "day").agg(
        F.max(F.col("running")).alias("peak"), F.min(F.struct((-F.col("running")).alias("less"), "at")).alias("first"))
    return busiest.where("peak > 0").select("color", "day", "peak", F.col("first.at").alias("peak_at"))


def column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each numeric column of a monthly file departs from the colour's file before it, by name.

    ``distance`` is the largest difference between the two files' shares of
    values up to any number (Kolmogorov-Smirnov), NULL if a file has no value
    in the column; the shares of NULLs stand beside it.  Values are counted
    before they are compared, so a task orders one column's distinct values.
    """
    counted = []
    for color, layout in LAYOUTS.items():
        numeric = [n for n, _, kind in layout.columns if kind in ("bigint", "double")]
        cells = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("double").alias("value")) for n in numeric]))
        counted.append(read_table(spark, folder, f"{color}_trips").select(F.lit(color).alias("color"), "file_name", cells.alias("c"))
                       .groupBy("color", "file_name", "c.column_name", "c.value").agg(F.count(F.lit(1)).alias("n")))
    counts = reduce(DataFrame.unionByName, counted)
    files = (counts.groupBy("color", "file_name").agg(F.lit(1).alias("one"))
             .withColumn("next_file", F.lead("file_name").over(Window.partitionBy("color").orderBy("file_name"))))
    # Each file's values stand on one side of the comparison with its own predecessor and on the other of its successor's.
    sides = counts.join(files, ["color", "file_name"]).select("color", "column_name", "value", F.explode(F.array(
        F.struct(F.col("file_name").alias("filename"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before"), F.lit(None).cast("string").alias("previous_file")),
        F.struct(F.col("next_file").alias("filename"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before"), F.col("file_name").alias("previous_file")))).alias("s"))
    pairs = sides.where("s.filename IS NOT NULL").groupBy("color", "s.filename", "column_name", "value").agg(
        F.sum("s.now").alias("now"), F.sum("s.before").alias("before"), F.max("s.previous_file").alias("previous_file"))
    group = Window.partitionBy("color", "filename", "column_name")
    up_to = group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    held = {c: F.when(F.col("value").isNotNull(), F.col(c)).otherwise(0) for c in ("now", "before")}

    def share(c: str):
        return F.try_divide(F.sum(held[c]).over(up_to), F.sum(held[c]).over(group))

    def null_share(c: str):
        return F.sum(F.when(F.col("value").isNull(), F.col(c)).otherwise(0)) / F.sum(c)

    gaps = pairs.withColumn("gap", F.abs(share("now") - share("before")))
    return gaps.groupBy("color", "filename", "column_name").agg(
        F.max("previous_file").alias("previous_file"), null_share("now").alias("null_share"),
        F.try_divide(F.sum(F.when(F.col("value").isNull(), F.col("before")).otherwise(0)), F.sum("before")).alias("previous_null_share"),
        F.max("gap").alias("distance")).where("previous_file IS NOT NULL")


# --- expected-result SQL (DuckDB) -------------------------------------------------

_TIMES_SQL = " UNION ALL ".join(f"""
SELECT '{color}' AS color, file_name, {layout.pickup} AS pickup, {layout.dropoff} AS dropoff, total_amount FROM {color}_trips"""
                                for color, layout in LAYOUTS.items())

REVENUE_RESTATEMENTS_SQL = f"""
WITH a AS (SELECT color, file_name, min(landed_at) AS known_at FROM file_arrivals GROUP BY ALL),
m AS (SELECT color, CAST(date_trunc('month', pickup) AS DATE) AS pickup_month, file_name, count(*) AS new_trips, sum(total_amount) AS new_revenue
      FROM ({_TIMES_SQL}) WHERE pickup IS NOT NULL GROUP BY ALL)
SELECT color, pickup_month, file_name AS filename, known_at, new_trips, new_revenue,
       CAST(sum(new_trips) OVER w AS BIGINT) AS trips, sum(new_revenue) OVER w AS revenue
FROM m JOIN a USING (color, file_name)
WINDOW w AS (PARTITION BY color, pickup_month ORDER BY known_at, file_name ROWS UNBOUNDED PRECEDING)
"""

TRIPS_UNDER_WAY_SQL = f"""
WITH t AS (SELECT * FROM ({_TIMES_SQL}) WHERE dropoff > pickup),
m AS (SELECT color, pickup AS moment FROM t UNION
      SELECT color, unnest(generate_series(date_trunc('day', pickup) + INTERVAL 1 DAY, dropoff, INTERVAL 1 DAY)) FROM t),
n AS (SELECT color, moment, count(*) AS n FROM m JOIN t USING (color) WHERE pickup <= moment AND moment < dropoff GROUP BY ALL)
SELECT color, CAST(moment AS DATE) AS day, max(n) AS peak, arg_min(moment, (-n, moment)) AS peak_at FROM n GROUP BY ALL
"""

_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{color}' AS color, file_name, '{n}' AS column_name, CAST(\"{n}\" AS DOUBLE) AS v FROM {color}_trips"
    for color, layout in LAYOUTS.items() for n, _, kind in layout.columns if kind in ("bigint", "double"))

COLUMN_DRIFT_SQL = f"""
WITH c AS ({_CELLS_SQL}),
f AS (SELECT color, file_name, lag(file_name) OVER (PARTITION BY color ORDER BY file_name) AS previous_file
      FROM (SELECT DISTINCT color, file_name FROM c)),
s AS (SELECT color, f.file_name AS filename, column_name, previous_file, v, c.file_name = f.file_name AS now
      FROM f JOIN c USING (color) WHERE previous_file IS NOT NULL AND c.file_name IN (f.file_name, previous_file)),
x AS (SELECT *, count(v) FILTER (now) OVER (w ORDER BY v NULLS FIRST RANGE UNBOUNDED PRECEDING) / nullif(count(v) FILTER (now) OVER w, 0)
              - count(v) FILTER (NOT now) OVER (w ORDER BY v NULLS FIRST RANGE UNBOUNDED PRECEDING) / nullif(count(v) FILTER (NOT now) OVER w, 0) AS gap
      FROM s WINDOW w AS (PARTITION BY color, filename, column_name))
SELECT color, filename, column_name, previous_file, count(*) FILTER (now AND v IS NULL) / count(*) FILTER (now) AS null_share,
       count(*) FILTER (NOT now AND v IS NULL) / count(*) FILTER (NOT now) AS previous_null_share, max(abs(gap)) AS distance
FROM x GROUP BY ALL
"""
