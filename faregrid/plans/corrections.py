"""Questions over both colours' trips that set apart money given back or raised later."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.keys import trip_key
from faregrid.operators.joins import join_pickup_zone
from faregrid.plans.trip_keys import key_sql
from faregrid.schemas import LAYOUTS
from faregrid.sources.tables import read_table


def borough_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and trips per colour, pickup borough and pickup month, with refunds (negative totals) apart.

    Trips are summed per zone id and month before they meet the zones, so the
    join moves few rows however many trips there are.
    """
    refund, amount = F.coalesce(F.col("total_amount") < 0, F.lit(False)), F.col("total_amount")
    sums = [read_table(spark, folder, f"{color}_trips")
            .groupBy(F.lit(color).alias("color"), "PULocationID", F.trunc(layout.key_fields[1], "month").alias("pickup_month"))
            .agg(F.count_if(~refund).alias("trips"), F.sum(F.when(~refund, amount)).alias("revenue"),
                 F.count_if(refund).alias("refunds"), F.sum(F.when(refund, amount)).alias("refunded"))
            for color, layout in LAYOUTS.items()]
    joined = join_pickup_zone(reduce(DataFrame.unionByName, sums), read_table(spark, folder, "zones"), zone_columns=("Borough",))
    return joined.groupBy("color", "Borough", "pickup_month").agg(
        *[F.sum(c).alias(c) for c in ("trips", "revenue", "refunds", "refunded")])


def repeat_trip_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose later rows raise both tip and total over the first row, which is the one that a keyed load keeps.

    Only keys on more than one row meet their first row again.
    """
    found = []
    for color, layout in LAYOUTS.items():
        trips = read_table(spark, folder, f"{color}_trips").select("file_name", "line_no", "tip_amount", "total_amount", *[
            c for c in layout.key_fields if c not in ("tip_amount", "total_amount")])
        row = F.struct("file_name", "line_no", "tip_amount", "total_amount")
        keyed = trip_key(trips, layout).select("unique_row_id", row.alias("row"))
        firsts = keyed.groupBy("unique_row_id").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        raised = keyed.join(firsts, "unique_row_id").where(
            "row.tip_amount > first.tip_amount and row.total_amount > first.total_amount")
        last = raised.groupBy("unique_row_id").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("corrections"), F.max("row").alias("last"))
        found.append(last.select(
            F.lit(color).alias("color"), "unique_row_id", F.col("first.file_name").alias("filename"), "corrections",
            F.col("last.file_name").alias("corrected_in"), F.expr("last.tip_amount - first.tip_amount").alias("tip_raise"),
            F.expr("last.total_amount - first.total_amount").alias("total_raise")))
    return reduce(DataFrame.unionByName, found)


# --- expected-result SQL (DuckDB) -------------------------------------------------

_BOTH = {"yellow": "tpep", "green": "lpep"}

BOROUGH_MONTH_REVENUE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{color}' AS color, "Borough", CAST(date_trunc('month', {prefix}_pickup_datetime) AS DATE) AS pickup_month,
       count(*) FILTER (coalesce(total_amount, 0) >= 0) AS trips, sum(total_amount) FILTER (total_amount >= 0) AS revenue,
       count(*) FILTER (total_amount < 0) AS refunds, sum(total_amount) FILTER (total_amount < 0) AS refunded
FROM {color}_trips JOIN zones ON "PULocationID" = "LocationID" GROUP BY ALL""" for color, prefix in _BOTH.items())

REPEAT_TRIP_CORRECTIONS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{color}' AS color, unique_row_id, any_value(f) AS filename, count(*) AS corrections,
       arg_max(file_name, (file_name, line_no)) AS corrected_in, arg_max(tip_amount - tip, (file_name, line_no)) AS tip_raise,
       arg_max(total_amount - total, (file_name, line_no)) AS total_raise
FROM (SELECT *, first_value(file_name) OVER w AS f, first_value(tip_amount) OVER w AS tip, first_value(total_amount) OVER w AS total
      FROM (SELECT *, {key_sql(f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime")} AS unique_row_id FROM {color}_trips)
      WINDOW w AS (PARTITION BY unique_row_id ORDER BY file_name, line_no))
WHERE tip_amount > tip AND total_amount > total GROUP BY unique_row_id""" for color, prefix in _BOTH.items())
