"""Small hand-written cases for the semantic traps of the questions and casts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from faregrid.functions.parse import exact_bigint
from faregrid.plans import trip_questions as tq
from faregrid.plans.loads import cast_by_name, stage_trip_files
from faregrid.schemas import YELLOW
from tests.helpers import write_text

GREEN = ("lpep_pickup_datetime timestamp_ntz, trip_distance double, PULocationID bigint, "
         "DOLocationID bigint, total_amount double, extra double")
ZONES = "LocationID bigint, Borough string, Zone string, service_zone string"


def test_exact_bigint_casts(spark):
    ok = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (-7.0,)], "x double")
    assert [r[0] for r in ok.select(exact_bigint("x")).collect()] == [1, None, None, -7]
    with pytest.raises((PySparkException, Py4JJavaError)):
        spark.createDataFrame([(1.5,)], "x double").select(exact_bigint("x")).collect()
    with pytest.raises((PySparkException, Py4JJavaError)):
        cast_by_name(spark.createDataFrame([(2.5,)], "VendorID double"), {"VendorID": "bigint"}).collect()


def test_half_open_range_keeps_start_and_drops_end(spark):
    t = dt.datetime
    trips = spark.createDataFrame([(t(2025, 11, 1), 0.5, 1, 1, 1.0, 0.1), (t(2025, 12, 1), 0.5, 1, 1, 1.0, 0.1),
                                   (None, 0.5, 1, 1, 1.0, 0.1), (t(2025, 11, 30, 23, 59, 59), 1.0, 1, 1, 1.0, 0.1),
                                   (t(2025, 11, 5), None, 1, 1, 1.0, 0.1)], GREEN)
    assert tq.short_trip_count(trips).first()["count"] == 2


def test_null_sum_ranks_first_and_ties_break_on_zone(spark):
    t = dt.datetime(2025, 11, 18, 9)
    trips = spark.createDataFrame([(t, 1.0, 1, 1, None, 0.0), (t, 1.0, 2, 1, 5.0, 0.0), (t, 1.0, 3, 1, 5.0, 0.0)],
                                  GREEN)
    zones = spark.createDataFrame([(1, "A", "Zeta", "x"), (2, "B", "Beta", "x"), (3, "C", "Alpha", "x")], ZONES)
    top = tq.top_pickup_zone(trips, zones).collect()
    assert [(r.Zone, r.zone_amount) for r in top] == [("Zeta", None)]
    ranked = tq.ranked_zone_sums(trips, zones).orderBy("position").collect()
    assert [r.Zone for r in ranked] == ["Zeta", "Alpha", "Beta"]


def test_ids_sharing_a_name_merge_and_unknown_ids_drop(spark):
    t = dt.datetime(2025, 11, 18, 9)
    trips = spark.createDataFrame([(t, 1.0, 103, 1, 2.0, 0.0), (t, 1.0, 104, 1, 3.0, 0.0),
                                   (t, 1.0, 999, 1, 50.0, 0.0), (t, 1.0, None, 1, 60.0, 0.0)], GREEN)
    zones = spark.createDataFrame([(103, "A", "Isles", "x"), (104, "A", "Isles", "y"), (105, "A", "Isles", "z")], ZONES)
    assert [tuple(r) for r in tq.zone_sums(trips, zones).collect()] == [("Isles", 5.0)]


def test_empty_inputs(spark):
    trips = spark.createDataFrame([], GREEN)
    assert tq.short_trip_count(trips).first()["count"] == 0
    assert tq.top_day_by_distance(trips).count() == 0


def test_positional_staging_ignores_header_names(spark, scratch):
    row = "1,2021-01-01 00:30:10,2021-01-01 00:36:12,1,2.1,1,N,142,43,1,8.0,0.5,0.5,1.0,0.0,0.3,10.3,2.5"
    header = ",".join(f"col{i}" for i in range(18))
    path = write_text(os.path.join(scratch, "yellow_tripdata_2021-01.csv.gz"), header + "\n" + row + "\n", gz=True)
    staged = stage_trip_files(spark, [path], YELLOW, os.path.join(scratch, "staged")).first()
    assert (staged.PULocationID, staged.fare_amount, staged["__bad"]) == ("142", 8.0, False)
