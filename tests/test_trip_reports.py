"""Reports over both colours' trips, against expected-result SQL and small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from faregrid.plans import employees, trip_monitoring as tm, trip_reports as tr
from faregrid.schemas import GREEN, YELLOW
from faregrid.sources.tables import read_table
from tests.helpers import duck_rows, rows_of

CASES = [(tr.yellow_route_travel_times, tr.ROUTE_TRAVEL_TIMES_SQL), (tr.monthly_trip_report, tr.MONTHLY_TRIP_REPORT_SQL),
         (tr.trip_facts, tr.TRIP_FACTS_SQL), (tm.revenue_restatements, tm.REVENUE_RESTATEMENTS_SQL),
         (tm.trips_under_way, tm.TRIPS_UNDER_WAY_SQL), (tm.column_drift, tm.COLUMN_DRIFT_SQL)]
START = dt.datetime(2025, 3, 9, 1, 59)  # an hour that a daylight-saving change skips follows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_dir, scale, fn, sql):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    found = fn(spark, folder)
    columns, expected = duck_rows(folder, sql)
    assert found.columns == columns and rows_of(found.collect()) == expected


def write_tables(spark, folder, yellow=(), green=(), zones=()):
    """Stored tables with the given made-up rows; fields left out are NULL."""
    for layout, rows in ((YELLOW, yellow), (GREEN, green)):
        schema = "file_name string, line_no long, " + ", ".join(f"`{n}` {kind}" for n, _, kind in layout.columns)
        names = ["file_name", "line_no", *layout.names]
        data = [tuple({"file_name": "a", "line_no": i, **row}.get(n) for n in names) for i, row in enumerate(rows)]
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{layout.color}_trips.parquet")
    spark.createDataFrame(list(zones), "LocationID long, Borough string, Zone string, service_zone string").write.parquet(f"{folder}/zones.parquet")
    return folder


def test_travel_times_of_a_hot_route(spark):
    rng = random.Random(1)
    lasted = {(1, 2): [rng.choice([5, 60, 61, 3600 * 30]) + rng.randrange(1000) / 1000 for _ in range(900)], (2, 1): [10, 20, 30, 40], (3, 3): [7.5]}
    lasted[(4, 4)] = [float(n) for n in range(1, 11)]
    rows = [(*route, START, START + dt.timedelta(seconds=s)) for route, all_s in lasted.items() for s in all_s]
    rows += [(1, 2, START, START), (1, 2, START, None), (None, 2, START, START + dt.timedelta(1)), (1, 2, START, START - dt.timedelta(1))]
    trips = spark.createDataFrame(rows, f"PULocationID long, DOLocationID long, {YELLOW.pickup} timestamp_ntz, {YELLOW.dropoff} timestamp_ntz")
    expected = {route: (len(s), sorted(s)[-(-len(s) // 2) - 1], sorted(s)[-(-9 * len(s) // 10) - 1]) for route, s in lasted.items()}
    found = {(r[0], r[1]): tuple(r[2:]) for r in tr.route_travel_times(trips).collect()}
    assert found == expected and found[2, 1] == (4, 20.0, 40.0)


def test_monthly_report_ties_and_null_sums(spark, scratch):
    day = dt.datetime(2025, 1, 5, 12)

    def trip(days, **fields):
        return {GREEN.pickup: day + dt.timedelta(days), **fields}

    green = [trip(1, trip_distance=2.0, PULocationID=1, total_amount=5.0), trip(0, trip_distance=2.001, PULocationID=2, total_amount=5.001),
             trip(0, trip_distance=100.0, PULocationID=9), trip(40, PULocationID=1, total_amount=9.0), trip(40, PULocationID=3),
             trip(80, trip_distance=1.0, PULocationID=74, DOLocationID=1, extra=1.0), trip(80, trip_distance=0.5, PULocationID=74, DOLocationID=2, extra=1.0),
             trip(80, trip_distance=1.5, PULocationID=74, DOLocationID=4, extra=1.0), {GREEN.pickup: None, "trip_distance": 0.1}]
    zones = [(1, "b", "Beta", None), (2, "b", "Alpha", None), (2, "b", "Gamma", None), (3, "b", "Zeta", None), (4, None, None, None)]
    report = tr.monthly_trip_report(spark, write_tables(spark, f"{scratch}/t", green=green, zones=zones))
    assert {r[1].month: tuple(r[2:]) for r in report.collect()} == {
        1: (0, dt.date(2025, 1, 5), "Alpha", None),   # equal to the cent: the earliest day, the first name
        2: (0, None, "Zeta", None),                   # a sum of nothing but NULLs leads; no trip has a distance
        3: (2, dt.date(2025, 3, 26), None, None)}     # pickup id 74 has no zone; the NULL name comes first


def test_trip_facts_keep_each_trip_once(spark, scratch):
    trip = {YELLOW.pickup: START, "VendorID": 1, "fare_amount": 8.0, "trip_distance": 1.0}
    yellow = [{**trip, "PULocationID": 5, "DOLocationID": 77, "tip_amount": 1.0, "file_name": "b"},
              {**trip, "PULocationID": 5, "DOLocationID": 77, "tip_amount": 2.0, "file_name": "a"}, {**trip, "PULocationID": None}]
    folder = write_tables(spark, f"{scratch}/t", yellow, zones=[(5, None, "A", None), (5, "Q", "Z", None), (5, "Q", None, None), (5, "Q", "Y", None)])
    for _ in range(2):  # a second run replaces the table
        facts = tr.publish_trip_facts(spark, folder, "facts_once", f"{scratch}/facts")
    rows = sorted(facts.select("filename", "tip_amount", "pickup_borough", "pickup_zone", "dropoff_zone").collect(), key=str)
    assert [tuple(r) for r in rows] == [("a", 2.0, "Q", "Y", None), ("a", None, None, None, None)]


def test_employee_history(spark, data_dir):
    rows = read_table(spark, os.path.join(data_dir, "sf0.01"), "employee_rows")
    refused = {r.file_name for r in employees.file_verdicts(rows).where("not accepted").collect()}
    expected, company = {}, {}
    for r in sorted((r for r in rows.collect() if r.file_name not in refused), key=lambda r: r.file_name):
        key, day = int(float(r.serial_number)), dt.date.fromisoformat(r.file_name[10:20])
        details, held = (r.employee_markme, r.description, r.leave_days), expected.setdefault(key, [])
        company.setdefault(key, r.company_name)
        if not held or held[-1][2:] != details:
            if held:
                held[-1] = (held[-1][0], day, *held[-1][2:])
            held.append((day, None, *details))
    history = employees.employee_history(rows)
    assert sorted(map(repr, ((int(r[0]), *r[1:]) for r in history.collect()))) == sorted(
        repr((key, a, b, company[key], *details)) for key, held in expected.items() for a, b, *details in held)
    current = employees.fold_files(None, rows.where(~F.col("file_name").isin(list(refused))))
    assert rows_of(history.where("valid_to IS NULL").drop("valid_from", "valid_to").collect()) == rows_of(current.collect())


def test_trips_under_way_deals_moments_out_by_the_number_of_trips(spark, sf_small, monkeypatch, capsys):
    usual = tm.trips_under_way(spark, sf_small)
    monkeypatch.setattr(tm, "TRIPS_A_TASK", 100)
    dealt = tm.trips_under_way(spark, sf_small)
    trips = sum(spark.read.parquet(f"{sf_small}/{color}_trips.parquet").where(f"{x}pep_dropoff_datetime > {x}pep_pickup_datetime").count()
                for color, x in (("yellow", "t"), ("green", "l")))
    dealt.explain()
    plan = capsys.readouterr().out
    assert plan.count(f", {1 + trips // 100}), REPARTITION_BY_NUM") == 2
    assert sorted(dealt.collect()) == sorted(usual.collect())
