"""Command-line entry point: ``spark-submit -m faregrid <job> ...`` or ``python -m faregrid <job> ...``.

Jobs:

* ``load-replace``   replace a table, or a relational database's table, with one typed monthly file;
* ``load-trips-zones`` load a trip Parquet file and the zone CSV as two tables;
* ``load-monthly``   keyed, idempotent load of monthly files into a colour's table;
* ``load-drifted``   replace a table with monthly files whose headers differ, matching columns by name;
* ``load-employees`` apply daily employee files to the employees table;
* ``stream-trips``, ``stream-employees`` process the files that have landed since the last run, then stop;
* ``validate``       report which trip files the keyed load would accept;
* ``convert``        convert landed trip files to partitioned Parquet;
* ``question``       answer a trip question over a folder of stored tables
  (``green_trips``, ``yellow_trips``, ``zones``) and write the answer as Parquet;
  some take a day, month, pickup zone id, time range or distance.

Intermediate run folders go under ``--work`` (default: the session's
``spark.checkpoint.dir``), which must be on storage every executor can reach.
"""

from __future__ import annotations

import argparse
import glob
import os
import sys

from pyspark.sql import SparkSession


def _questions() -> dict:
    from faregrid.plans import trip_keys, trip_monitoring, trip_questions as tq, trip_reports
    return {
        "short-trip-count": tq.count_short_green_trips,
        "top-day-by-distance": tq.green_top_day_by_distance,
        "top-pickup-zone": tq.green_top_pickup_zone,
        "top-dropoff-zone": tq.green_top_dropoff_zone,
        "pickup-years": tq.green_pickup_years,
        "pickup-time-bounds": tq.green_pickup_time_bounds,
        "dropoff-zones-reached": tq.green_dropoff_zones_reached,
        "daily-distance-totals": tq.yellow_daily_distance_totals,
        "zone-day-totals": tq.yellow_zone_day_totals,
        "zone-pair-extra-totals": tq.yellow_zone_pair_extra_totals,
        "top-pickup-zone-per-day": tq.green_top_pickup_zone_per_day,
        "file-period-quality": tq.yellow_file_period_quality,
        "zone-hour-demand": tq.yellow_zone_hour_demand,
        "key-collisions": trip_keys.yellow_key_collisions,
        "approx-distinct-keys": trip_keys.yellow_approx_distinct_keys,
        "route-travel-times": trip_reports.yellow_route_travel_times,
        "monthly-trip-report": trip_reports.monthly_trip_report,
        "trip-facts": trip_reports.trip_facts,
        "revenue-restatements": trip_monitoring.revenue_restatements,
        "trips-under-way": trip_monitoring.trips_under_way,
        "column-drift": trip_monitoring.column_drift,
    }


QUESTIONS = _questions()
#: Questions that take arguments, with the names of those.
ARGUMENTS = {
    "short-trip-count": {"start", "end", "max_distance"},
    "top-day-by-distance": {"limit"},
    "top-pickup-zone": {"day"},
    "top-dropoff-zone": {"pickup_id", "month"},
    "dropoff-zones-reached": {"pickup_id", "start", "end"},
    "monthly-trip-report": {"short_distance", "limit", "pickup_id"},
}
TYPES = {"day": str, "start": str, "end": str, "month": int, "pickup_id": int, "limit": float, "max_distance": float,
         "short_distance": float}


def _period(text: str) -> tuple[int, int]:
    year, month = text.split("-")
    return int(year), int(month)


def _work_dir(spark: SparkSession, given: str | None) -> str:
    work = given or spark.sparkContext.getCheckpointDir()
    if not work:
        raise SystemExit("set spark.checkpoint.dir or pass --work with a shared folder")
    return work


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="faregrid")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("load-replace")
    p.add_argument("--landing", required=True)
    p.add_argument("--color", default="yellow")
    p.add_argument("--period", type=_period, default=(2021, 1), help="YYYY-MM")
    p.add_argument("--table", required=True)
    target = p.add_mutually_exclusive_group(required=True)
    target.add_argument("--location", help="folder of the table's files")
    target.add_argument("--database", help="JDBC URL of a relational database to load into instead")
    p.add_argument("--driver", help="JDBC driver class")
    p.add_argument("--chunk-rows", type=int, default=100_000)
    p.add_argument("--years", type=_period, default=(2019, 2024), help="first-last year, e.g. 2019-2024")

    p = sub.add_parser("load-trips-zones")
    p.add_argument("--trips", required=True, help="trip Parquet file")
    p.add_argument("--zones", required=True, help="zone CSV file")
    p.add_argument("--trips-table", default="green_taxi_data")
    p.add_argument("--zones-table", default="taxi_zone_lookup")
    p.add_argument("--location", required=True)

    for job in ("stream-trips", "stream-employees"):
        p = sub.add_parser(job)
        p.add_argument("--landing", required=True)
        p.add_argument("--table", required=True)
        p.add_argument("--location", required=True)
        p.add_argument("--checkpoint", required=True, help="folder that remembers which files were read")
        if job == "stream-trips":
            p.add_argument("--color", default="yellow")

    p = sub.add_parser("load-monthly")
    p.add_argument("--landing", required=True)
    p.add_argument("--color", default="yellow")
    p.add_argument("--period", type=_period, action="append", required=True, help="YYYY-MM, repeatable")
    p.add_argument("--table", required=True)
    p.add_argument("--location", required=True)
    p.add_argument("--work")
    p.add_argument("--years", type=_period, default=(2019, 2024))

    p = sub.add_parser("load-drifted")
    p.add_argument("files", nargs="+")
    p.add_argument("--color", default="yellow")
    p.add_argument("--table", required=True)
    p.add_argument("--location", required=True)
    p.add_argument("--name", action="append", default=[], help="further header name of a column, e.g. vendor=VendorID; repeatable")

    p = sub.add_parser("load-employees")
    p.add_argument("files", nargs="+")
    p.add_argument("--table", required=True)
    p.add_argument("--location", required=True)

    p = sub.add_parser("validate")
    p.add_argument("files", nargs="+")

    p = sub.add_parser("convert")
    p.add_argument("files", nargs="+")
    p.add_argument("--output", required=True)

    p = sub.add_parser("question")
    p.add_argument("name", choices=sorted(QUESTIONS))
    p.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    p.add_argument("--output", help="Parquet folder for the answer (printed when omitted)")
    for name, kind in TYPES.items():
        p.add_argument(f"--{name.replace('_', '-')}", type=kind)

    args = parser.parse_args(argv)
    if args.job == "question":
        given = {name: getattr(args, name) for name in TYPES if getattr(args, name) is not None}
        if unknown := given.keys() - ARGUMENTS.get(args.name, set()):
            parser.error(f"{args.name} does not take {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"faregrid-{args.job}").getOrCreate()
    from faregrid.plans import conversion, employees, loads, validation
    from faregrid.schemas import layout_for
    from faregrid.streaming import landing

    if args.job == "load-replace":
        year, month = args.period
        if args.database:
            loads.load_month_to_database(spark, args.landing, args.database, args.table, args.color, year, month, args.chunk_rows,
                                         {"driver": args.driver} if args.driver else None, args.years)
            return 0
        loads.load_replace_month(spark, args.landing, args.table, args.location, args.color, year, month,
                                 args.chunk_rows, args.years).show(truncate=False)
    elif args.job == "load-trips-zones":
        loads.load_trips_and_zones(spark, args.trips, args.zones, args.trips_table, args.zones_table, args.location)
    elif args.job == "stream-trips":
        landing.start_trip_stream(spark, args.landing, layout_for(args.color), args.table, args.location,
                                  args.checkpoint).awaitTermination()
    elif args.job == "stream-employees":
        landing.start_employee_stream(spark, args.landing, args.table, args.location, args.checkpoint,
                                      f"{args.table}_rejected").awaitTermination()
    elif args.job == "load-monthly":
        run = loads.load_months(spark, args.landing, args.color, args.period, args.table, args.location,
                                _work_dir(spark, args.work), args.years)
        run.report.show(truncate=False)
        return 1 if run.rejected else 0
    elif args.job == "load-drifted":
        loads.load_drifted_files(spark, args.files, args.table, args.location, layout_for(args.color), dict(n.split("=", 1) for n in args.name))
    elif args.job == "load-employees":
        files = sorted(f for pattern in args.files for f in (glob.glob(pattern) or [pattern]))
        run = employees.upsert_employee_files(spark, files, args.table, args.location)
        run.verdicts.show(truncate=False)
        return 1 if run.rejected else 0
    elif args.job == "validate":
        validation.validate_trip_files(spark, [os.path.abspath(f) for f in args.files]).show(truncate=False)
    elif args.job == "convert":
        conversion.convert_trip_files(spark, args.files, args.output)
    elif args.job == "question":
        answer = QUESTIONS[args.name](spark, args.tables, **given)
        if args.output:
            answer.write.mode("overwrite").parquet(args.output)
        else:
            answer.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
