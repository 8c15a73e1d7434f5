"""Commands for streams, databases and questions with arguments; empty lines and positions in CSV files."""

from __future__ import annotations

import os
import uuid

import pytest

from faregrid.__main__ import main
from faregrid.schemas import YELLOW
from faregrid.sources.csv import blank_records, read_csv_typed
from tests.helpers import write_text

HEADER = ",".join(YELLOW.names)
# A made-up trip; the pickup zone tells records apart.
ROW = "1,2021-01-01 00:30:10,2021-01-01 00:36:12,1,2.1,1,N,{},43,1,8.0,0.5,0.5,1.0,0.0,0.3,10.3,2.5"


def trips(folder: str, month: int, lines: list[str]) -> str:
    return write_text(os.path.join(folder, f"yellow_tripdata_2021-{month:02}.csv.gz"), "\n".join([HEADER, *lines]) + "\n", gz=True)


def test_positions_do_not_depend_on_how_files_are_packed(spark, scratch):
    files = [trips(scratch, m, [ROW.format(k) for k in range(37 * m)]) for m in range(1, 9)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("1000", "1500", old):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = read_csv_typed(spark, files, YELLOW.bulk_types(), index_column="index", file_column="filename").collect()
            assert len(rows) == 37 * 36 and all(r["index"] == r.PULocationID for r in rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_drifted_files_and_monthly_report_from_the_command_line(spark, scratch, sf_small):
    path = trips(scratch, 1, [ROW.format(5), ROW.format(6)])
    table = f"drifted_{uuid.uuid4().hex[:8]}"
    assert main(["load-drifted", path, "--table", table, "--location", f"{scratch}/table", "--name", "vendor=VendorID"]) == 0
    assert spark.table(table).count() == 2
    assert main(["question", "monthly-trip-report", "--tables", sf_small, "--output", f"{scratch}/report", "--short-distance", "2", "--pickup-id", "7"]) == 0
    assert spark.read.parquet(f"{scratch}/report").columns[:3] == ["color", "pickup_month", "short_trips"]


def test_streams_run_from_the_command_line(spark, scratch):
    trips(f"{scratch}/trips", 1, [ROW.format(5), ROW.format(6)])
    # A made-up employee.
    write_text(f"{scratch}/staff/employees_2024-01-01.csv", "Serial Number,Company Name,Employee Markme,Description,Leave\n1,A,B,C,2\n")
    for job, folder, rows in (("stream-trips", "trips", 2), ("stream-employees", "staff", 1)):
        table = f"s_{uuid.uuid4().hex[:8]}"
        args = [job, "--landing", f"{scratch}/{folder}", "--table", table, "--location", f"{scratch}/{table}", "--checkpoint", f"{scratch}/{table}_c"]
        assert main(args) == 0 and main(args) == 0
        spark.catalog.refreshTable(table)
        assert spark.table(table).count() == rows


def test_trips_and_zones_load_and_questions_take_arguments(spark, data_dir, scratch):
    stored, name = os.path.join(data_dir, "sf0.001"), uuid.uuid4().hex[:8]
    zones = write_text(f"{scratch}/zones.csv", "LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport,EWR\n")
    assert main(["load-trips-zones", "--trips", f"{stored}/green_trips.parquet", "--zones", zones, "--location", scratch,
                 "--trips-table", f"g_{name}", "--zones-table", f"z_{name}"]) == 0
    assert spark.table(f"g_{name}").count() == spark.read.parquet(f"{stored}/green_trips.parquet").count()
    question = ["question", "short-trip-count", "--tables", stored]
    assert main([*question, "--start", "1990-01-01", "--end", "1990-01-02", "--output", f"{scratch}/none"]) == 0
    assert spark.read.parquet(f"{scratch}/none").first()[0] == 0
    with pytest.raises(SystemExit):
        main([*question, "--day", "2025-11-18"])


def test_looking_for_empty_lines_does_not_join_by_shuffling_every_line(spark, scratch, capsys):
    path = trips(scratch, 1, [ROW.format(1), "", ROW.format(2)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = blank_records(spark, path)
        found.explain()
        assert [tuple(r)[1:] for r in found.collect()] == [(1, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_whole_numbers_of_every_spelling_are_read_exactly(spark, scratch, capsys):
    texts = ["7", "+7", "-7.", "7.00", "123456789012345678", "1234567890123456789", "7e2", "NA", "", "nan"]
    path = write_text(f"{scratch}/n.csv", "\n".join(["n,x", *[f"{t},1.5" for t in texts]]) + "\n")
    read = read_csv_typed(spark, path, {"n": "bigint", "x": "double"})
    assert [r.n for r in read.collect()] == [7, 7, -7, 7, 123456789012345678, 1234567890123456789, 700, None, None, None]
    read.select("x").explain()
    assert capsys.readouterr().out.count("as double)") <= 2          # a number is parsed once (and a failure typed)
    for lossy in ("7.5", "7x", "0.99999999999999999999"):
        with pytest.raises(Exception, match="lossy or invalid integer in n"):
            read_csv_typed(spark, write_text(f"{scratch}/{lossy}.csv", f"n,x\n{lossy},1\n"), {"n": "bigint", "x": "double"}).collect()
