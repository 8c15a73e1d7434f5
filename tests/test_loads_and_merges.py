"""Keyed monthly load, employee upserts, merges and streams on small built files."""

from __future__ import annotations

import glob
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from faregrid.operators.merge import first_per_key, upsert_partial
from faregrid.plans import employees, loads
from faregrid.schemas import YELLOW
from faregrid.streaming.landing import start_employee_stream, start_trip_stream
from tests.helpers import write_text

HEADER = ",".join(YELLOW.names)


def trip(pu: int, tip: str = "1.0", fare: str = "8.0") -> str:
    return ",".join(["1", f"2021-01-0{1 + pu % 5} 00:30:10", "2021-01-01 00:36:12", "1", "2.1", "1", "N",
                     str(pu), "43", "1", fare, "0.5", "0.5", tip, "0.0", "0.3", "10.3", "2.5"])


def landing_files(folder: str, months: dict[str, list[str]]) -> list[str]:
    return [write_text(os.path.join(folder, f"yellow_tripdata_{m}.csv.gz"), HEADER + "\n" + "\n".join(r) + "\n",
                       gz=True) for m, r in months.items()]


def name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_keyed_load_is_idempotent_and_first_wins(spark, scratch):
    files = landing_files(os.path.join(scratch, "land"), {
        "2021-01": [trip(1), trip(2), trip(1, tip="5.0")],          # repeat later in the same file
        "2021-02": [trip(3), trip(2, tip="9.0")],                   # repeat in a later file
        "2021-03": [trip(4), trip(5, fare="abc")],                  # bad record: whole file rejected
    })
    table = name("yellow_tripdata")
    run = loads.load_keyed_files(spark, files, YELLOW, table, f"{scratch}/t", f"{scratch}/w")
    assert run.rejected == ["yellow_tripdata_2021-03.csv.gz"]
    rows = {r.PULocationID: r for r in spark.table(table).collect()}
    assert sorted(rows) == ["1", "2", "3"]
    assert rows["1"].tip_amount == 1.0 and rows["2"].filename == "yellow_tripdata_2021-01.csv.gz"
    report = {r.filename: (r.read, r.inserted, r.skipped) for r in run.report.collect()}
    assert report["yellow_tripdata_2021-01.csv.gz"] == (3, 2, 1)
    assert report["yellow_tripdata_2021-02.csv.gz"] == (2, 1, 1)
    before = sorted(map(tuple, spark.table(table).collect()))
    again = loads.load_keyed_files(spark, files[:2], YELLOW, table, f"{scratch}/t", f"{scratch}/w")
    spark.catalog.refreshTable(table)
    assert sorted(map(tuple, spark.table(table).collect())) == before
    assert {r.inserted for r in again.report.collect()} == {0}


def test_keyed_load_reads_a_long_file_in_pieces(spark, scratch, monkeypatch):
    monkeypatch.setattr(loads, "READ_BYTES", 20_000)
    files = landing_files(os.path.join(scratch, "land"), {"2021-01": [trip(i, tip=f"{i * 7919 % 10007}.25") for i in range(8000)]})
    pieces, append = [], loads.tables.append

    def counting_append(df, table):
        (staging,) = glob.glob(f"{scratch}/w/*/staging")
        pieces.extend(r["count"] for r in spark.read.parquet(staging).groupBy(F.spark_partition_id()).count().collect())
        append(df, table)

    monkeypatch.setattr(loads.tables, "append", counting_append)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    table = name("yellow_tripdata")
    loads.load_keyed_files(spark, files, YELLOW, table, f"{scratch}/t", f"{scratch}/w")
    assert sum(pieces) == spark.table(table).count() == 8000 and max(pieces) < 4000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_one_run_equals_file_by_file_runs(spark, scratch):
    files = landing_files(os.path.join(scratch, "land"), {
        "2021-01": [trip(i) for i in range(6)],
        "2021-02": [trip(i, tip="7.0") for i in range(3, 9)],
        "2021-03": [trip(i, tip="8.0") for i in range(7, 12)],
    })
    together, apart = name("together"), name("apart")
    loads.load_keyed_files(spark, files, YELLOW, together, f"{scratch}/a", f"{scratch}/w")
    for f in files:
        loads.load_keyed_files(spark, [f], YELLOW, apart, f"{scratch}/b", f"{scratch}/w")
        spark.catalog.refreshTable(apart)
    assert sorted(map(tuple, spark.table(together).collect())) == sorted(map(tuple, spark.table(apart).collect()))


def test_first_per_key_with_a_hot_key(spark):
    rows = [("k", f"f{i % 7}", i, i * 1.0) for i in range(5000)] + [("z", "f9", 1, 0.5), ("z", "f1", 5, 0.7)]
    df = spark.createDataFrame(rows, "key string, file_name string, line_no int, tip double").repartition(16)
    got = {r.key: (r.file_name, r.line_no, r.tip) for r in first_per_key(df, "key", ["file_name", "line_no"]).collect()}
    assert got == {"k": ("f0", 0, 0.0), "z": ("f1", 5, 0.7)}


def test_upsert_keeps_company_and_overwrites_with_null(spark):
    schema = "serial_number int, company_name string, employee_markme string, description string, leave_days int"
    target = spark.createDataFrame([(1, "Old Co", "Ann", "x", 3), (2, "Keep", "Bo", "y", 4)], schema)
    source = spark.createDataFrame([(1, "New Co", "Ann B", None, 5), (3, "Third", "Cy", "z", None)], schema)
    got = {r.serial_number: tuple(r) for r in upsert_partial(
        target, source, "serial_number", ["employee_markme", "description", "leave_days"]).collect()}
    assert got == {1: (1, "Old Co", "Ann B", None, 5), 2: (2, "Keep", "Bo", "y", 4), 3: (3, "Third", "Cy", "z", None)}


EMP_HEADER = "Serial Number,Company Name,Employee Markme,Description,Leave\n"


def employee_files(folder: str) -> list[str]:
    # Made-up employee rows for the test.
    days = {
        "2024-01-01": '1,"Acme, Inc.",Ann,first,1\n2,Beta,Bo,,2\n',
        "2024-01-02": '1,Other Co,Ann B,,3\n3,Gamma,Cy,"",4\n',
        "2024-01-03": "4,Delta,Di,x,1\n4,Delta,Di,x,1\n",           # repeated key: rejected
        "2024-01-04": "5.5,Eps,Ed,y,1\n",                           # fractional key: rejected
        "2024-01-05": ",Zeta,Zed,z,1\n",                            # NULL key: rejected
        "2024-01-06": "2,Beta Two,Bo,later,6\n",
    }
    return [write_text(os.path.join(folder, f"employees_{d}.csv"), EMP_HEADER + body) for d, body in days.items()]


EXPECTED = {1: ("Acme, Inc.", "Ann B", None, 3), 2: ("Beta", "Bo", "later", 6), 3: ("Gamma", "Cy", "", 4)}


def as_dict(df):
    return {int(r.serial_number): (r.company_name, r.employee_markme, r.description, r.leave_days) for r in df.collect()}


def test_employee_files_batch_and_one_by_one(spark, scratch):
    files = employee_files(os.path.join(scratch, "emp"))
    table = name("employees")
    run = employees.upsert_employee_files(spark, files, table, f"{scratch}/e")
    assert run.rejected == ["employees_2024-01-03.csv", "employees_2024-01-04.csv", "employees_2024-01-05.csv"]
    assert as_dict(spark.table(table)) == EXPECTED
    one = name("employees_seq")
    for f in files:
        employees.upsert_employee_files(spark, [f], one, f"{scratch}/s")
    assert as_dict(spark.table(one)) == EXPECTED


def test_staging_rejects_bad_keys(spark, scratch):
    files = employee_files(os.path.join(scratch, "emp"))
    staging = name("employees_temp")
    with pytest.raises(ValueError):
        employees.stage_employee_file(spark, files[2], staging, f"{scratch}/st")
    assert spark.table(staging).count() == 0
    assert employees.stage_employee_file(spark, files[0], staging, f"{scratch}/st").count() == 2


def test_trip_stream_restart_adds_only_new_keys(spark, scratch):
    src = landing_files(os.path.join(scratch, "src"), {
        "2021-01": [trip(1), trip(2)], "2021-02": [trip(2, tip="3.0"), trip(3)], "2021-03": [trip(4)]})
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    table, ckpt = name("stream_trips"), os.path.join(scratch, "ckpt")
    now = time.time()
    for i, f in enumerate(src[:2]):
        dst = os.path.join(land, os.path.basename(f))
        os.link(f, dst)
        os.utime(dst, (now + i, now + i))
    start_trip_stream(spark, land, YELLOW, table, f"{scratch}/t", ckpt).awaitTermination()
    start_trip_stream(spark, land, YELLOW, table, f"{scratch}/t", ckpt).awaitTermination()   # nothing new
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == 3
    dst = os.path.join(land, os.path.basename(src[2]))
    os.link(src[2], dst)
    os.utime(dst, (now + 5, now + 5))
    start_trip_stream(spark, land, YELLOW, table, f"{scratch}/t", ckpt).awaitTermination()
    spark.catalog.refreshTable(table)
    rows = {r.PULocationID: r for r in spark.table(table).collect()}
    assert sorted(rows) == ["1", "2", "3", "4"] and rows["2"].tip_amount == 1.0


def test_employee_stream_matches_batch(spark, scratch):
    files = employee_files(os.path.join(scratch, "emp"))
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    now = time.time()
    for i, f in enumerate(files):
        dst = os.path.join(land, os.path.basename(f))
        os.link(f, dst)
        os.utime(dst, (now + i, now + i))
    table = name("employees_stream")
    q = start_employee_stream(spark, land, table, f"{scratch}/e", os.path.join(scratch, "ck"), name("rejected"),
                              max_files=2)
    q.awaitTermination()
    spark.catalog.refreshTable(table)
    assert as_dict(spark.table(table)) == EXPECTED


def test_chunks_from_counts_equal_chunks_from_positions(spark):
    from faregrid.operators.aggregates import chunks_from_file_counts, rows_per_chunk
    counts = spark.createDataFrame([("a", 7), ("b", 3), ("c", 0), ("d", 6)], "f string, n bigint")
    got = sorted(map(tuple, chunks_from_file_counts(counts, "f", "n", 3).collect()))
    positions = spark.createDataFrame([(f, i) for f, n in [("a", 7), ("b", 3), ("d", 6)] for i in range(n)],
                                      "f string, i bigint")
    assert got == sorted(map(tuple, rows_per_chunk(positions, "f", "i", 3).collect()))


def test_replaying_employee_files_changes_nothing(spark, scratch):
    files = employee_files(os.path.join(scratch, "emp"))
    table = name("employees_replay")
    employees.upsert_employee_files(spark, files, table, f"{scratch}/e")
    employees.upsert_employee_files(spark, files[-2:], table, f"{scratch}/e")
    assert as_dict(spark.table(table)) == EXPECTED


def test_keyed_run_removes_only_its_own_folder(spark, scratch):
    files = landing_files(os.path.join(scratch, "land"), {"2021-01": [trip(1), trip(2)]})
    work = os.path.join(scratch, "work")
    os.makedirs(os.path.join(work, "someone-elses"))
    run = loads.load_keyed_files(spark, files, YELLOW, name("cleanup"), f"{scratch}/t", work)
    assert run.report.count() == 1
    assert os.listdir(work) == ["someone-elses"]


def test_rows_without_times_are_keyed_once(spark, scratch):
    no_times = ",".join(["2", "", "", "1", "0.5", "1", "N", "7", "8", "1", "3.0", "0", "0", "0", "0", "0", "3", "0"])
    files = landing_files(os.path.join(scratch, "land"), {"2021-01": [no_times, trip(1)], "2021-02": [no_times]})
    table = name("no_times")
    loads.load_keyed_files(spark, files, YELLOW, table, f"{scratch}/t", f"{scratch}/w")
    again = loads.load_keyed_files(spark, files, YELLOW, table, f"{scratch}/t", f"{scratch}/w")
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == 2
    assert {r.inserted for r in again.report.collect()} == {0}
