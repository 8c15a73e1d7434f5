"""CSV dialects on small hand-written files, including odd records."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from faregrid.schemas import YELLOW
from faregrid.sources.csv import read_csv_inferred, read_csv_quoted, read_csv_strict, read_csv_typed
from tests.helpers import write_text

HEADER = ",".join(YELLOW.names)


def row(vendor="1", pickup="2021-01-01 00:30:10", dropoff="2021-01-01 00:36:12", count="1", dist="2.1",
        rate="1", flag="N", pu="142", do="43", pay="1", fare="8.0", rest="0.5,0.5,1.0,0.0,0.3,10.3,2.5"):
    return ",".join([vendor, pickup, dropoff, count, dist, rate, flag, pu, do, pay, fare, rest])


def test_strict_reader_nulls_quotes_and_bad_records(spark, scratch):
    text = "\n".join([
        HEADER,
        row(flag=""),                                   # unquoted empty -> NULL
        row(flag='""'),                                 # quoted "" -> empty text
        row(flag="NA"),                                 # text keeps NA
        row(flag='"a,""b""\nc"'),                       # quoted comma, doubled quote, line break
        row(count="1.0"),                               # 1.0 in an int field: bad
        row(pickup="2021-02-30 10:00:00"),              # impossible date: bad
        row(fare="nan", dist="Infinity"),               # NaN and Infinity are numbers
        "1,2021-01-01 00:00:00",                        # too few fields: bad
        row() + ",extra",                               # too many fields: bad
        row(dist="NA"),                                 # NA in a double field: bad
    ]) + "\n"
    path = write_text(os.path.join(scratch, "yellow_tripdata_2021-01.csv.gz"), text, gz=True)
    cols = [(n, k) for n, k, _ in YELLOW.columns]
    rows = read_csv_strict(spark, path, cols, index_column="position").orderBy("position").collect()
    assert [r.position for r in rows] == list(range(10))
    assert [r.store_and_fwd_flag for r in rows[:4]] == [None, "", "NA", 'a,"b"\nc']
    assert [r["__bad"] for r in rows] == [False, False, False, False, True, True, False, True, True, True]
    assert rows[6].trip_distance == float("inf")
    assert rows[6].fare_amount != rows[6].fare_amount
    assert rows[0].filename == "yellow_tripdata_2021-01.csv.gz"


def test_typed_reader_binds_by_name_and_maps_missing_tokens(spark, scratch):
    names = list(reversed(YELLOW.names))
    values = dict(zip(YELLOW.names, row().split(",")))
    values.update({"passenger_count": "1.0", "RatecodeID": "N/A", "store_and_fwd_flag": "null",
                   "tpep_pickup_datetime": "2021-03-14 02:30:00"})
    text = ",".join(names) + "\n" + ",".join(values[n] for n in names) + "\n"
    path = write_text(os.path.join(scratch, "reordered.csv"), text)
    r = read_csv_typed(spark, path, YELLOW.bulk_types(), keep_undeclared=False).first()
    assert r.passenger_count == 1 and r.RatecodeID is None and r.store_and_fwd_flag is None
    assert r.tpep_pickup_datetime == dt.datetime(2021, 3, 14, 2, 30)   # no zone shift in a DST gap
    assert r.PULocationID == 142 and r.fare_amount == 8.0


def test_typed_reader_fails_on_lossy_integer(spark, scratch):
    path = write_text(os.path.join(scratch, "lossy.csv"), HEADER + "\n" + row(count="1.5") + "\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv_typed(spark, path, YELLOW.bulk_types()).collect()


def test_inferred_reader_types_and_tokens(spark, scratch):
    # Made-up zone rows for the test.
    text = "LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport,EWR\n264,Unknown,NV,N/A\n265,N/A,,N/A\n2,Queens,Jamaica Bay ,Boro Zone\n"
    path = write_text(os.path.join(scratch, "zones.csv"), text)
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes)["LocationID"] == "bigint"
    rows = {r.LocationID: r for r in df.collect()}
    assert rows[265].Borough is None and rows[265].Zone is None and rows[264].Borough == "Unknown"
    assert rows[2].Zone == "Jamaica Bay "


def test_row_index_does_not_depend_on_task_split(spark, scratch):
    lines = [HEADER] + [row(pu=str(i)) for i in range(3000)]
    path = write_text(os.path.join(scratch, "plain", "yellow_tripdata_2021-05.csv"), "\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        split = read_csv_typed(spark, path, YELLOW.bulk_types(), index_column="index",
                               file_column="filename")
        got = {(r["index"], r.PULocationID) for r in split.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {(i, i) for i in range(3000)}


def test_quoted_reader_keeps_texts_exactly(spark, scratch):
    # Made-up employee rows for the test.
    text = ('Serial Number,Company Name,Employee Markme,Description,Leave\n'
            '2,"Acme, Inc.",O\'Neil  Ray,"said ""hi""\nthen left",5\n'
            '3,-,N.A,,\n'
            '4,"",ZOË,"",7\n')
    path = write_text(os.path.join(scratch, "employees_2024-01-01.csv"), text)
    rows = read_csv_quoted(spark, path, ["Serial Number", "Company Name", "Employee Markme", "Description", "Leave"],
                           ["serial_number", "company_name", "employee_markme", "description", "leave_days"],
                           {"leave_days": "int"}).orderBy("serial_number").collect()
    assert rows[0].company_name == "Acme, Inc." and rows[0].employee_markme == "O'Neil  Ray"
    assert rows[0].description == 'said "hi"\nthen left'
    assert (rows[1].company_name, rows[1].employee_markme, rows[1].description, rows[1].leave_days) == ("-", "N.A", None, None)
    assert rows[2].company_name == "" and rows[2].description == ""


def test_typed_reader_binds_each_file_by_its_own_header(spark, scratch):
    values = dict(zip(YELLOW.names, row().split(",")))
    names = YELLOW.names
    shuffled = names[5:] + names[:5]
    a = write_text(os.path.join(scratch, "two", "yellow_tripdata_2021-01.csv.gz"),
                   ",".join(names) + "\n" + ",".join(values[n] for n in names) + "\n", gz=True)
    b = write_text(os.path.join(scratch, "two", "yellow_tripdata_2021-02.csv.gz"),
                   ",".join(shuffled) + "\n" + ",".join(values[n] for n in shuffled) + "\n", gz=True)
    rows = read_csv_typed(spark, [a, b], YELLOW.bulk_types(), file_column="filename", index_column="index",
                          keep_undeclared=False).collect()
    assert len(rows) == 2
    assert {tuple(r)[2:] for r in rows} == {tuple(rows[0])[2:]}
    assert {r["index"] for r in rows} == {0}
