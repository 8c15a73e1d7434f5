"""Monthly file selection, the command line, JDBC round trips and table lifecycle."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.errors import AnalysisException

from faregrid.__main__ import main
from faregrid.schemas import YELLOW
from faregrid.sinks import tables
from faregrid.sources.monthly import monthly_paths, scan_monthly_files
from tests.helpers import write_text

HEADER = ",".join(YELLOW.names)
ROW = "1,2021-01-01 00:30:10,2021-01-01 00:36:12,1,2.1,1,N,142,43,1,8.0,0.5,0.5,1.0,0.0,0.3,10.3,2.5"


@pytest.mark.parametrize("color,year,month", [("blue", 2021, 1), ("yellow", 2021, 13), ("yellow", 2018, 5),
                                              ("green", 2025, 1)])
def test_bad_parameters_fail_before_reading(color, year, month):
    with pytest.raises(ValueError):
        monthly_paths("/nowhere", color, [(year, month)])


def test_scan_counts_records_and_fails_on_missing_file(spark, scratch):
    land = os.path.join(scratch, "land")
    write_text(os.path.join(land, "yellow_tripdata_2021-01.csv.gz"), HEADER + "\n" + "\n".join([ROW] * 3) + "\n", gz=True)
    write_text(os.path.join(land, "yellow_tripdata_2021-02.csv.gz"), HEADER + "\n", gz=True)
    rows = scan_monthly_files(spark, land, "yellow", [(2021, 1), (2021, 2)]).orderBy("period_month").collect()
    assert [(r.file_name, r.records) for r in rows] == [("yellow_tripdata_2021-01.csv.gz", 3),
                                                        ("yellow_tripdata_2021-02.csv.gz", 0)]
    with pytest.raises(AnalysisException):
        scan_monthly_files(spark, land, "yellow", [(2021, 3)]).collect()


def test_command_line_validate(spark, scratch, capsys):
    path = write_text(os.path.join(scratch, "yellow_tripdata_2021-01.csv.gz"), HEADER + "\n" + ROW + "\n", gz=True)
    assert main(["validate", path]) == 0
    assert "yellow_tripdata_2021-01.csv.gz" in capsys.readouterr().out


def test_create_if_absent_keeps_rows_and_replace_drops_them(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    tables.replace_table(df, name, os.path.join(scratch, "t"))
    assert not tables.create_if_absent(spark, name, df.schema, os.path.join(scratch, "other"))
    tables.append(df, name)
    assert spark.table(name).count() == 2
    tables.replace_table(spark.createDataFrame([("x",)], "w string"), name, os.path.join(scratch, "t"))
    assert spark.table(name).columns == ["w"] and spark.table(name).count() == 1


def test_table_ddl_keeps_names_and_types(spark):
    from faregrid.schemas import EMPLOYEE_TABLE_SCHEMA
    ddl = tables.table_ddl("employees", EMPLOYEE_TABLE_SCHEMA)
    assert "`serial_number` DECIMAL(38,0) NOT NULL" in ddl and "`company_name` STRING" in ddl
    name = f"ddl_{uuid.uuid4().hex[:8]}"
    spark.sql(tables.table_ddl(name, YELLOW.keyed_table_schema()))
    assert spark.table(name).schema.simpleString() == YELLOW.keyed_table_schema().simpleString()


def test_bulk_load_reports_chunks_from_observed_rows(spark, scratch):
    from faregrid.plans import loads
    lines = [HEADER] + [ROW] * 7
    path = write_text(os.path.join(scratch, "yellow_tripdata_2021-01.csv.gz"), "\n".join(lines) + "\n", gz=True)
    name = f"bulk_{uuid.uuid4().hex[:8]}"
    report = loads.load_replace_csv(spark, path, name, os.path.join(scratch, "b"), chunk_rows=3).collect()
    assert sorted((r.chunk, r.rows) for r in report) == [(0, 3), (1, 3), (2, 1)]
    assert sorted(r["index"] for r in spark.table(name).collect()) == list(range(7))


def test_command_line_question_writes_parquet(spark, data_dir, scratch):
    out = os.path.join(scratch, "answer")
    assert main(["question", "top-pickup-zone", "--tables", os.path.join(data_dir, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["Zone", "zone_amount"]


def test_command_line_keyed_load_twice_adds_nothing(spark, scratch):
    land = os.path.join(scratch, "land")
    write_text(os.path.join(land, "yellow_tripdata_2021-01.csv.gz"), HEADER + "\n" + ROW + "\n" + ROW + "\n", gz=True)
    write_text(os.path.join(land, "yellow_tripdata_2021-02.csv.gz"), HEADER + "\n" + ROW + "\n", gz=True)
    table = f"cli_{uuid.uuid4().hex[:8]}"
    args = ["load-monthly", "--landing", land, "--period", "2021-01", "--period", "2021-02", "--table", table,
            "--location", os.path.join(scratch, "t"), "--work", os.path.join(scratch, "w")]
    assert main(args) == 0
    assert main(args) == 0
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == 1
    with pytest.raises(ValueError):
        main(["load-monthly", "--landing", land, "--period", "2021-13", "--table", table,
              "--location", os.path.join(scratch, "t")])
