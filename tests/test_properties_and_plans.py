"""Results do not depend on partitioning or session time zone; plans stay JVM-side."""

from __future__ import annotations

import os
import re

import pytest

from faregrid.plans import trip_questions as tq


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_day_filter_is_pushed_and_zones_broadcast(spark, data_dir, capsys):
    plan = plan_text(tq.green_top_pickup_zone(spark, os.path.join(data_dir, "sf0.01")), capsys)
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2025-11-18T00:00)" in plan
    assert "LessThan(lpep_pickup_datetime,2025-11-19T00:00)" in plan
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,PULocationID:bigint,total_amount:double>" in plan


@pytest.mark.parametrize("fn", [
                                tq.yellow_zone_day_totals, tq.yellow_file_period_quality])
def test_no_python_evaluation(spark, data_dir, capsys, fn):
    plan = plan_text(fn(spark, os.path.join(data_dir, "sf0.01")), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_key_projection_stays_in_whole_stage_codegen(spark, data_dir, capsys):
    from faregrid.functions.keys import trip_key
    from faregrid.schemas import YELLOW
    trips = spark.read.parquet(os.path.join(data_dir, "sf0.01", "yellow_trips.parquet"))
    capsys.readouterr()
    trip_key(trips, YELLOW).select("file_name", "line_no", "unique_row_id").explain()
    plan = capsys.readouterr().out
    assert "*(1) Project" in plan


def test_keyed_run_reads_only_touched_months_of_the_target(spark, scratch, capsys):
    import uuid

    from pyspark.sql import functions as F

    from faregrid.plans import loads
    from faregrid.schemas import YELLOW
    from tests.helpers import write_text

    header = ",".join(YELLOW.names)

    def month_file(month: str) -> str:
        row = f"1,2021-{month}-03 10:00:00,2021-{month}-03 10:20:00,1,2.0,1,N,5,6,1,9.5,0,0,0,0,0,9.5,0"
        return write_text(os.path.join(scratch, "land", f"yellow_tripdata_2021-{month}.csv.gz"),
                          header + "\n" + row + "\n", gz=True)

    table = f"pruned_{uuid.uuid4().hex[:8]}"
    loads.load_keyed_files(spark, [month_file("01"), month_file("02")], YELLOW, table,
                           os.path.join(scratch, "t"), os.path.join(scratch, "w"))
    spark.catalog.refreshTable(table)
    staged = loads.stage_trip_files(spark, [month_file("03")], YELLOW, os.path.join(scratch, "s"))
    fresh = loads.new_keyed_rows(staged.where(~F.col("__bad")), YELLOW, spark.table(table), months=["2021-03"])
    plan = plan_text(fresh, capsys)
    assert re.search(r"PartitionFilters: \[[^\]]*key_month#\d+ (IN \(2021-03\)|= 2021-03)", plan)
    assert "ReadSchema: struct<unique_row_id:string>" in plan
