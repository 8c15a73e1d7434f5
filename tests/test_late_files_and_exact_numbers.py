"""Files that land late or twice, months converted apart, and numbers that only look whole."""

from __future__ import annotations

import os
import time
import uuid

import duckdb
import pytest

from faregrid.functions.parse import exact_bigint, whole_number
from faregrid.operators.filters import comparisons
from faregrid.operators.merge import numeric_key_text
from faregrid.plans import conversion, corrections
from faregrid.schemas import GREEN, YELLOW
from faregrid.streaming.landing import start_employee_stream, start_trip_stream
from tests.helpers import rows_of, write_text

DAY = 86_400


def land(path: str, text: str, days_ago: float, gz: bool = False) -> None:
    write_text(path, text, gz=gz)
    os.utime(path, (time.time() - days_ago * DAY,) * 2)


def trip_file(layout, zone: str, fare: str = "8.0") -> str:
    """One made-up trip under the layout's header."""
    given = {"PULocationID": zone, "fare_amount": fare, layout.key_fields[1]: "2021-01-03 10:00:00", layout.key_fields[2]: "2021-01-03 10:09:00"}
    return ",".join(layout.names) + "\n" + ",".join(given.get(n, "") for n in layout.names) + "\n"


def test_trip_stream_reads_late_files_once_and_names_bad_ones(spark, scratch):
    table, folder = f"late_{uuid.uuid4().hex[:8]}", f"{scratch}/land"

    def run():
        start_trip_stream(spark, folder, YELLOW, table, f"{scratch}/t", f"{scratch}/c").awaitTermination()
        spark.catalog.refreshTable(table)
        return sorted(r.PULocationID for r in spark.table(table).collect())

    land(f"{folder}/yellow_tripdata_2021-02.csv.gz", trip_file(YELLOW, "2"), 0, gz=True)
    land(f"{folder}/yellow_tripdata_2021-03.csv.gz", trip_file(YELLOW, "3", fare="abc"), 0, gz=True)
    assert run() == ["2"]
    land(f"{folder}/yellow_tripdata_2021-01.csv.gz", trip_file(YELLOW, "1"), 400, gz=True)
    assert run() == ["1", "2"]
    assert [r.filename for r in spark.table(f"{table}_rejected").collect()] == ["yellow_tripdata_2021-03.csv.gz"]


def test_employee_stream_ignores_an_old_file_published_again(spark, scratch):
    table, folder = f"staff_{uuid.uuid4().hex[:8]}", f"{scratch}/land"
    text = "Serial Number,Company Name,Employee Markme,Description,Leave\n1,A,{},d,{}\n"  # made-up employee

    def run():
        start_employee_stream(spark, folder, table, f"{scratch}/t", f"{scratch}/c", f"{table}_bad").awaitTermination()
        spark.catalog.refreshTable(table)
        return [r.employee_markme for r in spark.table(table).collect()]

    land(f"{folder}/employees_2024-01-01.csv", text.format("old", 1), 60)
    assert run() == ["old"]
    land(f"{folder}/employees_2024-02-01.csv", text.format("new", 2), 20)
    assert run() == ["new"]
    land(f"{folder}/employees_2024-01-01.csv", text.format("old", 1), 0)
    land(f"{folder}/employees_2024-02-02.csv", text.format("newest", 2), 0)
    assert run() == ["newest"]


def test_converting_a_month_keeps_the_others(spark, scratch):
    paths = {}
    for layout, month in ((YELLOW, "01"), (GREEN, "01"), (YELLOW, "02")):
        paths[layout.color, month] = write_text(f"{scratch}/{layout.color}_tripdata_2021-{month}.csv.gz", trip_file(layout, "5"), gz=True)
    january, february = [paths["yellow", "01"], paths["green", "01"]], [paths["yellow", "02"]]
    for files in (january, february, february):
        conversion.convert_trip_files(spark, files, f"{scratch}/out")
    months = {c: sorted(r.period_month for r in conversion.read_converted(spark, f"{scratch}/out", c).collect()) for c in ("yellow", "green")}
    assert months == {"yellow": [1, 2], "green": [1]}


def test_whole_numbers_are_told_exactly(spark):
    texts = ["46", "46.0", "+46.", "46.00000000001", "9" * 38, "1.0E10", "1.5E0", "x", None, "0.0", "-7"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(whole_number("t").alias("w"), numeric_key_text("t").alias("k")).collect()
    assert [None if r.w is None else int(r.w) for r in rows] == [46, 46, 46, None, int("9" * 38), 10**10, None, None, None, 0, -7]
    assert rows[0].k == rows[1].k == rows[2].k != rows[3].k == "46.00000000001"
    for value in ("1.00000000001", 1.00000000001):
        with pytest.raises(Exception, match="lossy or invalid"):
            spark.createDataFrame([(value,)], ["v"]).select(exact_bigint("v")).collect()


def test_comparisons_reach_the_scan(spark, data_dir, capsys):
    trips = spark.read.parquet(os.path.join(data_dir, "sf0.01", "green_trips.parquet"))
    trips.where(comparisons([("trip_distance", "<", 100.0)])).explain(mode="formatted")
    assert "LessThan(trip_distance,100.0)" in capsys.readouterr().out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(corrections.borough_month_revenue, corrections.BOROUGH_MONTH_REVENUE_SQL),
                                      (corrections.repeat_trip_corrections, corrections.REPEAT_TRIP_CORRECTIONS_SQL)])
def test_corrections_match_sql(spark, data_dir, folder, job, sql):
    db = duckdb.connect()
    for name in ("yellow_trips", "green_trips", "zones"):
        db.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{folder}/{name}.parquet'")
    found = job(spark, f"{data_dir}/{folder}")
    expected = db.sql(sql)
    assert found.columns == expected.columns
    assert rows_of(found.collect()) == rows_of(expected.fetchall())
