"""Files that come anew replace their earlier version. All trips here are made up."""

from __future__ import annotations

import os

import pytest

from faregrid.plans import loads, republished
from faregrid.schemas import YELLOW
from tests.helpers import write_text


def trip(day: str, fare: str = "8.0", tip: str = "0") -> str:
    times = f"{day} 10:00:00,{day} 10:09:00" if day else ","
    return f"1,{times},1,2.5,1,N,4,5,1,{fare},0,0.5,{tip},0,0.3,12,"


def test_newest_version_of_each_file_counts(spark, scratch):
    table = "latest_" + os.path.basename(scratch).replace("-", "_")

    def load(version: str, files: dict[str, list[str]]):
        paths = [write_text(f"{scratch}/{version}/yellow_tripdata_{month}.csv.gz", "\n".join([",".join(YELLOW.names), *lines]) + "\n", gz=True)
                 for month, lines in files.items()]
        refused = republished.load_latest_files(spark, paths, YELLOW, table, f"{scratch}/{table}", f"{scratch}/work")
        rows = spark.table(table).collect()
        return refused, sorted((r.filename[16:23], str(r.tpep_pickup_datetime)[:10], r.fare_amount, r.tip_amount) for r in rows)

    january = [trip("2024-01-05"), trip("2024-01-05", tip="1"), trip("2023-12-31"), trip(""), trip("2024-01-07", "9.5")]
    february = [trip("2024-01-05", tip="2"), trip("2024-02-01")]
    both = [("2024-01", "2023-12-31", 8.0, 0.0), ("2024-01", "2024-01-05", 8.0, 0.0), ("2024-01", "2024-01-07", 9.5, 0.0),
            ("2024-01", "None", 8.0, 0.0), ("2024-02", "2024-02-01", 8.0, 0.0)]
    assert load("a", {"2024-01": january, "2024-02": february}) == ([], both)
    assert load("a", {"2024-01": january}) == ([], both)
    for bad in (trip("2024-01-32"), ""):
        assert load("b", {"2024-01": [trip("2024-01-09"), bad, trip("2024-01-10")]}) == (["yellow_tripdata_2024-01.csv.gz"], both)
    # The other file's copy of a withdrawn trip comes to light, and months without a trip become empty.
    newest = [("2024-01", "2024-01-07", 9.5, 3.0), ("2024-02", "2024-01-05", 8.0, 2.0), ("2024-02", "2024-02-01", 8.0, 0.0)]
    for _ in range(2):
        assert load("c", {"2024-01": [trip("2024-01-07", "9.5", "3")]}) == ([], newest)
    assert load("d", {"2024-01": []}) == ([], newest[1:])


def test_refuses_tables_without_records_and_two_versions_at_once(spark, scratch):
    table = "keyed_" + os.path.basename(scratch).replace("-", "_")
    path = write_text(f"{scratch}/in/yellow_tripdata_2024-01.csv.gz", ",".join(YELLOW.names) + "\n" + trip("2024-01-05") + "\n", gz=True)
    loads.load_keyed_files(spark, [path], YELLOW, table, f"{scratch}/{table}", f"{scratch}/work")
    with pytest.raises(ValueError, match="not on record"):
        republished.load_latest_files(spark, [path], YELLOW, table, f"{scratch}/{table}", f"{scratch}/work")
    with pytest.raises(ValueError, match="one version"):
        republished.load_latest_files(spark, [path, path], YELLOW, table, f"{scratch}/{table}", f"{scratch}/work")
    assert spark.table(table).count() == 1
