"""Records and files that don't fit: set apart, refused alone, or matched by name. All input here is made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from faregrid.plans import employees, loads
from faregrid.schemas import YELLOW
from faregrid.sources.csv import read_csv_by_header
from faregrid.streaming import landing
from tests.helpers import rows_of, write_text

GOOD = "1,2024-01-05 10:00:00,2024-01-05 10:09:00.5,1,2.5,1,N,4,5,1,8.0,0,0.5,1e1,0,0.3,12,"
RAW = "file_name string, line_no long, record string"
MIXED = {
    "anything,at all": "header",
    GOOD: None,
    GOOD.replace(",N,", ',"N, ""x""\ny",'): None,
    GOOD.replace("1,2024", "NA,2024", 1): None,
    GOOD + ",": (19, None),
    "": (1, None),
    GOOD.replace("-05 10:00", "-32 10:00").replace(",8.0,", ",x,"): (18, YELLOW.pickup),
    GOOD.replace(",1,2.5", ",1.0,2.5"): (18, "passenger_count"),
    GOOD.replace(",1,2.5", ',"",2.5'): (18, "passenger_count"),
    GOOD.replace(",1,2.5", ",,NaN"): None,
    GOOD.replace(",8.0,", ",N/A,"): (18, "fare_amount"),
}


@pytest.fixture()
def stream_tables(spark, scratch):
    run = os.path.basename(scratch).replace("-", "_")
    names = {"yellow": f"good_yellow_{run}", "green": f"good_green_{run}"}
    return names, f"bad_{run}", f"{scratch}/tables", f"{scratch}/progress"


def held(spark, names, quarantine):
    good = [(r.file_name, r.line_no) for n in names.values() for r in spark.table(n).collect()]
    return sorted(good), sorted((r.file_name, r.line_no, r.record, r.fields, r.bad_column) for r in spark.table(quarantine).collect())


def trip_file(folder, name, columns, header=None, values=None):
    fields = dict(zip(YELLOW.names, GOOD.split(","))) | (values or {})
    return write_text(f"{folder}/{name}", ",".join(header or columns) + "\n" + ",".join(fields[c] for c in columns) + "\n", gz=True)


def test_drifted_headers(spark, scratch):
    names = YELLOW.names
    files = [trip_file(scratch, "a.csv.gz", names), trip_file(scratch, "b.csv.gz", names[::-1]),
             trip_file(scratch, "c.csv.gz", names[1:], [n.upper() for n in names[1:]]),
             trip_file(scratch, "d.csv.gz", names, ["Vendor", *names[1:]])]
    table, place = "drifted_headers", f"{scratch}/table"
    loaded = loads.load_drifted_files(spark, files, table, place, other_names={"vendor": "VendorID"})
    rows = {r.filename[0]: tuple(r)[1:] for r in loaded.collect()}
    assert loaded.columns == ["filename", *names] and rows["a"] == rows["b"] == rows["d"] and rows["a"][0] == 1
    assert rows["c"] == (None, *rows["a"][1:])
    faulty = [trip_file(scratch, "e.csv.gz", names, ["Vendor", *names[1:]]), trip_file(scratch, "f.csv.gz", names, [names[1], *names[1:]]),
              trip_file(scratch, "g.csv.gz", names, values={"PULocationID": "1.5"})]
    for path in faulty:
        with pytest.raises(Exception, match="match no column|twice|PULocationID"):
            loads.load_drifted_files(spark, [files[0], path], table, place)
        assert {r.filename[0]: tuple(r)[1:] for r in spark.table(table).collect()} == rows
    with pytest.raises(ValueError, match="no files"):
        read_csv_by_header(spark, [], YELLOW.bulk_types())


def test_files_with_a_bad_record_or_an_empty_line_add_nothing(spark, scratch):
    texts = {"good": f"h\n{GOOD}\n{GOOD}\n", "empty_line": f"h\n{GOOD}\n\n{GOOD}\n", "bad": f"h\n{GOOD}\n{GOOD},\n", "header_only": "h\n"}
    paths = [write_text(f"{scratch}/{name}.csv.gz", text, gz=True) for name, text in texts.items()]
    loaded = loads.clean_file_records(spark, paths, YELLOW, f"{scratch}/work")
    assert [r.filename for r in loaded.collect()] == ["good.csv.gz"] * 2


HEADER = "Serial Number,Company Name,Employee Markme,Description,Leave\n"
DAYS = {"employees_2024-01-01.csv": "1,Acme,Ann,x,5\n2,Acme,Bob,x,6\n", "employees_2024-01-02.csv": "1,Acme,Ann,y,many\n",
        "employees_2024-01-03.csv": "1,Acme,Ann\n", "employees_2024-01-04.csv": "2,Other,Bob,z,7\n"}


@pytest.mark.parametrize("streamed", [False, True])
def test_malformed_employee_files_are_refused_alone(spark, scratch, streamed):
    paths = [write_text(f"{scratch}/landing/{name}", HEADER + text) for name, text in DAYS.items()]
    table, refused = f"staff_{streamed}", f"refused_{streamed}"
    if streamed:
        landing.start_employee_stream(spark, f"{scratch}/landing", table, f"{scratch}/staff", f"{scratch}/progress", refused).awaitTermination()
        spark.catalog.refreshTable(table)
        names = [r.file_name for r in spark.table(refused).where(F.col("malformed_records") == 1).collect()]
    else:
        names = employees.upsert_employee_files(spark, paths, table, f"{scratch}/staff").rejected
    assert sorted(names) == sorted(DAYS)[1:3]
    assert rows_of(spark.table(table).collect()) == [("1", "Acme", "Ann", "x", 5), ("2", "Acme", "Bob", "z", 7)]
