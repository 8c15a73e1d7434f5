"""Strict field checks against a plain-Python validator on generated values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from faregrid.sources.csv import strict_typing

INT = re.compile(r"^[+-]?[0-9]+$")
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(?i:nan|[+-]?inf|[+-]?infinity)$")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$")


def python_ok(value: str | None, kind: str) -> bool:
    if value is None:
        return True
    if kind == "int":
        return bool(INT.match(value)) and -2 ** 31 <= int(value) < 2 ** 31
    if kind == "double":
        return bool(NUM.match(value))
    if not TS.match(value):
        return False
    try:
        dt.datetime.strptime(value[:19].replace("T", " "), "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


# Field texts mixing valid values with the odd ones files carry (made up for the test).
tokens = st.sampled_from(["1", "-3", "+7", "1.0", "1.5", "2147483648", "", " 5", "NA", "N/A", "null", "NaN",
                          "nan", "Infinity", "-inf", "1e5", ".5", "5.", "1d", "0x10", "#N/A",
                          "2021-01-01 00:30:10", "2021-02-30 10:00:00", "2021-01-01T00:30:10.25",
                          "2021-13-01 00:00:00", "2021-01-01 24:00:00", "21-01-01 00:00:00"])
rows = st.lists(st.tuples(st.one_of(st.none(), tokens), st.one_of(st.none(), tokens),
                          st.one_of(st.none(), tokens)), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_strict_checks_match_python(spark, data):
    columns = [("a", "int"), ("b", "double"), ("c", "timestamp_ntz")]
    df = spark.createDataFrame(data, "a string, b string, c string")
    _, bad = strict_typing(columns)
    got = [r[0] for r in df.select(bad.alias("bad")).collect()]
    want = [not all(python_ok(v, k) for v, (_, k) in zip(row, columns)) for row in data]
    assert got == want
