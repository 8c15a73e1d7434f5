"""Text renderings, hashes and trip keys against independent Python versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from faregrid.functions import coalesce_empty, concat_strict, double_text, md5_hex, timestamp_text
from faregrid.functions.keys import trip_key
from faregrid.schemas import YELLOW


def expected_double_text(x: float | None) -> str | None:
    """Shortest round-trip text in the database's default form."""
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    sign = "-" if math.copysign(1.0, x) < 0 else ""
    if x == 0:
        return sign + "0"
    d = Decimal(repr(abs(x))).normalize()
    _, digits, exp = d.as_tuple()
    digits = "".join(map(str, digits)).rstrip("0") or "0"
    e = len(d.as_tuple().digits) - 1 + exp
    if e < -4 or e >= 15:
        mant = digits[0] + ("." + digits[1:] if len(digits) > 1 else "")
        return f"{sign}{mant}e{'-' if e < 0 else '+'}{abs(e):02d}"
    if e >= 0:
        ip = digits[: e + 1].ljust(e + 1, "0")
        fp = digits[e + 1:]
        return sign + ip + ("." + fp if fp else "")
    return sign + "0." + "0" * (-e - 1) + digits


def test_double_text_matches_shortest_form(spark):
    random.seed(7)
    vals = [8.0, 2.5, -52.0, 0.0, -0.0, 100000.0, 1e-5, 1e15, 1e-4, 123456789012345.0,
            0.1 + 0.2, 9.999999999999998e15, 1e16, 2e17, 1.5e20, float("nan"), float("inf"),
            float("-inf"), None, 10000000.0, 0.001, 1234567.5, -0.5]
    vals += [round(random.uniform(-500, 5000), 2) for _ in range(3000)]
    vals += [v for v in (struct.unpack("d", struct.pack("Q", random.getrandbits(63)))[0] for _ in range(3000))
             if v == 0 or 1e-300 < abs(v) < 1e16]
    vals += [random.uniform(0, 1e16) for _ in range(1000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, x double")
    got = dict(df.select("i", double_text("x").alias("t")).collect())
    bad = [(vals[i], got[i], expected_double_text(vals[i]))
           for i in range(len(vals)) if got[i] != expected_double_text(vals[i])]
    assert not bad, bad[:10]


def test_timestamp_text(spark):
    rows = [(dt.datetime(2021, 1, 1, 0, 30, 10),), (dt.datetime(2021, 1, 1, 0, 30, 10, 500000),),
            (dt.datetime(2021, 3, 14, 2, 30, 0, 123),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(timestamp_text("t")).collect()]
    assert got == ["2021-01-01 00:30:10", "2021-01-01 00:30:10.5", "2021-03-14 02:30:00.000123", None]


def test_md5_concat_coalesce(spark):
    df = spark.createDataFrame([("a", "b"), (None, "b"), ("", None), ("Zoë ", "x")], "a string, b string")
    got = df.select(md5_hex("a"), concat_strict("a", "b"), coalesce_empty("a")).collect()
    assert [r[0] for r in got] == [hashlib.md5(b"a").hexdigest(), None,
                                   "d41d8cd98f00b204e9800998ecf8427e",
                                   hashlib.md5("Zoë ".encode()).hexdigest()]
    assert [r[1] for r in got] == ["ab", None, None, "Zoë x"]
    assert [r[2] for r in got] == ["a", "", "", "Zoë "]


def test_trip_keys_follow_field_text(spark):
    t = dt.datetime
    rows = [
        ("1", t(2021, 1, 1, 0, 30, 10), t(2021, 1, 1, 0, 36, 12), "142", "43", 8.0, 2.1),
        (None, t(2021, 1, 2, 8, 0), t(2021, 1, 2, 8, 10), "74", "75", -52.0, 0.0),
        ("2", t(2021, 1, 3, 9, 0), t(2021, 1, 3, 9, 5), "1", "23", 10.0, 1.0),
        ("2", t(2021, 1, 3, 9, 0), t(2021, 1, 3, 9, 5), "12", "3", 10.0, 1.0),
        (None, None, None, None, None, None, None),
    ]
    schema = ("VendorID string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
              "PULocationID string, DOLocationID string, fare_amount double, trip_distance double")
    df = trip_key(spark.createDataFrame(rows, schema), YELLOW)
    keys = [r[0] for r in df.select("unique_row_id").collect()]
    expected_first = hashlib.md5(b"12021-01-01 00:30:102021-01-01 00:36:12142438" b"2.1").hexdigest()
    assert keys[0] == expected_first
    assert keys[2] == keys[3]
    assert keys[4] == "d41d8cd98f00b204e9800998ecf8427e"
    assert keys[1] == hashlib.md5(b"2021-01-02 08:00:002021-01-02 08:10:007475-520").hexdigest()


def test_key_from_bigint_ids_equals_key_from_text(spark):
    t = dt.datetime(2021, 5, 1, 10, 0)
    a = spark.createDataFrame([(1, t, t, 7, 8, 12.5, 3.0)],
                              "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                              "PULocationID bigint, DOLocationID bigint, fare_amount double, trip_distance double")
    b = a.select(*[F.col(c).cast("string").alias(c) if c in ("VendorID", "PULocationID", "DOLocationID")
                   else F.col(c) for c in a.columns])
    assert trip_key(a, YELLOW).first().unique_row_id == trip_key(b, YELLOW).first().unique_row_id
