"""Record layouts of the trip, zone and employee files.

One ``TripLayout`` per taxi colour describes the columns of a monthly file in
file order, with two typings:

* the *keyed* typing used by the idempotent monthly load, which keeps vendor,
  rate-code and location ids as text because the trip key hashes that text;
* the *bulk* typing used by the replace-style loads, which reads ids and counts
  as 64-bit integers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TYPE_NAMES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
    "decimal(38,0)": DecimalType(38, 0),
}


def spark_type(name: str) -> DataType:
    return TYPE_NAMES[name]


@dataclass(frozen=True)
class TripLayout:
    """Columns of one colour's monthly trip file, in file order.

    ``columns`` holds ``(name, keyed_type, bulk_type)`` triples.
    """

    color: str
    columns: tuple[tuple[str, str, str], ...]

    @property
    def prefix(self) -> str:
        return "tpep" if self.color == "yellow" else "lpep"

    @property
    def pickup(self) -> str:
        return f"{self.prefix}_pickup_datetime"

    @property
    def dropoff(self) -> str:
        return f"{self.prefix}_dropoff_datetime"

    @property
    def names(self) -> list[str]:
        return [c[0] for c in self.columns]

    @property
    def key_fields(self) -> list[str]:
        """Fields hashed into ``unique_row_id``, in hashing order."""
        return ["VendorID", self.pickup, self.dropoff, "PULocationID",
                "DOLocationID", "fare_amount", "trip_distance"]

    def keyed_types(self) -> dict[str, str]:
        return {n: k for n, k, _ in self.columns}

    def bulk_types(self) -> dict[str, str]:
        return {n: b for n, _, b in self.columns}

    def keyed_schema(self) -> StructType:
        return StructType([StructField(n, spark_type(k), True) for n, k, _ in self.columns])

    def bulk_schema(self) -> StructType:
        return StructType([StructField(n, spark_type(b), True) for n, _, b in self.columns])

    def text_schema(self) -> StructType:
        return StructType([StructField(n, StringType(), True) for n in self.names])

    def keyed_table_schema(self) -> StructType:
        """Schema of the keyed trip table: key and file name first."""
        return StructType(
            [StructField("unique_row_id", StringType(), True),
             StructField("filename", StringType(), True)]
            + list(self.keyed_schema().fields)
        )


def _money(*names: str) -> list[tuple[str, str, str]]:
    return [(n, "double", "double") for n in names]


# Yellow monthly file columns, in file order: (name, keyed type, bulk type).
YELLOW = TripLayout(
    color="yellow",
    columns=tuple(
        [
            ("VendorID", "string", "bigint"),
            ("tpep_pickup_datetime", "timestamp_ntz", "timestamp_ntz"),
            ("tpep_dropoff_datetime", "timestamp_ntz", "timestamp_ntz"),
            ("passenger_count", "int", "bigint"),
            ("trip_distance", "double", "double"),
            ("RatecodeID", "string", "bigint"),
            ("store_and_fwd_flag", "string", "string"),
            ("PULocationID", "string", "bigint"),
            ("DOLocationID", "string", "bigint"),
            ("payment_type", "int", "bigint"),
        ]
        + _money("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "total_amount", "congestion_surcharge")
    ),
)

# Green monthly file columns, in file order: (name, keyed type, bulk type).
GREEN = TripLayout(
    color="green",
    columns=tuple(
        [
            ("VendorID", "string", "bigint"),
            ("lpep_pickup_datetime", "timestamp_ntz", "timestamp_ntz"),
            ("lpep_dropoff_datetime", "timestamp_ntz", "timestamp_ntz"),
            ("store_and_fwd_flag", "string", "string"),
            ("RatecodeID", "string", "bigint"),
            ("PULocationID", "string", "bigint"),
            ("DOLocationID", "string", "bigint"),
            ("passenger_count", "int", "bigint"),
            ("trip_distance", "double", "double"),
        ]
        + _money("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "ehail_fee", "improvement_surcharge", "total_amount")
        + [
            ("payment_type", "int", "bigint"),
            ("trip_type", "int", "bigint"),
            ("congestion_surcharge", "double", "double"),
        ]
    ),
)

LAYOUTS = {"yellow": YELLOW, "green": GREEN}


def layout_for(color: str) -> TripLayout:
    if color not in LAYOUTS:
        raise ValueError(f"taxi colour must be one of {sorted(LAYOUTS)}, got {color!r}")
    return LAYOUTS[color]


# Zone lookup columns as published.
ZONE_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]

# Employee file: CSV header names and the column names used in tables.
EMPLOYEE_HEADER = ["Serial Number", "Company Name", "Employee Markme", "Description", "Leave"]
EMPLOYEE_COLUMNS = ["serial_number", "company_name", "employee_markme", "description", "leave_days"]
EMPLOYEE_UPDATE_COLUMNS = ["employee_markme", "description", "leave_days"]

EMPLOYEE_TEXT_SCHEMA = StructType(
    [StructField("serial_number", StringType(), True),
     StructField("company_name", StringType(), True),
     StructField("employee_markme", StringType(), True),
     StructField("description", StringType(), True),
     StructField("leave_days", IntegerType(), True)]
)

EMPLOYEE_TABLE_SCHEMA = StructType(
    [StructField("serial_number", DecimalType(38, 0), False),
     StructField("company_name", StringType(), True),
     StructField("employee_markme", StringType(), True),
     StructField("description", StringType(), True),
     StructField("leave_days", IntegerType(), True)]
)
