"""Selecting monthly trip files by colour and period.

Files are named ``{colour}_tripdata_{year}-{month:02d}.csv.gz``.  Parameters
are validated before anything is read, and all selected months are read in a
single scan so that Spark spreads them over tasks (one gzip file is one task).
A selected file that is missing fails the read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLORS = ("yellow", "green")
DEFAULT_YEARS = (2019, 2024)
DEFAULT_PERIOD = ("yellow", 2021, 1)
FILE_NAME = re.compile(r"^(yellow|green)_tripdata_(\d{4})-(\d{2})\.csv(\.gz)?$")


def validate_period(color: str, year: int, month: int, years: tuple[int, int] = DEFAULT_YEARS) -> None:
    if color not in COLORS:
        raise ValueError(f"colour must be one of {COLORS}, got {color!r}")
    if not isinstance(year, int) or not years[0] <= year <= years[1]:
        raise ValueError(f"year must be within {years[0]}..{years[1]}, got {year!r}")
    if not isinstance(month, int) or not 1 <= month <= 12:
        raise ValueError(f"month must be 1..12, got {month!r}")


def monthly_file_name(color: str, year: int, month: int, years: tuple[int, int] = DEFAULT_YEARS) -> str:
    validate_period(color, year, month, years)
    return f"{color}_tripdata_{year}-{month:02d}.csv.gz"


def monthly_paths(landing_dir: str, color: str, periods: Iterable[tuple[int, int]],
                  years: tuple[int, int] = DEFAULT_YEARS) -> list[str]:
    """Validated paths of the selected months (validation happens before any read)."""
    names = [monthly_file_name(color, y, m, years) for y, m in periods]
    return [os.path.join(landing_dir, n) for n in names]


def period_of(file_name: str) -> tuple[str, int, int]:
    """(colour, year, month) encoded in a monthly file name."""
    m = FILE_NAME.match(os.path.basename(file_name))
    if not m:
        raise ValueError(f"not a monthly trip file name: {file_name!r}")
    return m.group(1), int(m.group(2)), int(m.group(3))


def period_columns(file_column: str) -> list:
    """Colour, year and month parsed from a file-name column."""
    pattern = r"^(yellow|green)_tripdata_(\d{4})-(\d{2})"
    return [F.regexp_extract(F.col(file_column), pattern, 1).alias("color"),
            F.regexp_extract(F.col(file_column), pattern, 2).cast("int").alias("period_year"),
            F.regexp_extract(F.col(file_column), pattern, 3).cast("int").alias("period_month")]


def scan_monthly_files(spark: SparkSession, landing_dir: str, color: str,
                       periods: Sequence[tuple[int, int]] | None = None,
                       years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """One row per selected period with its file name and number of data records.

    Records are counted by the CSV reader (header excluded, quoted line breaks
    inside one record), grouped by file in one distributed pass.
    """
    if periods is None:
        periods = [(DEFAULT_PERIOD[1], DEFAULT_PERIOD[2])]
    paths = monthly_paths(landing_dir, color, periods, years)
    spark_paths = paths
    counts = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .csv(spark_paths)
              .select(F.col("_metadata.file_name").alias("file_name"))
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("records")))
    selected = spark.createDataFrame(
        [(color, y, m, os.path.basename(p)) for (y, m), p in zip(periods, paths)],
        "color string, period_year int, period_month int, file_name string")
    return (selected.join(counts, "file_name", "left")
            .select("color", "period_year", "period_month", "file_name",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))
