"""Converting landed monthly trip CSV files to partitioned Parquet.

All files of a colour are read in one typed scan (bulk types, bound by header
name) and written as Parquet partitioned by colour, year and month taken from
the file name.  A run replaces the months that it converts and no others, so a
rerun never duplicates rows; readers then prune by partition instead of opening gzip
files, which Spark cannot split.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from faregrid.schemas import LAYOUTS
from faregrid.sources.csv import read_csv_typed
from faregrid.sources.monthly import period_columns

PARTITIONS = ["color", "period_year", "period_month"]


def convert_trip_files(spark: SparkSession, paths: Sequence[str], output: str) -> None:
    """Write every file's records to ``output/color=.../period_year=.../period_month=...``."""
    by_color: dict[str, list[str]] = {}
    for p in paths:
        by_color.setdefault(os.path.basename(p).split("_", 1)[0], []).append(p)
    for color, files in sorted(by_color.items()):
        layout = LAYOUTS[color]
        df = read_csv_typed(spark, files, layout.bulk_types(), file_column="__file", keep_undeclared=False)
        df = df.select(*period_columns("__file"), *layout.names)
        # One task reads each gzip file, i.e. one month: no shuffle is needed,
        # and every file's rows go straight to its partition folder.
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITIONS).parquet(output))


def read_converted(spark: SparkSession, output: str, color: str) -> DataFrame:
    """One colour's converted rows with their partition values (pruned by colour)."""
    layout = LAYOUTS[color]
    df = spark.read.option("basePath", output).parquet(f"{output.rstrip('/')}/color={color}")
    return df.select(*PARTITIONS, *layout.names)
