"""Reading stored tables: Parquet files in a folder and catalog tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder`` with its own schema."""
    return spark.read.parquet(table_path(folder, name))


def table_scan(spark: SparkSession, qualified_name: str, alias: str | None = None) -> DataFrame:
    """Read a catalog table by (qualified) name, optionally under an alias."""
    df = spark.table(qualified_name)
    return df.alias(alias) if alias else df
