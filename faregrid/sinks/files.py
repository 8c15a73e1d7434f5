"""Parquet folder writers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to a Parquet folder, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def write_period_folders(df: DataFrame, base: str, period_column: str = "period") -> None:
    """One Parquet folder per period value (``{base}/{period_column}=YYYY-MM``).

    Written in one job with dynamic partition overwrite, so each period's
    folder is replaced as a whole while other periods stay as they are.
    Every task writes its own files into the folders of the periods it holds
    (a local sort, no shuffle), so a period holding most of the rows is still
    written by many tasks.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(period_column).parquet(base))


def write_partitioned(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write Parquet partitioned by ``columns``, replacing the whole output (no shuffle)."""
    df.write.mode("overwrite").partitionBy(*columns).parquet(path)
