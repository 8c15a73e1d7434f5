"""Aggregates over trip tables.

All of them are aggregates with a map-side partial step, so a hot group (one
zone or one day holding a large share of the rows) is reduced inside each task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, alias: str = "count") -> DataFrame:
    """One row with the number of rows; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def sum_by(df: DataFrame, keys: list[Column | str], measure: str, alias: str,
           count_alias: str | None = None) -> DataFrame:
    """Sum ``measure`` per group, skipping NULLs (a group of only NULLs sums to NULL)."""
    aggs = [F.sum(F.col(measure)).alias(alias)]
    if count_alias:
        aggs.insert(0, F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*keys).agg(*aggs)


def min_max(df: DataFrame, column: str, min_alias: str = "min_value",
            max_alias: str = "max_value") -> DataFrame:
    """Global minimum and maximum over non-NULL values."""
    return df.agg(F.min(column).alias(min_alias), F.max(column).alias(max_alias))


def distinct_values(df: DataFrame, column: Column | str, alias: str | None = None) -> DataFrame:
    """Distinct values of one column or expression; NULL is one value."""
    c = F.col(column) if isinstance(column, str) else column
    if alias:
        c = c.alias(alias)
    return df.select(c).distinct()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column; NULLs compare equal."""
    return df.distinct()


_TYPE_NAMES = {"bigint": "bigint", "int": "int", "double": "double", "string": "string",
               "timestamp_ntz": "timestamp_ntz", "timestamp": "timestamp", "date": "date",
               "boolean": "boolean"}


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, type, position, row count and column count.

    The row count is a single distributed count; the column list comes from
    the schema, so nothing but one number crosses to the driver.
    """
    spark = df.sparkSession
    fields = [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(df.schema.fields)]
    columns = spark.createDataFrame(fields, "column_name string, data_type string, position int")
    rows = count_rows(df, "row_count")
    return (columns.crossJoin(F.broadcast(rows))
            .withColumn("column_count", F.lit(len(fields)).cast("int"))
            .select("column_name", "data_type", "position", "row_count", "column_count"))


def rows_per_chunk(df: DataFrame, file_column: str, index_column: str,
                   chunk_size: int = 100_000) -> DataFrame:
    """Records per file and per ``chunk_size``-record chunk of the file."""
    chunk = F.floor(F.col(index_column) / F.lit(chunk_size)).cast("bigint")
    return (df.groupBy(F.col(file_column).alias("file_name"), chunk.alias("chunk"))
            .agg(F.count(F.lit(1)).alias("rows")))


def chunks_from_file_counts(counts: DataFrame, file_column: str, count_column: str,
                            chunk_size: int = 100_000) -> DataFrame:
    """Records per file and chunk, from each file's record count.

    Positions run 0..n-1 without gaps, so every chunk is full except the
    last; one row per file is expanded into its chunks and no record needs a
    position.
    """
    n = F.col(count_column)
    last = F.floor((n - 1) / F.lit(chunk_size)).cast("bigint")
    chunk = F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("chunk")
    exploded = counts.where(n > 0).select(F.col(file_column).alias("file_name"), n.alias("__n"), chunk)
    rows = F.least(F.lit(chunk_size).cast("bigint"), F.col("__n") - F.col("chunk") * F.lit(chunk_size))
    return exploded.select("file_name", "chunk", rows.cast("bigint").alias("rows"))
