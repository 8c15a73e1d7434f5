"""Catalog table lifecycle on Parquet.

Tables are external Parquet tables whose location is passed in (a folder on
shared storage), so nothing depends on the session's warehouse folder.
Parquet tables have no in-place ``UPDATE``: a replacement is written to a new
folder and the table is pointed at it, which keeps readers of the old
snapshot consistent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table(spark: SparkSession, name: str, schema: StructType, location: str | None = None) -> None:
    """Create an empty Parquet table with ``schema`` (replacing nothing)."""
    kwargs = {"path": location} if location else {}
    spark.catalog.createTable(name, source="parquet", schema=schema, **kwargs)


def create_if_absent(spark: SparkSession, name: str, schema: StructType, location: str | None = None) -> bool:
    """Create the table when it is missing; an existing table and its rows stay untouched.

    Returns True when the table was created.
    """
    if table_exists(spark, name):
        return False
    create_table(spark, name, schema, location)
    return True


def drop_and_create(spark: SparkSession, name: str, schema: StructType, location: str | None = None) -> None:
    """Drop the table if present and recreate it empty from its declared schema.

    With a ``location`` the new table lives in a fresh folder under it, so no
    file of the dropped table can reappear in the new one.
    """
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    folder = f"{location.rstrip('/')}/table-{uuid.uuid4().hex}" if location else None
    create_table(spark, name, schema, folder)


def replace_table(df: DataFrame, name: str, location: str | None = None) -> str | None:
    """Replace a table's schema and contents with ``df``, whatever it held before.

    With a ``location`` the rows are first written to a new folder under it and
    only then is the table dropped and re-created there, so a failed write
    leaves the old table as it was.  Returns the folder written.
    """
    spark = df.sparkSession
    if not location:
        df.write.format("parquet").mode("overwrite").saveAsTable(name)
        return None
    folder = f"{location.rstrip('/')}/snapshot-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    spark.catalog.createTable(name, source="parquet", path=folder)
    return folder


def create_from_schema(df: DataFrame, name: str, location: str | None = None) -> None:
    """Replace a table with an empty one that has ``df``'s schema."""
    replace_table(df.limit(0), name, location)


def append(df: DataFrame, name: str) -> None:
    """Append rows to an existing table by column name; duplicates are kept.

    A partitioned table receives new files in the partitions of the rows.
    """
    df.select(*df.sparkSession.table(name).columns).write.insertInto(name, overwrite=False)


def reload(df: DataFrame, name: str) -> None:
    """Empty the table (keeping its schema) and load ``df`` into it in one step."""
    df.select(*df.sparkSession.table(name).columns).write.insertInto(name, overwrite=True)


def truncate(spark: SparkSession, name: str) -> None:
    """Remove all rows and keep the schema."""
    spark.sql(f"TRUNCATE TABLE {quote_name(name)}")


def swap_in_snapshot(df: DataFrame, name: str, base_location: str) -> str:
    """Write ``df`` to a new folder under ``base_location`` and point ``name`` at it.

    The previous snapshot folder is left in place for readers that still hold
    it.  Returns the new folder.
    """
    spark = df.sparkSession
    folder = f"{base_location.rstrip('/')}/snapshot-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, source="parquet", path=folder)
    return folder


def table_ddl(name: str, schema: StructType) -> str:
    """``CREATE TABLE`` text for ``schema``, with every name quoted (spaces and case kept)."""
    columns = ",\n".join(f"  `{f.name}` {f.dataType.simpleString().upper()}"
                          + ("" if f.nullable else " NOT NULL") for f in schema.fields)
    return f"CREATE TABLE {quote_name(name)} (\n{columns}\n) USING parquet"
