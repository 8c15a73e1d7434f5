"""Keyed trip load that follows republished files: the newest version of each file counts.

The plain keyed load never changes a stored row, so a trip that a new version
withdraws or corrects would stay at its first version.  Here every file's
accepted records are kept beside the keyed table, one partition per file.
When a file comes anew, the key months that its old or new version touches are
worked out again from those records; other months are neither read nor written.

The keyed table is written before the records are.  A run that stops in
between leaves the old version on record, so running it again repairs all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.keys import trip_key
from faregrid.operators.merge import first_per_key
from faregrid.plans import loads
from faregrid.schemas import TripLayout
from faregrid.sinks import tables
from faregrid.sources.csv import blank_records

POSITION = "position"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"          # Spark's folder name for a NULL partition value


def records_table(table: str) -> str:
    """Name of the table that keeps the accepted records behind a keyed table."""
    return f"{table}_records"


def _create_tables(spark: SparkSession, layout: TripLayout, table: str, location: str) -> None:
    records = records_table(table)
    if tables.table_exists(spark, records):
        return
    if tables.table_exists(spark, table) and not spark.table(table).isEmpty():
        raise ValueError(f"{table} holds trips whose files are not on record; load its files into a new table")
    loads.create_keyed_table(spark, layout, table, location)
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in layout.keyed_table_schema().fields if f.name != "filename"]
    columns += [f"`{POSITION}` bigint", f"`{loads.KEY_MONTH}` string", "`filename` string"]
    spark.sql(f"CREATE TABLE {tables.quote_name(records)} ({', '.join(columns)}) USING parquet "
              f"PARTITIONED BY (`filename`) LOCATION '{location.rstrip('/')}_records'")


@contextmanager
def _only_written_partitions(spark: SparkSession) -> Iterator[None]:
    """Within this block an overwrite replaces the partitions that it has rows for and no others."""
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _replace_partitions(rows: DataFrame, table: str, column: str, emptied: Iterable[str | None]) -> None:
    """Overwrite the partitions that ``rows`` fall in, and empty those of the values ``emptied``.

    Every task writes a file for each partition it holds, so ``rows`` should come with few partitions a task.
    """
    spark = rows.sparkSession
    with _only_written_partitions(spark), loads.small_reads(spark):
        tables.reload(rows, table)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(table).schema if f.name != column)
    for value in emptied:
        spark.sql(f"INSERT OVERWRITE TABLE {tables.quote_name(table)} "
                  f"PARTITION (`{column}` = '{NO_VALUE if value is None else value}') SELECT {nothing} WHERE false")


def load_latest_files(spark: SparkSession, paths: Sequence[str], layout: TripLayout, table: str,
                      location: str, work_dir: str) -> list[str]:
    """Load monthly files into ``table``, each in place of its earlier version; returns the names of refused files.

    Afterwards the table is as if only the newest version of each file had
    ever been loaded: one row per key, from the first file by name, then the
    first record.  A trip that a new version lacks goes unless another file
    holds it.  A file with a bad record or an empty line is refused and its
    earlier version stays.  Loading the same files again changes nothing.
    """
    names = [p.rsplit("/", 1)[-1] for p in paths]
    if not names or len(set(names)) < len(names):
        raise ValueError("give at least one file, and one version of each")
    _create_tables(spark, layout, table, location)
    run = loads.run_folder(work_dir, f"latest-{layout.color}")
    staged = loads.stage_trip_files(spark, sorted(paths), layout, f"{run}/staging")
    status = loads.file_status(staged, layout).collect()                         # one row per file of this run
    refused = {r.filename for r in status if not r.loadable} | {r.file_name for r in blank_records(spark, paths).collect()}
    accepted = sorted(set(names) - refused)
    if accepted:
        stored = spark.table(records_table(table))
        new = (trip_key(staged.where(F.col("filename").isin(accepted)), layout)
               .withColumn(loads.KEY_MONTH, loads.key_month(layout)).withColumnRenamed("__rid", POSITION).select(*stored.columns))
        withdrawn = {r[0] for r in stored.where(F.col("filename").isin(accepted)).select(loads.KEY_MONTH).distinct().collect()}
        arrived = {m or None for r in status if r.filename in accepted for m in r.months}
        others = loads._in_months(stored, list(withdrawn | arrived)).where(~F.col("filename").isin(accepted))
        kept = {r[0] for r in others.select(loads.KEY_MONTH).distinct().collect()}
        first = first_per_key(others.unionByName(new), "unique_row_id", ["filename", POSITION], [*layout.names, loads.KEY_MONTH])
        _replace_partitions(first.drop(POSITION).hint("rebalance", loads.KEY_MONTH), table, loads.KEY_MONTH, withdrawn - arrived - kept)
        # Staged rows lie file by file already: no shuffle is needed.
        _replace_partitions(new, records_table(table), "filename", set(accepted) - {r.filename for r in status})
    loads._remove_own_folder(spark, run)
    return sorted(refused)
