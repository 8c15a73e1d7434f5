"""Trip loads: bulk replace, Parquet + zone lookup, and the keyed monthly load.

The keyed monthly load is idempotent: every trip key is stored once, the row
kept is the first one seen (earliest file, then earliest position), stored
rows never change, and running a file again adds nothing.  One run may carry
many files; it behaves exactly like running them one by one in file-name
order, including the rule that a file holding any bad record loads nothing.

Plan of one keyed run:

1. stage the files' records as text-checked, typed rows in a per-run folder
   (this is the only CSV parse, and it cuts lineage for what follows);
2. count read and bad records per file (one small aggregate) and keep the
   files with no bad record;
3. derive the key, keep the first row per key with a partial-aggregating
   ``min(struct)`` (skew-safe), anti-join against the key column of the
   target -- only its ``key_month`` partitions that the batch touches -- and
   append the new rows to the target;
4. report read / inserted / skipped per file; what a file inserted is the
   difference between its rows in those partitions before and after.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.keys import trip_key
from faregrid.functions.parse import exact_bigint, parse_timestamp_ntz
from faregrid.operators.aggregates import chunks_from_file_counts
from faregrid.operators.merge import first_per_key, insert_if_absent
from faregrid.schemas import YELLOW, TripLayout, layout_for
from faregrid.sinks import tables
from faregrid.sinks.jdbc import write_jdbc
from faregrid.sources.csv import blank_records, read_csv_by_header, read_csv_inferred, read_csv_strict, read_csv_typed
from faregrid.sources.monthly import DEFAULT_YEARS, monthly_paths

CHUNK_ROWS = 100_000


def run_folder(base: str, purpose: str) -> str:
    """A fresh folder for one run's intermediate tables."""
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


# --- bulk loads ----------------------------------------------------------------

def read_bulk_trips(spark: SparkSession, paths: str | Sequence[str], layout: TripLayout = YELLOW,
                    index_column: str | None = "index", file_column: str | None = None) -> DataFrame:
    """Typed CSV read of trip files with the bulk types, numbering records per file."""
    return read_csv_typed(spark, paths, layout.bulk_types(), file_column=file_column,
                          index_column=index_column, keep_undeclared=False)


def load_replace_csv(spark: SparkSession, path: str, table: str, location: str,
                     layout: TripLayout = YELLOW, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Replace ``table`` with one typed monthly file; returns rows loaded per chunk.

    ``index`` is the record's 0-based position in the file and continues
    across chunks.  A missing file or a bad value fails before the table is
    touched.  The rows are counted by an observed metric of the write itself,
    and since positions have no gaps the per-chunk counts follow from that
    total without reading the table again.
    """
    df = read_bulk_trips(spark, path, layout, "index").drop("__file_name")
    loaded = Observation("loaded")
    tables.replace_table(df.observe(loaded, F.count(F.lit(1)).alias("rows")), table, location)
    total = spark.createDataFrame([(path.rsplit("/", 1)[-1], int(loaded.get["rows"]))],
                                  "file_name string, records bigint")
    return chunks_from_file_counts(total, "file_name", "records", chunk_rows)


def load_replace_month(spark: SparkSession, landing_dir: str, table: str, location: str,
                       color: str = "yellow", year: int = 2021, month: int = 1,
                       chunk_rows: int = CHUNK_ROWS, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Validate colour, year and month, then replace ``table`` with that month's file."""
    (path,) = monthly_paths(landing_dir, color, [(year, month)], years)
    return load_replace_csv(spark, path, table, location, layout_for(color), chunk_rows)


def load_month_to_database(spark: SparkSession, landing_dir: str, url: str, table: str, color: str = "yellow",
                           year: int = 2021, month: int = 1, batch_rows: int = CHUNK_ROWS,
                           properties: dict | None = None, years: tuple[int, int] = DEFAULT_YEARS) -> None:
    """Replace a relational database's ``table`` with one typed monthly file, inserted in batches."""
    (path,) = monthly_paths(landing_dir, color, [(year, month)], years)
    write_jdbc(read_bulk_trips(spark, path, layout_for(color)), url, table, "overwrite", batch_rows, properties)


def load_drifted_files(spark: SparkSession, paths: Sequence[str], table: str, location: str, layout: TripLayout = YELLOW,
                       other_names: dict[str, str] | None = None) -> DataFrame:
    """Replace ``table`` with monthly files whose headers differ; returns the table.

    Fields find their columns by header name in any case (``other_names`` adds
    further ones, such as ``{"vendor": "VendorID"}``), so the order of a file's
    columns changes nothing.  An unknown name or a bad value fails the load and
    leaves the table as it was.
    """
    trips = read_csv_by_header(spark, sorted(paths), layout.bulk_types(), other_names=other_names)
    tables.replace_table(trips, table, location)
    return spark.table(table)


# Green Parquet columns cast to bigint by the trip-and-zone load.
GREEN_BIGINT_COLUMNS = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID",
                        "passenger_count", "payment_type", "trip_type"]


def cast_by_name(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns and pass the others through; integer casts must be exact."""
    out = []
    for c in df.columns:
        t = types.get(c)
        if t is None:
            out.append(F.col(c))
        elif t == "bigint":
            out.append(exact_bigint(F.col(c), c).alias(c))
        elif t == "timestamp_ntz":
            dtype = df.schema[c].dataType.simpleString()
            if dtype == "string":
                out.append(parse_timestamp_ntz(F.col(c), c).alias(c))
            else:
                out.append(F.col(c).cast("timestamp_ntz").alias(c))
        else:
            out.append(F.col(c).cast(t).alias(c))
    return df.select(*out)


def load_trips_and_zones(spark: SparkSession, trips_parquet: str, zones_csv: str,
                         trips_table: str, zones_table: str, location: str,
                         layout_pickup: str = "lpep_pickup_datetime",
                         layout_dropoff: str = "lpep_dropoff_datetime") -> DataFrame:
    """Load a trip Parquet file and the zone CSV as the two queried tables.

    Trips keep the file's own schema, with id and count columns cast exactly
    to bigint and the two times as wall-clock timestamps; ``index`` is the
    record's position in the file.  Zones are read inferring types.
    Returns the trip table.
    """
    raw = spark.read.parquet(trips_parquet)
    trips = raw.select(F.col("_metadata.row_index").cast("bigint").alias("index"), *raw.columns)
    types = {c: "bigint" for c in GREEN_BIGINT_COLUMNS if c in raw.columns}
    types.update({layout_pickup: "timestamp_ntz", layout_dropoff: "timestamp_ntz"})
    trips = cast_by_name(trips, types)
    zones = read_csv_inferred(spark, zones_csv, index_column="index").drop("__file_name")
    tables.replace_table(trips, trips_table, f"{location}/{trips_table}")
    tables.replace_table(zones, zones_table, f"{location}/{zones_table}")
    return spark.table(trips_table)


# --- keyed monthly load ----------------------------------------------------------

@dataclass
class KeyedRun:
    """Outcome of one keyed load run."""

    report: DataFrame          # filename, read, bad_records, first_bad_line, loadable, inserted, skipped
    rejected: list[str]        # files that loaded nothing because of a bad record


# Partition column of keyed tables: the month of the first timestamp in the
# hashed text (pickup, else drop-off).  Equal keys hash equal text, so a key
# can only ever live in one month partition, and a run reads only the months
# its batch touches instead of every stored key.
KEY_MONTH = "key_month"

# Bytes of staged files that one task reads and sorts by key.
READ_BYTES = 32 << 20


def key_month(layout: TripLayout):
    first = F.coalesce(F.col(layout.pickup), F.col(layout.dropoff)).cast("timestamp_ntz")
    return first.cast("string").substr(1, 7)          # wall-clock text, no zone involved


def create_keyed_table(spark: SparkSession, layout: TripLayout, table: str, location: str | None) -> bool:
    """Create the colour's keyed table if it is missing; an existing one is kept as it is.

    The table is partitioned by ``key_month``; its other columns are the key,
    the file name and the file's columns with the keyed types.
    """
    if tables.table_exists(spark, table):
        return False
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in layout.keyed_table_schema().fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {tables.quote_name(table)} ({columns}, `{KEY_MONTH}` string) "
              f"USING parquet PARTITIONED BY (`{KEY_MONTH}`){where}")
    return True


def keyed_columns(layout: TripLayout) -> list[str]:
    """Columns of a keyed table as users see them (without the partition column)."""
    return layout.keyed_table_schema().fieldNames()


def stage_trip_files(spark: SparkSession, paths: Sequence[str], layout: TripLayout, folder: str) -> DataFrame:
    """Strictly parse the files by position and write them to ``folder``; returns the staged rows.

    Staged rows hold ``filename``, ``__rid`` (an id that orders the records
    of a file), the keyed-typed columns and ``__bad``.
    """
    columns = [(n, k) for n, k, _ in layout.columns]
    staged = read_csv_strict(spark, list(paths), columns, file_column="filename", row_id_column="__rid")
    staged.write.mode("errorifexists").option("parquet.block.size", READ_BYTES).parquet(folder)
    return spark.read.parquet(folder)


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Within this block a task reads at most ``READ_BYTES`` of files.

    Finding the first row per key sorts all that a task reads, and sorted rows
    take many times the memory of their compressed columns.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, READ_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def clean_file_records(spark: SparkSession, paths: Sequence[str], layout: TripLayout, work_dir: str) -> DataFrame:
    """Records of the files that hold no bad record and no empty line, typed by position; other files add nothing.

    The files are parsed once, into a run folder under ``work_dir`` that the result reads.
    """
    staged = stage_trip_files(spark, sorted(paths), layout, run_folder(work_dir, f"clean-{layout.color}"))
    refused = staged.where("__bad").select("filename").union(blank_records(spark, paths).select("file_name")).distinct()
    return staged.join(refused, "filename", "left_anti").select("filename", *layout.names)


def file_status(staged: DataFrame, layout: TripLayout | None = None) -> DataFrame:
    """Per file: records read, bad records, first bad position (0-based), loadable.

    With a ``layout`` it also lists the key months of the file's good records,
    so one pass over staging yields both the verdicts and the months to read.
    """
    aggs = [F.count(F.lit(1)).alias("read"),
            F.sum(F.col("__bad").cast("bigint")).alias("bad_records"),
            (F.min(F.when(F.col("__bad"), F.col("__rid"))) - F.min("__rid")).alias("first_bad_position")]
    if layout is not None:
        aggs.append(F.collect_set(F.when(~F.col("__bad"), F.coalesce(key_month(layout), F.lit("")))).alias("months"))
    return (staged.groupBy("filename").agg(*aggs)
            .withColumn("loadable", F.col("bad_records") == 0))


def _in_months(target: DataFrame, months: Sequence[str | None]) -> DataFrame:
    """Rows of the given key months, read from those partitions alone."""
    known = [m for m in months if m is not None]
    keep = F.col(KEY_MONTH).isin(known) if known else F.lit(False)
    return target.where(keep | F.col(KEY_MONTH).isNull() if None in months else keep)


def new_keyed_rows(good: DataFrame, layout: TripLayout, target: DataFrame,
                   order: Sequence[str] = ("filename", "__rid"),
                   months: Sequence[str | None] | None = None) -> DataFrame:
    """Rows to insert: first row per key (by ``order``) whose key the target lacks.

    ``months`` (the key months present in ``good``) restricts the target to
    those partitions, so only their key column is read.
    """
    keyed = trip_key(good, layout).withColumn(KEY_MONTH, key_month(layout))
    payload = [c for c in ["filename"] + layout.names + [KEY_MONTH] if c not in order]
    first = first_per_key(keyed, "unique_row_id", list(order), payload)
    if months is not None:
        target = _in_months(target, months)
    fresh = insert_if_absent(first, target, "unique_row_id")
    return fresh.select(*keyed_columns(layout), KEY_MONTH)


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a run folder this process created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


REPORT_SCHEMA = ("filename string, read bigint, bad_records bigint, first_bad_line bigint, loadable boolean, "
                 "inserted bigint, skipped bigint")


def load_keyed_files(spark: SparkSession, paths: Sequence[str], layout: TripLayout, table: str,
                     location: str | None, work_dir: str) -> KeyedRun:
    """Load monthly files into the colour's keyed table (see the module docstring).

    A file that holds a bad record or an empty line loads nothing.  The run's
    staging folder lives under ``work_dir`` and the run removes it at its end.
    """
    if not paths:
        raise ValueError("no files to load")
    create_keyed_table(spark, layout, table, location)
    run = run_folder(work_dir, f"keyed-{layout.color}")
    staged = stage_trip_files(spark, sorted(paths), layout, f"{run}/staging")
    status = file_status(staged, layout).collect()                         # one row per file of this run
    blank = {r.file_name: r for r in blank_records(spark, paths).collect()}
    good = [r for r in status if r.loadable and r.filename not in blank]
    good_files = [r.filename for r in good]
    months = sorted({m or None for r in good for m in r.months}, key=lambda m: m or "")

    def stored() -> dict[str, int]:
        rows = _in_months(spark.table(table), months).where(F.col("filename").isin(good_files))
        return {r["filename"]: r["count"] for r in rows.groupBy("filename").count().collect()}

    before = stored()
    fresh = new_keyed_rows(staged.where(F.col("filename").isin(good_files)), layout, spark.table(table), months=months)
    # Group new rows by month for the partitioned append: few files per month,
    # while adaptive execution splits a month that holds most of the rows.
    with small_reads(spark):
        tables.append(fresh.hint("rebalance", KEY_MONTH), table)
    after = stored()
    _remove_own_folder(spark, run)
    report = []
    for r in status:
        empty = blank.get(r.filename)
        n = empty.blank_records if empty else 0
        firsts = [r.first_bad_position + 1] if r.bad_records else []
        firsts += [empty.first_blank_line] if empty else []
        inserted = after.get(r.filename, 0) - before.get(r.filename, 0)
        report.append((r.filename, r.read + n, r.bad_records + n, min(firsts, default=None), not firsts,
                       inserted, r.read + n - inserted))
    return KeyedRun(report=spark.createDataFrame(report, REPORT_SCHEMA), rejected=sorted(r[0] for r in report if not r[4]))


def load_months(spark: SparkSession, landing_dir: str, color: str, periods: Sequence[tuple[int, int]],
                table: str, location: str | None, work_dir: str,
                years: tuple[int, int] = DEFAULT_YEARS) -> KeyedRun:
    """Validate colour and periods, then run the keyed load over those months' files."""
    paths = monthly_paths(landing_dir, color, periods, years)
    return load_keyed_files(spark, paths, layout_for(color), table, location, work_dir)


def stage_into_table(spark: SparkSession, path: str, layout: TripLayout, staging_table: str,
                     location: str | None) -> None:
    """Empty the colour's staging table (schema kept) and load one file into it by position.

    Staging has the keyed table's schema; its key and file name stay NULL.
    A file holding a bad record fails and leaves staging as it was.
    """
    tables.create_if_absent(spark, staging_table, layout.keyed_table_schema(), location)
    columns = [(n, k) for n, k, _ in layout.columns]
    rows = read_csv_strict(spark, path, columns, file_column="filename")
    bad = rows.where("__bad").limit(1).count()
    if bad:
        raise ValueError(f"{path} holds a record that does not fit the staging schema")
    typed = rows.select(F.lit(None).cast("string").alias("unique_row_id"),
                        F.lit(None).cast("string").alias("filename"), *layout.names)
    tables.reload(typed, staging_table)
