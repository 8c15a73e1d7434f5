"""Structured Streaming over a landing folder.

Trip stream: every micro-batch holds the records of files that have landed
since the last batch.  It keys them, keeps the first row per key in landing
order (file modification time, then file name, then position) and appends the
rows whose key the target lacks.  The target table is the only state -- no
watermark, since a repeated trip may arrive in any later file -- and the anti
join makes a replayed batch harmless.  Progress lives in a checkpoint, so a
restart reads only files it has not seen; a file republished under a name
already seen is not read again, and one that lands with an old modification
time is not skipped.  Files that hold a bad record are recorded with their counts.

Employee stream: every micro-batch applies its files in name order with the
same per-file rejection and upsert rules as the batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from faregrid.plans import employees as emp
from faregrid.plans.loads import KEY_MONTH, create_keyed_table, file_status, new_keyed_rows
from faregrid.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_HEADER, EMPLOYEE_TABLE_SCHEMA, TripLayout
from faregrid.sinks import tables
from faregrid.sinks.storage import stage
from faregrid.sources.csv import CORRUPT, UNUSED_NULL_MARKER, mark_malformed, strict_typing


# Spark forgets files that are this much older than the newest one: it skips
# them if they land late and reads them again if they are published again.
MAX_FILE_AGE = "36500d"


def _record_rejected(report: DataFrame, table: str, location: str) -> None:
    """Append the files of ``report`` that ``table`` does not name yet."""
    session = report.sparkSession
    if tables.table_exists(session, table):
        tables.append(report.join(session.table(table).select(report.columns[0]), report.columns[0], "left_anti"), table)
    else:
        tables.replace_table(report, table, location)


def _trip_stream(spark: SparkSession, landing: str, layout: TripLayout, max_files: int | None) -> DataFrame:
    columns = [(n, k) for n, k, _ in layout.columns]
    schema = StructType([StructField(n, StringType(), True) for n, _ in columns]
                        + [StructField(CORRUPT, StringType(), True)])
    reader = (spark.readStream.schema(schema).option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"').option("nullValue", UNUSED_NULL_MARKER)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
              .option("maxFileAge", MAX_FILE_AGE)
              .option("pathGlobFilter", f"{layout.color}_tripdata_*.csv*"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    raw = reader.csv(landing)
    values, bad = strict_typing(columns)
    return raw.select(
        F.col("_metadata.file_name").alias("filename"),
        F.col("_metadata.file_modification_time").alias("__landed"),
        *values,
        (F.col(CORRUPT).isNotNull() | bad).alias("__bad"))


def start_trip_stream(spark: SparkSession, landing: str, layout: TripLayout, table: str,
                      location: str, checkpoint: str, max_files: int | None = 64,
                      rejected_table: str | None = None):
    """Start the keyed trip stream; it processes what has landed and then stops.

    ``max_files`` bounds the files per micro-batch, so a backlog of months is
    worked off in batches of predictable size (``None`` takes all at once).
    Files with a bad record add nothing and are named in ``rejected_table``
    (by default the table's name with ``_rejected``).
    """
    create_keyed_table(spark, layout, table, location)
    stream = _trip_stream(spark, landing, layout, max_files)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        session.catalog.refreshTable(table)
        # Ids taken straight over this batch's file scan order the rows of a file; each file is parsed this once.
        batch = stage(batch.withColumn("__rid", F.monotonically_increasing_id()), "trip-batch")
        # Whole files are accepted or rejected, as in the batch load; one pass
        # gives the verdicts and the key months the batch touches.
        verdicts = file_status(batch, layout).select("filename", "loadable", "months").collect()
        good_files = [r.filename for r in verdicts if r.loadable]
        if rejected := [(r.filename, batch_id) for r in verdicts if not r.loadable]:
            _record_rejected(session.createDataFrame(rejected, "filename string, batch_id long"),
                             rejected_table or f"{table}_rejected", f"{location}_rejected")
        months = sorted({m or None for r in verdicts if r.loadable for m in r.months}, key=lambda m: m or "")
        good = batch.where(F.col("filename").isin(good_files) & ~F.col("__bad"))
        fresh = new_keyed_rows(good, layout, session.table(table), ("__landed", "filename", "__rid"),
                               months=months)
        tables.append(fresh.hint("rebalance", KEY_MONTH), table)

    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def start_employee_stream(spark: SparkSession, landing: str, table: str, location: str,
                          checkpoint: str, rejected_table: str, max_files: int | None = 366):
    """Start the employee upsert stream; it processes what has landed and then stops.

    Rejected files are appended to ``rejected_table`` with their counts.
    """
    tables.create_if_absent(spark, table, EMPLOYEE_TABLE_SCHEMA, f"{location}/initial")
    schema = StructType([StructField(h, StringType(), True) for h in [*EMPLOYEE_HEADER, CORRUPT]])
    reader = (spark.readStream.schema(schema).option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"').option("nullValue", UNUSED_NULL_MARKER)
              .option("maxFileAge", MAX_FILE_AGE)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
              .option("pathGlobFilter", "employees_*.csv"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    raw = reader.csv(landing)
    typed, malformed = mark_malformed(list(zip(EMPLOYEE_HEADER, EMPLOYEE_COLUMNS)), emp.LEAVE_TYPE)
    rows = raw.select(F.col("_metadata.file_name").alias("file_name"), *typed, malformed.alias(emp.MALFORMED))

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        session.catalog.refreshTable(table)
        batch = batch.persist()
        verdicts = emp.file_verdicts(batch)
        decided = verdicts.collect()                       # one row per file in this batch
        accepted = [r.file_name for r in decided if r.accepted]
        rejected = [r for r in decided if not r.accepted]
        if rejected:
            report = session.createDataFrame(
                [(r.file_name, batch_id, r.rows, r.null_keys, r.bad_keys, r.repeated_keys, r.malformed_records)
                 for r in rejected],
                "file_name string, batch_id long, rows long, null_keys long, bad_keys long, repeated_keys long, malformed_records long")
            _record_rejected(report, rejected_table, f"{location}/rejected")
        if accepted:
            state = emp.fold_files(session.table(table), batch.where(F.col("file_name").isin(accepted)))
            tables.swap_in_snapshot(state.select(*EMPLOYEE_COLUMNS), table, location)
        batch.unpersist()

    return (rows.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
