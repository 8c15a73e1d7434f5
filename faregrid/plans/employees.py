"""Employee table jobs: key checks, partial upserts and the daily-file load.

The employees table is keyed by ``serial_number`` (a whole number).  A daily
file is applied as one unit: a file with a NULL key, a key that is not a whole
number, a key on two rows (even identical ones) or a record that does not fit
the five fields is rejected whole, and the other files still apply.
Otherwise a new key is inserted and a known key takes the file's
``employee_markme``, ``description`` and ``leave_days`` (NULL included) while
keeping its ``company_name``.  Rows are never deleted.

Applying many files in one run is a single fold per key instead of one merge
per file: the company comes from the key's first appearance (the stored table,
else the earliest accepted file) and the updated columns from the latest
accepted file that holds the key.  Both are ``min``/``max`` over structs, hash
aggregates that pre-reduce inside each task, so a key present in every file
costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregrid.functions.parse import whole_number
from faregrid.operators.merge import key_violations, numeric_key_text, upsert_partial
from faregrid.schemas import (
    EMPLOYEE_COLUMNS,
    EMPLOYEE_HEADER,
    EMPLOYEE_TABLE_SCHEMA,
    EMPLOYEE_UPDATE_COLUMNS,
)
from faregrid.sinks import tables
from faregrid.sources.csv import read_csv_quoted
from faregrid.sources.tables import read_table

KEY = "serial_number"
LEAVE_TYPE = {"leave_days": "int"}
#: Marks staged records that do not fit the five fields.
MALFORMED = "malformed"


def typed_employees(rows: DataFrame) -> DataFrame:
    """Employee rows with the table's types (key as decimal(38,0))."""
    return rows.select(whole_number(KEY).alias(KEY), *EMPLOYEE_COLUMNS[1:])


def read_employee_files(spark: SparkSession, paths: str | Sequence[str], malformed_column: str | None = None) -> DataFrame:
    """Read daily employee CSV files as they stand: file name and the five fields.

    Keys are unique within an accepted file, so applying files needs only
    their names for order, not record positions.  A record that does not fit
    fails the read or, with ``malformed_column``, is marked there.
    """
    return read_csv_quoted(spark, paths, EMPLOYEE_HEADER, EMPLOYEE_COLUMNS, LEAVE_TYPE,
                           file_column="file_name", malformed_column=malformed_column)


def key_problems(rows: DataFrame, file_column: str = "file_name") -> DataFrame:
    """Per file and violating key: NULL keys and keys on more than one row (compared as numbers)."""
    return key_violations(rows, KEY, [file_column], numeric_key_text(KEY))


def file_verdicts(rows: DataFrame, file_column: str = "file_name") -> DataFrame:
    """Per file: rows, NULL keys, keys that are not whole numbers, repeated keys, malformed records, accepted."""
    malformed = F.count_if(MALFORMED) if MALFORMED in rows.columns else F.lit(0).cast("long")
    per_key = (rows.groupBy(file_column, whole_number(KEY).alias("__k"), F.col(KEY).isNull().alias("__null"))
               .agg(F.count(F.lit(1)).alias("__n"), malformed.alias("__malformed")))
    per_file = per_key.groupBy(file_column).agg(
        F.sum("__n").alias("rows"),
        F.sum(F.when(F.col("__null"), F.col("__n")).otherwise(0)).alias("null_keys"),
        F.sum(F.when(~F.col("__null") & F.col("__k").isNull(), F.col("__n")).otherwise(0)).alias("bad_keys"),
        F.sum(F.when(F.col("__k").isNotNull() & (F.col("__n") > 1), 1).otherwise(0)).alias("repeated_keys"),
        F.sum("__malformed").alias("malformed_records"))
    return per_file.withColumn("accepted", (F.col("null_keys") == 0) & (F.col("bad_keys") == 0)
                               & (F.col("repeated_keys") == 0) & (F.col("malformed_records") == 0))


def fold_files(target: DataFrame | None, rows: DataFrame, file_column: str = "file_name") -> DataFrame:
    """Apply accepted file rows, in file-name order, to ``target`` (one row per key)."""
    staged = rows.select(F.lit(1).alias("__src"), F.col(file_column).alias("__file"),
                         whole_number(KEY).alias(KEY), *EMPLOYEE_COLUMNS[1:])
    if target is not None:
        stored = target.select(F.lit(0).alias("__src"), F.lit("").alias("__file"),
                               F.col(KEY).cast("decimal(38,0)").alias(KEY), *EMPLOYEE_COLUMNS[1:])
        staged = stored.unionByName(staged)
    first = F.min(F.struct("__src", "__file", "company_name")).alias("__first")
    last = F.max(F.struct("__src", "__file", *EMPLOYEE_UPDATE_COLUMNS)).alias("__last")
    folded = staged.groupBy(KEY).agg(first, last)
    return folded.select(KEY, F.col("__first.company_name").alias("company_name"),
                         *[F.col(f"__last.{c}").alias(c) for c in EMPLOYEE_UPDATE_COLUMNS])


@dataclass
class EmployeeRun:
    verdicts: DataFrame      # per file: rows, null_keys, bad_keys, repeated_keys, malformed_records, accepted
    rejected: list[str]


def upsert_employee_files(spark: SparkSession, paths: Sequence[str], table: str, location: str,
                          staging_table: str | None = None) -> EmployeeRun:
    """Apply daily employee files to ``table`` (created if absent) in file-name order.

    The run's rows are staged first (staging is dropped and recreated per
    run), rejected files are reported and skipped, and the new table state is
    written as a fresh snapshot that the table is then pointed at.
    """
    tables.create_if_absent(spark, table, EMPLOYEE_TABLE_SCHEMA, f"{location}/initial")
    staging_table = staging_table or f"{table}_staging"
    rows = read_employee_files(spark, sorted(paths), MALFORMED)
    tables.replace_table(rows, staging_table, f"{location}/staging")
    staged = spark.table(staging_table)
    verdicts = file_verdicts(staged)
    decided = verdicts.select("file_name", "accepted").collect()   # one row per file of this run
    accepted = [r.file_name for r in decided if r.accepted]
    rejected = sorted(r.file_name for r in decided if not r.accepted)
    if accepted:
        new_state = fold_files(spark.table(table), staged.where(F.col("file_name").isin(accepted)))
        tables.swap_in_snapshot(new_state.select(*EMPLOYEE_COLUMNS), table, location)
    return EmployeeRun(verdicts=verdicts, rejected=rejected)

def employee_history(rows: DataFrame) -> DataFrame:
    """Every version of each employee's details with the dates between which it held.

    Files are judged as in the upsert: a file with a NULL, fractional or repeated
    key is left out whole (``file_verdicts`` names those).  A version begins with
    the file that brings other details and ends with the one that changes them;
    the company stays as first given.  The versions without an end are the
    employees table that the upserts leave.
    """
    accepted = file_verdicts(rows).where("accepted").select("file_name")
    staged = rows.join(accepted, "file_name").select(
        whole_number(KEY).alias(KEY), F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1).cast("date").alias("valid_from"),
        "company_name", F.struct(*EMPLOYEE_UPDATE_COLUMNS).alias("details"))
    in_order = Window.partitionBy(KEY).orderBy("valid_from")
    versions = staged.select("*", F.first("company_name").over(in_order).alias("company"), F.lag("details").over(in_order).alias("before"))
    changed = versions.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("details")))
    return changed.select(KEY, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
                          F.col("company").alias("company_name"), "details.*")


def stage_employee_file(spark: SparkSession, path: str, staging_table: str, location: str) -> DataFrame:
    """Drop and recreate the staging table from its declared schema, then stage one file.

    The file must hold whole, non-NULL, unique keys (as a primary key would
    require); otherwise the run fails and staging stays empty.
    """
    tables.drop_and_create(spark, staging_table, EMPLOYEE_TABLE_SCHEMA, f"{location}/{staging_table}")
    rows = read_employee_files(spark, path)
    verdict = file_verdicts(rows).first()
    if verdict is not None and not verdict.accepted:
        raise ValueError(f"{path}: NULL, fractional or repeated serial numbers")
    tables.append(typed_employees(rows), staging_table)
    return spark.table(staging_table)


# --- questions over the stored employee rows --------------------------------------

def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employee_rows")


def employee_key_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key violations per daily file of the stored employee rows."""
    return key_problems(_rows(spark, folder))


def stored_employee_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every employee in the stored daily rows."""
    return employee_history(_rows(spark, folder))


def merge_two_days(spark: SparkSession, folder: str, target_file: str = "employees_2024-01-01.csv",
                   source_file: str = "employees_2024-01-02.csv") -> DataFrame:
    """Upsert one day's employees into the previous day's (update columns taken, company kept)."""
    rows = _rows(spark, folder)
    target = typed_employees(rows.where(F.col("file_name") == target_file))
    source = typed_employees(rows.where(F.col("file_name") == source_file))
    return upsert_partial(target, source, KEY, EMPLOYEE_UPDATE_COLUMNS)


def distinct_employee_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct five-field employee records; NULL equals NULL, texts compare exactly."""
    return _rows(spark, folder).select(*EMPLOYEE_COLUMNS).distinct()


def description_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """MD5 of every description's UTF-8 bytes."""
    return _rows(spark, folder).select("file_name", "line_no", F.md5("description").alias("description_md5"))


def company_and_name(spark: SparkSession, folder: str) -> DataFrame:
    """Company name immediately followed by employee name; NULL if either is NULL."""
    return _rows(spark, folder).select("file_name", "line_no",
                                       F.concat("company_name", "employee_markme").alias("joined"))


def description_or_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Description with NULL replaced by the empty string."""
    return _rows(spark, folder).select("file_name", "line_no",
                                       F.coalesce("description", F.lit("")).alias("description"))


# --- expected-result SQL (DuckDB) -------------------------------------------------

DESCRIPTION_HASHES_SQL = "SELECT file_name, line_no, md5(description) AS description_md5 FROM employee_rows"

COMPANY_AND_NAME_SQL = "SELECT file_name, line_no, company_name || employee_markme AS joined FROM employee_rows"

DESCRIPTION_OR_EMPTY_SQL = "SELECT file_name, line_no, coalesce(description, '') AS description FROM employee_rows"

DISTINCT_EMPLOYEE_RECORDS_SQL = """
SELECT DISTINCT serial_number, company_name, employee_markme, description, leave_days FROM employee_rows
"""

EMPLOYEE_KEY_PROBLEMS_SQL = """
WITH k AS (
  SELECT file_name, serial_number,
         CASE WHEN TRY_CAST(serial_number AS DECIMAL(38,10)) IS NULL THEN serial_number
              ELSE CAST(TRY_CAST(serial_number AS DECIMAL(38,10)) AS VARCHAR) END AS k
  FROM employee_rows)
SELECT file_name, min(serial_number) AS serial_number, count(*) AS occurrences
FROM k GROUP BY file_name, k HAVING k IS NULL OR count(*) > 1
"""

MERGE_TWO_DAYS_SQL = """
WITH t AS (SELECT CAST(serial_number AS DECIMAL(38,0)) AS k, * FROM employee_rows
           WHERE file_name = 'employees_2024-01-01.csv'),
     s AS (SELECT CAST(serial_number AS DECIMAL(38,0)) AS k, * FROM employee_rows
           WHERE file_name = 'employees_2024-01-02.csv')
SELECT coalesce(t.k, s.k) AS serial_number,
       CASE WHEN t.k IS NOT NULL THEN t.company_name ELSE s.company_name END AS company_name,
       CASE WHEN s.k IS NOT NULL THEN s.employee_markme ELSE t.employee_markme END AS employee_markme,
       CASE WHEN s.k IS NOT NULL THEN s.description ELSE t.description END AS description,
       CASE WHEN s.k IS NOT NULL THEN s.leave_days ELSE t.leave_days END AS leave_days
FROM t FULL OUTER JOIN s ON t.k = s.k
"""
