"""CSV readers in the dialects the loads need.

* ``read_csv_typed``   -- header-bound types, missing-value tokens as NULL,
  ``1.0`` accepted in integer columns, lossy casts fail (the bulk load).
* ``read_csv_inferred`` -- every column's type settled by one distributed
  pass over the text after missing-value tokens are removed.
* ``read_csv_strict``  -- fields bound by position, unquoted empty as NULL and
  quoted ``""`` as empty text, every field checked against its declared type;
  rows carry a ``__bad`` flag so a caller can reject whole files.
* ``read_csv_quoted``  -- plain CSV whose quoted fields hold commas, doubled
  quotes and line breaks, every text kept exactly.

Row positions (``with_file_position``) count a file's records in the order of
ids taken at the scan, so they do not depend on how files are split into tasks.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from faregrid.functions.parse import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    SPECIAL_DOUBLE_TEXT,
    common_bigint,
    exact_bigint,
    exact_double,
    null_missing_tokens,
    parse_timestamp_ntz,
)
from faregrid.sinks.storage import stage

# Marker for the reader's NULL token in the strict dialects: an unquoted empty
# field becomes NULL while a quoted "" stays an empty string.
UNUSED_NULL_MARKER = "\u0001"
CORRUPT = "__corrupt_record"


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def with_file_name(df: DataFrame, alias: str = "filename") -> DataFrame:
    """Stamp each row with the base name of the file it was read from."""
    return df.withColumn(alias, F.col("_metadata.file_name"))


def with_file_position(df: DataFrame, file_column: str = "filename", alias: str = "index") -> DataFrame:
    """Add each record's 0-based position within its file.

    ``df`` must come straight from a scan that parses files whole (no filter or
    shuffle before this call), so the ids taken there are consecutive within a
    file.  The scanned rows are staged once with those ids; a record's position
    is its distance from its file's smallest one, however the scan packs files
    into tasks.  Nothing is sorted, and only one row per file is shuffled.
    """
    scanned = stage(df.select("*",
                              F.col("_metadata.file_path").alias("__path"),
                              F.col("_metadata.file_name").alias("__file"),
                              F.monotonically_increasing_id().alias("__rid")), "positions")
    firsts = scanned.groupBy("__path").agg(F.min("__rid").alias("__first"))
    out = scanned.join(firsts, "__path").withColumn(alias, F.col("__rid") - F.col("__first"))
    if file_column and file_column not in df.columns:
        out = out.withColumn(file_column, F.col("__file"))
    return out.drop("__path", "__file", "__rid", "__first")


def blank_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Empty lines where a record should stand, which the CSV parser skips.

    Returns ``(file_name, blank_records, first_blank_line)`` for files that have
    any; the header is line 0 and a record counts as one line.  An empty line
    inside a quoted field belongs to that field.  Only files with an empty
    line are put in order, and only their lines are shuffled.
    """
    lines = spark.read.text(_paths(paths)).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"), "value")
    some = lines.where("value = ''").select("file_name").distinct()
    in_file = Window.partitionBy("file_name").orderBy("block", "rid")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    open_quotes = F.coalesce(F.sum(quotes).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (lines.join(F.broadcast(some), "file_name", "left_semi")
            .withColumn("begins", open_quotes % 2 == 0)
            .withColumn("line", F.sum(F.col("begins").cast("bigint")).over(in_file.rowsBetween(Window.unboundedPreceding, 0)) - 1)
            .where("begins and value = '' and line > 0")
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("blank_records"), F.min("line").alias("first_blank_line")))


def file_headers(spark: SparkSession, paths: Sequence[str], threads: int = 16) -> dict[str, tuple[str, ...]]:
    """The header line of each file (decompressed when needed), read from its first bytes.

    Only the first line of every file is read, through the Hadoop file
    system API, so the cost is a few bytes per file whatever the file size;
    files are peeked from a small thread pool.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first_line(p: str) -> tuple[str, ...]:
        path = jvm.org.apache.hadoop.fs.Path(p)
        stream = path.getFileSystem(conf).open(path)
        try:
            codec = codecs.getCodec(path)
            source = codec.createInputStream(stream) if codec is not None else stream
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(source, "UTF-8"))
            line = reader.readLine() or ""
        finally:
            stream.close()
        return tuple(next(csv.reader([line.lstrip("\ufeff")]), []))

    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(paths)))) as pool:
        return dict(zip(paths, pool.map(first_line, paths)))


def _cast_typed(c: Column, name: str, type_name: str) -> Column:
    if type_name == "bigint":
        # Other texts are judged in a function of their own: generated code that held it for every column would be too long to compile.
        rare = F.transform(F.array(c), lambda text: exact_bigint(null_missing_tokens(text), name))[0]
        return F.coalesce(common_bigint(c), F.when(c.isNotNull(), rare))
    c = null_missing_tokens(c)
    if type_name == "double":
        return exact_double(c, name)
    if type_name == "timestamp_ntz":
        return parse_timestamp_ntz(c, name)
    if type_name == "string":
        return c
    return c.cast(type_name)


def read_csv_typed(spark: SparkSession, paths: str | Sequence[str], types: dict[str, str],
                   *, file_column: str | None = None, index_column: str | None = None,
                   keep_undeclared: bool = True) -> DataFrame:
    """Read CSV files binding ``types`` to columns by header name.

    Empty fields and missing-value tokens (``NA``, ``N/A``, ``null``, ``NaN``,
    ``None``, ``#N/A`` ...) read as NULL, ``1.0`` reads as 1 in a bigint column,
    and a fractional or non-numeric value there fails the job.  Timestamps
    parse as wall-clock ``timestamp_ntz``, so the session zone changes nothing.
    Each file binds by its own header: files are grouped by header line, each
    group is read with its header, and the typed groups are unioned by name.
    """
    files = _paths(paths)
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in file_headers(spark, files).items():
        groups.setdefault(header, []).append(path)
    typed = [_read_typed_group(spark, group, types, file_column, index_column, keep_undeclared)
             for group in groups.values()]
    out = typed[0]
    for other in typed[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def _read_typed_group(spark: SparkSession, paths: list[str], types: dict[str, str],
                      file_column: str | None, index_column: str | None, keep_undeclared: bool) -> DataFrame:
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("enforceSchema", False).option("escape", '"').option("multiLine", True)
           .csv(paths))
    if index_column:
        raw = with_file_position(raw, file_column or "__file_name", index_column)
    elif file_column:
        raw = with_file_name(raw, file_column)
    header = [c for c in raw.columns if c not in (file_column, index_column, "__file_name")]
    missing = [n for n in types if n not in header]
    if missing:
        raise ValueError(f"columns {missing} are not in the CSV header {header}")
    declared = [_cast_typed(F.col(f"`{n}`"), n, t).alias(n) for n, t in types.items()]
    extra = [null_missing_tokens(F.col(f"`{n}`")).alias(n) for n in header
             if n not in types and keep_undeclared]
    lead = [c for c in (file_column, index_column) if c]
    return raw.select(*[F.col(c) for c in lead], *declared, *extra)


def read_csv_by_header(spark: SparkSession, paths: str | Sequence[str], types: dict[str, str], *,
                       other_names: dict[str, str] | None = None, file_column: str = "filename") -> DataFrame:
    """Read CSV files whose headers differ in order, case, names or columns.

    Each file's fields go to the columns of ``types`` by header name in any
    case; ``other_names`` maps further header names to columns.  A column that a
    file lacks is NULL in its rows.  A header name that matches no column, or a
    column named twice, is an error before anything is read.  Values are typed as
    in ``read_csv_typed``.
    """
    known = {n.lower(): n for n in types} | {other.lower(): n for other, n in (other_names or {}).items()}
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in file_headers(spark, _paths(paths)).items():
        if unknown := [h for h in header if h.lower() not in known]:
            raise ValueError(f"{path}: header names {unknown} match no column")
        names = tuple(known[h.lower()] for h in header)
        if len(set(names)) < len(names):
            raise ValueError(f"{path}: the header {list(header)} names a column twice")
        groups.setdefault(names, []).append(path)
    if not groups:
        raise ValueError("no files to read")
    out = None
    for names, files in groups.items():
        raw = (spark.read.schema(StructType([StructField(n, StringType(), True) for n in names]))
               .option("header", True).option("escape", '"').option("multiLine", True).option("mode", "FAILFAST").csv(files))
        typed = with_file_name(raw, file_column).select(file_column, *[
            (_cast_typed(F.col(f"`{n}`"), n, t) if n in names else F.lit(None).cast(t)).alias(n) for n, t in types.items()])
        out = typed if out is None else out.unionByName(typed)
    return out


def _settled_type(values: DataFrame, name: str) -> Column:
    v = F.col(f"`{name}`")
    all_int = F.min(F.when(v.isNull() | v.rlike(INTEGER_TEXT), 1).otherwise(0))
    all_num = F.min(F.when(v.isNull() | v.rlike(DECIMAL_TEXT) | v.rlike(SPECIAL_DOUBLE_TEXT), 1)
                    .otherwise(0))
    return F.when(all_int == 1, F.lit("bigint")).when(all_num == 1, F.lit("double")) \
        .otherwise(F.lit("string")).alias(name)


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str], *,
                      file_column: str | None = None, index_column: str | None = None) -> DataFrame:
    """Read CSV files and infer each column's type after removing missing-value tokens.

    A column whose remaining values are all integers becomes bigint, all
    numbers double, anything else string; texts are kept byte for byte (case,
    trailing spaces, accent encoding).  Type inference is one aggregate over
    the data; only one row of type names reaches the driver.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("escape", '"').option("multiLine", True).csv(_paths(paths)))
    if index_column:
        raw = with_file_position(raw, file_column or "__file_name", index_column)
    elif file_column:
        raw = with_file_name(raw, file_column)
    header = [c for c in raw.columns if c not in (file_column, index_column, "__file_name")]
    cleaned = raw.select(*[c for c in (file_column, index_column) if c],
                         *[null_missing_tokens(F.col(f"`{n}`")).alias(n) for n in header])
    settled = cleaned.agg(*[_settled_type(cleaned, n) for n in header]).first()
    typed = [_cast_typed(F.col(f"`{n}`"), n, settled[n]).alias(n) for n in header]
    return cleaned.select(*[c for c in (file_column, index_column) if c], *typed)


# One pattern per declared type, for strict (database-dialect) validation.
STRICT_TEXT = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf|[+-]?infinity)",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?",
}
_FIELD_SEP = "\u0001"
_NULL_FIELD = "\u0002"


def strict_typing(columns: list[tuple[str, str]]) -> tuple[list[Column], Column]:
    """Typed values and a ``bad`` flag for text columns read in the strict dialect.

    All typed fields of a record are checked by one anchored regular
    expression (NULL is always valid), and a non-NULL text whose typed value
    is NULL -- out of range, or an impossible date such as February 30 --
    is bad as well.  Text columns accept anything.
    """
    typed = [(n, t) for n, t in columns if t in STRICT_TEXT]
    values = [F.col(n).alias(n) if t not in STRICT_TEXT else F.col(n).try_cast(t).alias(n)
              for n, t in columns]
    if not typed:
        return values, F.lit(False)
    pattern = "^" + _FIELD_SEP.join(f"(?:{_NULL_FIELD}|{STRICT_TEXT[t]})" for _, t in typed) + "$"
    text = F.concat_ws(_FIELD_SEP, *[F.coalesce(F.col(n), F.lit(_NULL_FIELD)) for n, _ in typed])
    bad = ~text.rlike(pattern)
    for n, t in typed:
        bad = bad | (F.col(n).isNotNull() & F.col(n).try_cast(t).isNull())
    return values, bad


def read_csv_strict(spark: SparkSession, paths: str | Sequence[str], columns: list[tuple[str, str]],
                    *, file_column: str = "filename", index_column: str | None = None,
                    row_id_column: str | None = None) -> DataFrame:
    """Read CSV strictly by position into ``columns`` ((name, type) in file order).

    The header line is skipped whatever its names.  An unquoted empty field
    is NULL and a quoted ``""`` is an empty string; quoted commas, doubled
    quotes and line breaks stay inside one field; text columns keep tokens
    such as ``NA``.  Each row gets ``__bad``: true when it has the wrong number
    of fields or a value that does not fit its type (integers must be digits
    with an optional sign, doubles decimal or exponent numbers or NaN/Infinity,
    times valid calendar date-times).  Invalid values type as NULL; callers
    reject whole files that hold a bad row.

    ``row_id_column`` adds an id taken at the scan.  Files are parsed whole
    (quoted fields may span lines), so one task reads each file and the ids
    of a file's records are consecutive and in file order: they order records
    without the extra pass that exact positions need.
    """
    text_schema = StructType([StructField(n, StringType(), True) for n, _ in columns]
                             + [StructField(CORRUPT, StringType(), True)])
    raw = (spark.read.schema(text_schema)
           .option("header", True).option("multiLine", True)
           .option("quote", '"').option("escape", '"')
           .option("nullValue", UNUSED_NULL_MARKER)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
           .csv(_paths(paths)))
    if index_column:
        raw = with_file_position(raw, file_column, index_column)
    else:
        raw = with_file_name(raw, file_column)
    values, bad = strict_typing(columns)
    lead = [F.col(c) for c in (file_column, index_column) if c]
    if row_id_column:
        lead.append(F.monotonically_increasing_id().alias(row_id_column))
    return raw.select(*lead, *values, (F.col(CORRUPT).isNotNull() | bad).alias("__bad"))


def read_csv_quoted(spark: SparkSession, paths: str | Sequence[str], header_names: list[str],
                    column_names: list[str], types: dict[str, str] | None = None,
                    *, file_column: str | None = "file_name", index_column: str | None = None,
                    malformed_column: str | None = None) -> DataFrame:
    """Read plain CSV whose quoted fields hold commas, quotes and line breaks.

    Fields bind by position to ``column_names``; every field is read as text
    (unquoted empty -> NULL, ``""`` -> empty text, spaces and case kept) and
    then cast to ``types``.  A record that does not fit fails the read, unless
    ``malformed_column`` names a column that is to mark it.
    """
    types = types or {}
    schema = StructType([StructField(n, StringType(), True) for n in header_names])
    if malformed_column:
        schema = schema.add(CORRUPT, StringType(), True)
    raw = (spark.read.schema(schema).option("header", True).option("multiLine", True)
           .option("quote", '"').option("escape", '"')
           .option("nullValue", UNUSED_NULL_MARKER).option("columnNameOfCorruptRecord", CORRUPT)
           .option("mode", "PERMISSIVE" if malformed_column else "FAILFAST")
           .csv(_paths(paths)))
    if index_column:
        raw = with_file_position(raw, file_column or "__file_name", index_column)
    elif file_column:
        raw = with_file_name(raw, file_column)
    fields = list(zip(header_names, column_names))
    if malformed_column:
        typed, malformed = mark_malformed(fields, types)
        typed.append(malformed.alias(malformed_column))
    else:
        typed = [_cast_or_fail(F.col(f"`{h}`"), n, types.get(n, "string")) for h, n in fields]
    return raw.select(*[c for c in (file_column, index_column) if c], *typed)


def _cast_or_fail(c: Column, name: str, kind: str) -> Column:
    if kind == "string":
        return c.alias(name)
    value = c.try_cast(kind)
    failure = F.raise_error(F.concat(F.lit(f"invalid {kind} in {name}: "), c)).cast(kind)
    return F.when(c.isNotNull() & value.isNull(), failure).otherwise(value).alias(name)


def mark_malformed(fields: list[tuple[str, str]], types: dict[str, str]) -> tuple[list[Column], Column]:
    """Typed values of text fields ``(header name, column name)``, and whether the record does not fit.

    The record's text must stand in the ``CORRUPT`` column if its number of fields is wrong.
    """
    values, malformed = [], F.col(CORRUPT).isNotNull()
    for h, n in fields:
        text = F.col(f"`{h}`")
        value = text if types.get(n, "string") == "string" else text.try_cast(types[n])
        values.append(value.alias(n))
        malformed = malformed | (text.isNotNull() & value.isNull())
    return values, malformed
