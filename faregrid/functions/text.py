"""Text renderings of timestamps and doubles, hashing and concatenation.

The trip key hashes the *text* of seven fields, so the text must be exactly the
relational database's default output form:

* timestamps as ``YYYY-MM-DD HH:MM:SS`` plus ``.fraction`` without trailing
  zeros when the fraction is non-zero;
* doubles as the shortest decimal that reads back to the same value, with no
  trailing ``.0`` (``8.0`` gives ``8``), switching to exponent form
  (``1e-05``, ``1e+15``) when the decimal exponent is below -4 or at least 15.

All of it is built from Spark SQL functions, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_text(c: ColumnOrName) -> Column:
    """Render a wall-clock timestamp as ``YYYY-MM-DD HH:MM:SS[.f]``.

    Spark renders ``timestamp_ntz`` in exactly this form, with the fraction
    trimmed of trailing zeros; a zoned timestamp is first taken as wall-clock
    time in the session zone.
    """
    return _col(c).cast("timestamp_ntz").cast("string")


def double_text(c: ColumnOrName) -> Column:
    """Render a double as its shortest exact decimal text without ``.0``.

    ``8.0`` -> ``8``, ``2.5`` -> ``2.5``, ``-0.0`` -> ``-0``, ``100000.0`` ->
    ``100000``; decimal exponents below -4 or from 15 up use exponent form
    (``1e-05``, ``1e+15``); NaN and infinities print as ``NaN``, ``Infinity``
    and ``-Infinity``; NULL stays NULL.

    The JVM renders doubles with the shortest round-trip digits (plain for
    1e-3 <= |x| < 1e7, ``d.dddEn`` otherwise), so each magnitude range only
    re-formats that text, which keeps the expression small enough for
    whole-stage code generation.  Exception: for magnitudes of 1e16 and above
    and for subnormals the JVM text can carry one or two digits more than the
    shortest form; those values keep the JVM's digits.
    """
    x = _col(c).cast("double")
    a = F.abs(x)
    jvm = x.cast("string")
    plain = F.when(jvm.endswith(".0"), jvm.substr(F.lit(1), F.length(jvm) - 2)).otherwise(jvm)
    shifted = F.regexp_replace(jvm.cast("decimal(38,22)").cast("string"), r"\.?0+$", "")
    exponent = F.regexp_replace(
        F.regexp_replace(
            F.regexp_replace(F.regexp_replace(jvm, r"\.0E", "E"), r"E(-?)([0-9])$", "E$10$2"),
            r"E([0-9])", "e+$1"),
        "E-", "e-")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .when(x == 0, F.when(jvm.startswith("-"), F.lit("-0")).otherwise(F.lit("0")))
        .when((a >= 1e-3) & (a < 1e7), plain)
        .when((a >= 1e-4) & (a < 1e15), shifted)
        .otherwise(exponent)
    )


def md5_hex(c: ColumnOrName) -> Column:
    """MD5 of the text's UTF-8 bytes as 32 lower-case hex digits; NULL stays NULL."""
    return F.md5(_col(c).cast("string"))


def concat_strict(*cols: ColumnOrName) -> Column:
    """Concatenate with no separator; any NULL part makes the result NULL."""
    return F.concat(*[_col(c) for c in cols])


def coalesce_empty(c: ColumnOrName) -> Column:
    """Replace NULL text with the empty string."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))
