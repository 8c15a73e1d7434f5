"""Parsing helpers: missing-value tokens, wall-clock timestamps, guarded casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that the pandas CSV reader treats as missing by default (its
# ``na_values`` list); the typed and inferred CSV reads turn them into NULL.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_DOUBLE_TEXT = r"^(?i)[+-]?(nan|inf|infinity)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing_tokens(c: Column | str) -> Column:
    """Text with the missing-value tokens (and NULL) mapped to NULL."""
    x = _col(c)
    return F.when(x.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(x)


def _parsed_or_fail(x: Column, kind: str, failure: str) -> Column:
    """Text parsed once as ``kind``; non-NULL text that does not fit fails the job."""
    return F.coalesce(x.try_cast(kind), F.when(x.isNotNull(), F.raise_error(F.concat(F.lit(failure), x)).cast(kind)))


def parse_timestamp_ntz(c: Column | str, name: str = "timestamp") -> Column:
    """Parse text as a wall-clock timestamp; invalid non-NULL text fails the job.

    Parsing into ``timestamp_ntz`` involves no time zone, so a time that falls
    in a daylight-saving gap somewhere stays exactly as written.
    """
    return _parsed_or_fail(_col(c), "timestamp_ntz", f"invalid {name} text: ")


def whole_number(c: Column | str) -> Column:
    """The value as decimal(38,0) if it is a whole number of up to 38 digits, else NULL.

    The text decides, so no digit behind the point is rounded away; only texts
    with an exponent, as large doubles have, are judged as doubles.
    """
    text = F.trim(_col(c).cast("string"))
    plain = text.rlike(r"^[+-]?[0-9]+(\.0*)?$")
    double = F.when(text.rlike(r"^[+-]?[0-9.]*[1-9][0-9.]*[eE]"), text.try_cast("double"))
    return (F.when(plain, F.regexp_replace(text, r"\..*$", "").try_cast("decimal(38,0)"))
            .when((double == F.floor(double)) & (double != 0), text.try_cast("decimal(38,0)")))


def common_bigint(text: Column) -> Column:
    """Whole-number text of up to 18 digits, such as ``7`` or ``7.0``, as bigint; NULL for any other text."""
    return F.when(text.rlike(r"^[+-]?[0-9]{1,18}(\.0*)?$"), F.substring_index(text, ".", 1).cast("bigint"))


def exact_bigint(c: Column | str, name: str = "value") -> Column:
    """Cast to bigint, failing the job on a fractional or non-numeric value.

    Accepts integers, whole-number texts such as ``1.0`` and whole-number
    doubles; NULL and NaN become NULL.  A lossy cast such as ``1.5`` raises
    instead of truncating.
    """
    x = _col(c)
    text = x.cast("string")
    plain = text.rlike(r"^[+-]?[0-9]{1,18}$")          # the common case: no decimal arithmetic
    whole = whole_number(text)
    is_nan = text.rlike(SPECIAL_DOUBLE_TEXT) & F.lower(text).contains("nan")
    return (
        F.when(plain, text.cast("bigint"))
        .when(is_nan, F.lit(None).cast("bigint"))
        .when(x.isNotNull() & whole.isNull(),
              F.raise_error(F.concat(F.lit(f"lossy or invalid integer in {name}: "), text)).cast("bigint"))
        .otherwise(whole.cast("bigint"))
    )


def exact_double(c: Column | str, name: str = "value") -> Column:
    """Cast text to double, failing on text that is not a number."""
    return _parsed_or_fail(_col(c), "double", f"invalid number in {name}: ")
