"""Column expressions shared by the readers, loaders and queries."""

from faregrid.functions.keys import trip_key, trip_key_column
from faregrid.functions.parse import (
    MISSING_TOKENS,
    exact_bigint,
    null_missing_tokens,
    parse_timestamp_ntz,
)
from faregrid.functions.text import (
    coalesce_empty,
    concat_strict,
    double_text,
    md5_hex,
    timestamp_text,
)

__all__ = [
    "MISSING_TOKENS",
    "coalesce_empty",
    "concat_strict",
    "double_text",
    "exact_bigint",
    "md5_hex",
    "null_missing_tokens",
    "parse_timestamp_ntz",
    "timestamp_text",
    "trip_key",
    "trip_key_column",
]
