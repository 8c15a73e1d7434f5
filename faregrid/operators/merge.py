"""Keyed deduplication, insert-if-absent, partial upsert and key checks.

Parquet tables have no primary key, no ``UPDATE`` and no ``MERGE``, so the
keyed semantics are expressed as joins and aggregates:

* first-wins deduplication is ``min(struct(order..., payload...))`` per key, an
  aggregate whose map-side partial step collapses a hot key inside every
  task before the shuffle (a window per key would send all rows of one key to
  one task);
* insert-if-absent is a left anti join against the key column of the target,
  followed by an append, so stored rows never change and a replayed batch adds
  nothing;
* the partial upsert is a full outer join on the key that picks every column
  by which side is present (not by ``coalesce``, so a NULL in the source still
  overwrites).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.functions.parse import whole_number


def first_per_key(df: DataFrame, key: str, order: list[str], payload: list[str] | None = None) -> DataFrame:
    """Keep, per ``key``, the row that is smallest by ``order`` (which must be unique per row).

    Rows whose ``order`` values tie would be resolved by the payload, so pass
    an order that identifies a row (for trips: file name, then position).
    """
    if payload is None:
        payload = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + payload]).alias("__first")
    winners = df.groupBy(key).agg(F.min(packed).alias("__first"))
    return winners.select(key, *[F.col(f"__first.{c}").alias(c) for c in order + payload])


def insert_if_absent(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose key the target lacks (reads only the target's key column)."""
    return batch.join(target.select(key), on=key, how="left_anti")


def upsert_partial(target: DataFrame, source: DataFrame, key: str, update: list[str]) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``.

    A key only in the target stays as it is; a key only in the source is
    inserted as it is; a key in both keeps the target's other columns and takes
    the source's ``update`` columns, NULL included.  Nothing is deleted.
    Both sides must already hold one row per key.
    """
    columns = target.columns
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in columns], F.lit(True).alias("t__present"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in columns], F.lit(True).alias("s__present"))
    joined = t.join(s, F.col(f"t__{key}") == F.col(f"s__{key}"), "full")
    in_source = F.col("s__present").isNotNull()
    in_target = F.col("t__present").isNotNull()

    def pick(c: str) -> Column:
        if c == key:
            return F.coalesce(F.col(f"t__{key}"), F.col(f"s__{key}")).alias(c)
        if c in update:
            return F.when(in_source, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}")).alias(c)
        return F.when(in_target, F.col(f"t__{c}")).otherwise(F.col(f"s__{c}")).alias(c)

    return joined.select(*[pick(c) for c in columns])


def numeric_key_text(c: Column | str) -> Column:
    """Canonical text of a numeric key, so that ``46`` and ``46.0`` compare equal."""
    x = F.col(c) if isinstance(c, str) else c
    text = F.trim(x.cast("string"))
    fraction = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"^(?:\+|(-))?0*", "$1")
    return F.coalesce(whole_number(x).cast("string"), F.when(text.rlike(r"^[+-]?[0-9]*\.[0-9]+$"), fraction), x)


def key_violations(df: DataFrame, key: str, group: list[str] | None = None,
                   key_text: Column | None = None) -> DataFrame:
    """Keys a primary key would reject: NULL keys and keys on more than one row.

    One row per ``group`` and violating key with the number of rows holding
    it; identical repeated rows count as violations too.  ``key_text`` is the
    comparison form of the key (defaults to the key itself).
    """
    group = group or []
    k = key_text if key_text is not None else F.col(key)
    counted = (df.groupBy(*group, k.alias("__key"))
               .agg(F.count(F.lit(1)).alias("occurrences"), F.min(F.col(key)).alias(key)))
    bad = counted.where(F.col("__key").isNull() | (F.col("occurrences") > 1))
    return bad.select(*group, key, "occurrences")
