"""Near-copies of documents by SimHash fingerprints that meet half-way.

Two fingerprints at most ``2 r`` bits apart have a common variant at most
``r`` bits from both.  Every fingerprint therefore emits all its variants
within ``r`` bits; fingerprints that meet on a variant are near-copies, and all
that meet on one variant are within ``2 r`` bits of each other, so linking each
to the smallest of them keeps them connected without listing their pairs.

A 64-bit fingerprint has 2,081 variants within two bits, and most documents
have no near-copy.  A first pass of the same kind over two thirds of the bits,
where near fingerprints differ less, leaves out the fingerprints that meet no
other; it never leaves out one that has a partner.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.graph import components
from faregrid.llm.storage import keep

SEED = 42
BITS = 64


def fingerprint(text: str | None, words: int = 4) -> int:
    """Signed 64-bit SimHash of the text's word shingles; 0 for a text without words."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(parts) - words + 1)
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(n, BITS)
    counts = np.zeros(BITS, np.int64)
    for k in range(0, n, 255):  # sums of 255 bits fit a byte, which numpy adds fastest
        counts += np.add.reduce(bits[k:k + 255], axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` of every row; ``text_key`` is a hash of the whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.int64())],
                                             names=["doc_id", "text_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, fingerprint long")


def _flips(positions: list[int], radius: int) -> list[int]:
    """Bit masks that flip up to ``radius`` of the positions."""
    return [sum(1 << p for p in c) for r in range(radius + 1) for c in combinations(positions, r)]


def _long(mask: int) -> str:
    """SQL text of a 64-bit mask as a signed long."""
    return f"({mask - (1 << 64) + 1}L - 1L)" if mask >= 1 << 63 else f"{mask}L"


def _spread(prints: DataFrame) -> DataFrame:
    """Fingerprints over all shuffle partitions: a small file of them turns into very many variants."""
    return prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")


def _with_company(prints: DataFrame, distance: int) -> DataFrame:
    """The fingerprints that may have a partner within ``distance``.

    The bits form three blocks.  The block with most differences holds at least
    a third of them, so the other two blocks together hold at most the rest,
    and both fingerprints meet on a variant of those two within half of that.
    """
    blocks = [range(0, 21), range(21, 42), range(42, 64)]
    rest = distance - -(-distance // 3)
    choices = []
    for pair in combinations(blocks, 2):
        positions = [p for block in pair for p in block]
        mask = _long(sum(1 << p for p in positions))
        choices += [f"named_struct('mask', {mask}, 'flip', {_long(flip)})" for flip in _flips(positions, -(-rest // 2))]
    emitted = _spread(prints).select("fingerprint", F.explode(F.expr(f"array({', '.join(choices)})")).alias("c")).select(
        "fingerprint", F.expr("(fingerprint & c.mask) ^ c.flip").alias("variant"))
    meeting = Window.partitionBy("variant")
    return (emitted.select("fingerprint", F.count(F.lit(1)).over(meeting).alias("n"))
            .where("n > 1").select("fingerprint").distinct())


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``distance`` (even) bits apart."""
    if distance % 2 or not 0 <= distance <= 8:
        raise ValueError("distance must be 0, 2, 4, 6 or 8 bits")
    flips = ", ".join(map(_long, _flips(list(range(BITS)), distance // 2)))
    emitted = _spread(keep(_with_company(prints, distance))).select(
        "fingerprint", F.explode(F.expr(f"array({flips})")).alias("flip")).select(
        F.col("fingerprint").alias("a"), F.expr("fingerprint ^ flip").alias("variant"))
    members = F.struct(F.count(F.lit(1)), F.max("a"), F.bit_xor(F.xxhash64("a")), F.sum(F.xxhash64("a") % (1 << 20)))
    # Near fingerprints share many variants; one variant for each set of members gives all links.
    lowest = (emitted.groupBy("variant").agg(F.min("a").alias("b"), F.max("a").alias("most"), members.alias("members"))
              .where("b <> most").groupBy("b", "members").agg(F.min("variant").alias("variant")))
    # Spark sizes the variants by the few fingerprints that they come from, so it must not choose to broadcast them.
    return (emitted.join(lowest.hint("merge"), "variant").where("a <> b").select("a", "b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))


def _rooted(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """Every row's doc_id, text_key and fingerprint, with its group's root fingerprint and smallest doc_id."""
    prints = keep(fingerprints(docs, words))
    distinct = keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(least, "root").drop("first_id"), "fingerprint")


def near_copies(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Group near-copies: ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Needs columns ``doc_id`` and ``text``; others are ignored.  Words are what
    ASCII white space separates, with A-Z in lower case; fewer words than a
    shingle form one shingle.  Null, empty and blank texts have fingerprint
    zero and are linked like any other.  ``component_id`` is the smallest
    doc_id that links reach (null if the whole group has none).  Repeated rows
    stay repeated; an empty table gives no rows.
    """
    return _rooted(docs, words, distance).select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near-copies: its smallest doc_id, then text hash.

    Rows without a doc_id come last in that order.  All columns return.
    """
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    first = keep(_rooted(docs, words, distance).groupBy("root").agg(F.min(order).alias("o"))
                 .select(F.col("o.doc_id").alias("_id"), F.col("o.text_key").alias("_key")).distinct())
    kept = docs.join(first, docs["doc_id"].cast("long").eqNullSafe(first["_id"]) & (F.xxhash64(docs["text"]) == first["_key"]))
    copies = Window.partitionBy(first["_id"], first["_key"]).orderBy(first["_key"])
    number = "_" * (1 + max(map(len, docs.columns)))  # longer than any name that docs has
    return kept.withColumn(number, F.row_number().over(copies)).where(F.col(number) == 1).select(*[docs[c] for c in docs.columns])
