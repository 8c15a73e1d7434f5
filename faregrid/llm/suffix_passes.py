"""Byte strings that repeat across documents, found by ordering suffixes only as deep as needed.

A radix sort from the most significant digit orders the suffixes of all texts
and stops at the wanted length: suffixes that still share a group there start
with the same string.  The first digit deals the work: every string of that
length holds one 10-byte anchor, picked by its bytes alone, so equal strings
meet in one task whatever documents they stand in.  Neighbouring strings mostly
share their anchor and travel together as one short stretch of text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.columns import Packing, binary, bytes_of, cut, number_at, slices
from faregrid.llm.storage import keep

ANCHOR = 10
#: Cells in which anchors are counted, and the share of all places from which a cell counts as frequent.
CELL_BITS, FREQUENT = 22, 2.0 ** -13
#: Bytes hashed at once, bytes of text in which equal stretches are merged before they travel, strings in one group.
BLOCK, SLICE, GROUP = 1 << 19, 12 << 20, 4_000_000

STRETCHES = "bucket long, known boolean, packed binary"
SPANS = "place long, part int, start int, end int"


def _hashes(data: np.ndarray) -> np.ndarray:
    """A 63-bit hash of the anchor that starts at each byte."""
    eight = number_at(data, "<u8")
    h = eight[:8 - ANCHOR] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += eight[ANCHOR - 8:]
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x9E3779B97F4A7C15)
    return h >> np.uint64(1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return values if span == width else np.minimum(values[:span - width], values[width - span:])


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: ``(text, start, size, anchor's hash, anchor's place in the stretch)``.

    Frequent anchors are picked only where a string has no other.
    """
    places = np.int64((1 << 20) - 1)
    found = []
    edges = np.concatenate([offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1])])
    edges.sort()
    for a in range(0, len(data) - length + 1, BLOCK):
        h = _hashes(data[a:a + BLOCK + length - 1])
        h |= frequent[h >> np.uint64(63 - CELL_BITS)].astype(np.uint64) << np.uint64(63)
        h = h & ~np.uint64(places) | np.arange(len(h), dtype=np.uint64)  # the first of equal anchors counts
        low = _least(h, length - ANCHOR + 1)
        value = low >> np.uint64(20)
        inner = edges[np.searchsorted(edges, a):np.searchsorted(edges, a + len(low))] - a
        starts = np.unique(np.concatenate([[0], np.flatnonzero(value[1:] != value[:-1]) + 1, inner]))
        ends = np.append(starts[1:], len(low))
        found.append((starts + a, ends - starts + length - 1, value[starts], (low[starts] & np.uint64(places)).astype(np.int64) - starts))
    if not found:
        return (np.zeros(0, np.int64),) * 5
    start, size, value, anchor = (np.concatenate(c) for c in zip(*found))
    text = np.searchsorted(offsets, start, "right") - 1
    whole = start + length <= offsets[text + 1]
    return tuple(c[whole] for c in (text, start, size, value, anchor))


def _first_of_equal(texts: pa.Array, place: np.ndarray) -> np.ndarray:
    """Which of ``texts`` also stand at a smaller place."""
    if not len(texts):
        return np.zeros(0, bool)
    code = texts.dictionary_encode().indices.to_numpy()
    first = np.full(code.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, code, place)
    return place > first[code]


def _spans(place: np.ndarray, part: np.ndarray, start: np.ndarray, end: np.ndarray) -> dict:
    """Spans of one document that touch or overlap, joined."""
    order = np.lexsort((start, part, place))
    place, part, start, end = (c[order] for c in (place, part, start, end))
    if len(place):
        new = np.ones(len(place), bool)
        new[1:] = (place[1:] != place[:-1]) | (part[1:] != part[:-1]) | (start[1:] > end[:-1])
        first = np.flatnonzero(new)
        place, part, start, end = place[first], part[first], start[first], np.maximum.reduceat(end, first)
    return {"place": place.astype(np.int64), "part": part.astype(np.int32), "start": start.astype(np.int32), "end": end.astype(np.int32)}


def _deal(batches: Iterator[pa.RecordBatch], length: int, buckets: int, frequent: np.ndarray, sample: bytes) -> Iterator[pa.RecordBatch]:
    """Stretches of the texts for every bucket; of equal ones in a slice only the first travels."""
    packing = Packing(sample)

    def row(bucket: int, known: bool, packed: bytes) -> pa.RecordBatch:
        return pa.record_batch({"bucket": pa.array([int(bucket)], pa.int64()), "known": pa.array([known]), "packed": pa.array([packed], pa.binary())})

    for batch in batches:
        for some in slices(batch, SLICE):
            data, offsets = bytes_of(some["text"])
            text, start, size, value, anchor = _stretches(data, offsets, length, frequent)
            place, part = some["place"].to_numpy()[text], some["part"].to_numpy()[text]
            bucket = (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) * buckets >> 32
            order = np.argsort(value, kind="stable")
            same = value[order][1:] == value[order][:-1]
            again = np.sort(order[np.append(same, False) | np.insert(same, 0, False)])
            gone = np.zeros(len(text), bool)
            gone[again] = _first_of_equal(cut(data, start[again], size[again]), place[again])
            at_text = start - offsets[text]
            known = _spans(place[gone], part[gone], at_text[gone], (at_text + size)[gone])
            if len(known["place"]):
                yield row(bucket[0], True, packing.pack(list(known.values())))
            left = np.flatnonzero(~gone)
            left = left[np.argsort(bucket[left], kind="stable")]
            cuts = np.flatnonzero(np.diff(bucket[left])) + 1
            for some_left in np.split(left, cuts) if len(left) else []:
                numbers = [np.diff(place[some_left], prepend=0), part[some_left], at_text[some_left], anchor[some_left]]
                yield row(bucket[some_left[0]], False, packing.pack(numbers, cut(data, start[some_left], size[some_left])))


def _equal_strings(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``starts`` whose next ``length`` bytes also follow another one of their group, with their final groups.

    Each pass orders the places left by their next four bytes; those that are then alone drop out.
    """
    digits, depth = number_at(data, ">u4"), 0
    while depth < length and len(starts):
        depth = min(depth, length - 4)
        key = group.astype(np.uint64) << np.uint64(32) | digits[starts + depth]
        order = np.argsort(key)
        key, starts = key[order], starts[order]
        group = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        several = np.bincount(group)[group] > 1
        starts, group, depth = starts[several], group[several], depth + 4
    return starts, group


def _compare(table: pa.Table, length: int, sample: bytes) -> pa.Table:
    """Spans of the strings in one bucket that stand in an earlier document."""
    packing, known, held, data = Packing(sample), [], [], []
    for is_known, packed in zip(table["known"].to_pylist(), table["packed"]):
        numbers, text = packing.unpack(packed.as_buffer())
        if is_known:
            known.append(pa.table(_spans(*numbers[:4])))
        else:
            numbers[0] = np.cumsum(numbers[0])
            held.append(numbers)
            data.append(text)
    if held:
        (place, part, at, anchor, size), data = np.concatenate(held, axis=1), np.concatenate(data)
        texts, offsets = binary(data, size), np.concatenate([[0], np.cumsum(size)])
        eight = number_at(data, "<u8")
        low, high = eight[offsets[:-1] + anchor], eight[offsets[:-1] + anchor + ANCHOR - 8]
        order = np.lexsort((high, low))
        group = np.zeros(len(order), np.int64)
        group[order] = np.concatenate([[0], np.cumsum((low[order][1:] != low[order][:-1]) | (high[order][1:] != high[order][:-1]))])
        several = np.flatnonzero(np.bincount(group)[group] > 1)
        gone = np.zeros(len(place), bool)
        gone[several] = _first_of_equal(texts.take(pa.array(several)), place[several])
        known.append(pa.table(_spans(place[gone], part[gone], at[gone], (at + size)[gone])))
        left = several[~gone[several]]
        strings = size[left] - length + 1
        ends = np.cumsum(strings)
        starts = np.repeat(offsets[left] - (ends - strings), strings) + np.arange(ends[-1] if len(ends) else 0)
        starts, found = _equal_strings(data, starts, np.repeat(group[left], strings), length)
        owner = np.searchsorted(offsets, starts, "right") - 1
        first = np.full(found.max() + 1 if len(found) else 0, np.iinfo(np.int64).max)
        np.minimum.at(first, found, place[owner])
        later = place[owner] > first[found]
        owner, starts = owner[later], starts[later]
        start = at[owner] + starts - offsets[owner]
        known.append(pa.table(_spans(place[owner], part[owner], start, start + length)))
    return pa.concat_tables(known)


def _frequent_cells(texts: DataFrame, total: int) -> np.ndarray:
    """Cells that hold more than ``FREQUENT`` of all anchors, found from those frequent in some task's share.

    A task names a cell from half that share on, so none is missed and at most ``2 / FREQUENT`` reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            data, _ = bytes_of(batch["text"])
            for a in range(0, len(data) - ANCHOR + 1, BLOCK << 2):
                cells = _hashes(data[a:a + (BLOCK << 2) + ANCHOR - 1]) >> np.uint64(63 - CELL_BITS)
                counts += np.bincount(cells.astype(np.int64), minlength=len(counts))
        cells = np.flatnonzero(counts > counts.sum() * FREQUENT / 2)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    found = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    frequent = np.zeros(1 << CELL_BITS, bool)
    frequent[[r["cell"] for r in found.where(F.col("n") > total * FREQUENT / 2).collect()]] = True
    return frequent


def _without(text, spans):
    """``text`` without ``spans``, and the spans with those that touch or overlap joined."""
    joined: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    edges = [0, *(edge for span in joined for edge in span), len(text or b"")]
    return {"kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if text else b"",
            "removed": [{"start": start, "end": end} for start, end in joined]}


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with ``kept``, the bytes left of each text, and ``removed``, the byte spans taken out.

    A byte goes if a string of ``length`` bytes over it also starts in a
    document with a smaller ``doc_id``; strings never cross documents and are
    compared as they stand in ``docs``.  Rows without a doc_id come last.  Rows
    that share a doc_id leave each other alone, as do repeats inside one text.
    Null texts count as empty.  Columns of ``docs`` named like the two new ones
    are replaced; all others pass through.
    """
    if length < ANCHOR + 4:
        raise ValueError(f"length must be at least {ANCHOR + 4}")
    last, broadcast = (1 << 63) - 1, docs.sparkSession.sparkContext.broadcast
    text = F.col("row.text").cast("binary")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("place"), F.hash("text").alias("part"))
    # Only rows whose doc_id stands for several texts need their text's hash to tell them apart.
    shared = keep(rows.groupBy("place").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
                  .select("place", F.lit(True).alias("shared")))
    rows = rows.join(shared, "place", "left").withColumn("part", F.when(F.col("shared"), F.col("part")).otherwise(0)).drop("shared")
    texts = rows.select("place", "part", text.alias("text")).where(F.length("text") >= length)
    total = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    buckets, frequent = math.ceil((total + 1) / GROUP), broadcast(_frequent_cells(texts, total))

    # Starts of a few texts, which only help to compress what travels.
    sample = broadcast(b"".join(bytes(r[0]) for r in texts.select(F.substring("text", 1, 4096)).take(64)))
    dealt = texts.mapInArrow(lambda batches: _deal(batches, length, buckets, frequent.value, sample.value), STRETCHES)
    spans = dealt.groupBy("bucket").applyInArrow(lambda table: _compare(table, length, sample.value), SPANS)
    removed = spans.groupBy("place", "part").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    without = F.udf(_without, "struct<kept binary, removed array<struct<start int, end int>>>", useArrow=True)
    out = rows.join(removed, ["place", "part"], "left").withColumn("out", without(F.when(F.col("spans").isNotNull(), text), "spans"))
    return out.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in ("kept", "removed")],
                      F.when(F.col("spans").isNull(), F.coalesce(text, F.lit(b""))).otherwise(F.col("out.kept")).alias("kept"),
                      F.col("out.removed").alias("removed"))
