"""Passages that repeat across a corpus, found as runs of consecutive sentences.

Every run of several sentences is hashed and the hashes meet across the whole
corpus.  A run that occurs more than once keeps its first place, in order of
doc_id and position, and the sentences under every later place go.  Of the equal
runs in one slice of the texts only the first travels: the others are later
places whatever the rest of the corpus holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.columns import Packing, binary, bytes_of, slices
from faregrid.llm.storage import keep

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
STOP = np.isin(np.arange(256), list(b".!?"))
#: Words hashed at once, bytes of text in a slice, bytes of text whose runs one group compares.
BLOCK, SLICE, GROUP = 1 << 16, 4 << 20, 24 << 20
FACTOR = 0x9E3779B97F4A7C15

RUNS = "bucket long, known boolean, packed binary"
SPANS = "place long, key long, start int, end int"


def _hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every stretch of ``values``, the same wherever it stands."""
    powers, inverse = (np.cumprod(np.full(len(values) + 1, f, np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    h = (sums[ends] - sums[starts]) * inverse[starts]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ h >> np.uint64(shift)) * np.uint64(factor)
    return h ^ h >> np.uint64(31)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts start and end."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    solid = ~SPACE[data]
    return (np.flatnonzero(solid & (edge[:-1] | ~np.roll(solid, 1))),
            np.flatnonzero(solid & (edge[1:] | ~np.roll(solid, -1))) + 1)


class Sentences:
    """Sentences of lower-case texts, as the words that they start with.

    A sentence ends at ``.``, ``!`` or ``?`` or a line's end.  One of more than
    ``most_words`` words is cut after the word with the smallest hash of each
    ``most_words`` in a row, so its words alone decide, wherever it starts.
    """

    def __init__(self, texts: pa.Array, most_words: int):
        data, offsets = bytes_of(texts)
        starts, ends = _words(data, offsets)
        n = len(starts)
        text = np.searchsorted(offsets, starts, "right") - 1
        self.hashes = np.zeros(n, np.uint64)
        for k in range(0, n, BLOCK):
            a, b = starts[k:k + BLOCK], ends[k:k + BLOCK]
            self.hashes[k:k + BLOCK] = _hashes(data[a[0]:b[-1]].astype(np.uint64) + np.uint64(1), a - a[0], b - a[0])
        lines = np.searchsorted(np.flatnonzero(data == ord("\n")), starts)
        last = STOP[data[ends - 1]]
        last[:-1] |= (text[1:] != text[:-1]) | (lines[1:] != lines[:-1])
        last[n - 1:] = True
        if n >= most_words:
            closing = np.flatnonzero(last)
            place = np.uint64((1 << 32) - 1)
            keys = self.hashes & ~place | np.arange(n, dtype=np.uint64)
            least = np.lib.stride_tricks.sliding_window_view(keys, most_words).min(1)
            whole = np.arange(len(least)) + most_words <= np.repeat(closing, np.diff(closing, prepend=-1))[:len(least)]
            last[(least[whole] & place).astype(np.int64)] = True
        self.first = np.flatnonzero(np.roll(last, 1))
        self.text = text[self.first]
        letters = np.append(np.int32(0), np.cumsum((data & 0xC0) != 0x80, dtype=np.int32))
        self.chars = np.append(0, np.cumsum(letters[ends] - letters[starts] + 1))[np.append(self.first, n)]

    def runs(self, sentences: int, least_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(hash, start, end)`` of the shortest runs that are long enough from and up to each sentence.

        Together they cover every passage that is long enough, up to both its ends.
        """
        n = len(self.first)
        here = np.arange(n)
        end = np.maximum(here + sentences, np.searchsorted(self.chars, self.chars[:-1] + least_chars))
        start = np.minimum(here + 1 - sentences, np.searchsorted(self.chars, self.chars[1:] - least_chars, "right") - 1)
        from_here = (end <= n) & (self.text[np.minimum(end, n) - 1] == self.text)
        # A run that is also the shortest from its start is listed there.
        up_to = (start >= 0) & (self.text[start] == self.text) & (end[start] != here + 1)
        start, end = np.append(here[from_here], start[up_to]), np.append(end[from_here], here[up_to] + 1)
        return _hashes(self.hashes, self.first[start], np.append(self.first, len(self.hashes))[end]), start, end


def _later(run: np.ndarray, *place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the first place of every run, and of all places that differ from their run's first."""
    order = np.lexsort((*place[::-1], run))
    new = np.ones(len(run), bool)
    new[1:] = run[order][1:] != run[order][:-1]
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    differs = np.zeros(len(run), bool)
    for p in place:
        differs |= p[order] != p[first]
    return order[new], order[differs]


def _joined(place: np.ndarray, key: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Spans of sentences; those of one text that overlap as one."""
    order = np.lexsort((start, key, place))
    place, key, start, end = (c[order] for c in (place, key, start, end))
    if not len(place):
        return [place, key, start, end]
    other = np.ones(len(place), bool)
    other[1:] = (place[1:] != place[:-1]) | (key[1:] != key[:-1])
    # Ends so far within a text: texts are set apart by more than any end.
    apart = np.cumsum(other) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + apart) - apart
    other[1:] |= start[1:] > reach[:-1]
    first = np.flatnonzero(other)
    return [place[first], key[first], start[first], np.maximum.reduceat(end, first)]


def _deal(batches: Iterator[pa.RecordBatch], buckets: int, sentences: int, least_chars: int, most_words: int) -> Iterator[pa.RecordBatch]:
    """The first place of every run in a slice, by bucket, and the spans already known to be later places."""
    packing = Packing()
    for batch in batches:
        for some in slices(batch, SLICE):
            found = Sentences(pc.utf8_lower(some["text"]), most_words)
            run, start, end = found.runs(sentences, least_chars)
            if not len(run):
                continue
            text, run = found.text[start], run.view(np.int64)
            before = np.searchsorted(found.text, text)
            place, key = some["place"].to_numpy()[text], some["key"].to_numpy()[text]
            start, end = start - before, end - before
            first, later = _later(run, place, key, start)
            bucket = (run.view(np.uint64) >> np.uint64(32)).astype(np.int64) * buckets >> 32
            rows = [(bucket[0], True, packing.pack(_joined(*(c[later] for c in (place, key, start, end)))))] if len(later) else []
            first = first[np.lexsort((start[first], place[first], bucket[first]))]
            for own in np.split(first, np.flatnonzero(np.diff(bucket[first])) + 1):
                rows.append((bucket[own[0]], False, packing.pack(
                    [np.diff(place[own], prepend=0), key[own], start[own], end[own] - start[own], run[own]])))
            columns = zip(*rows)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.bool_(), pa.binary()))],
                                  names=["bucket", "known", "packed"])


def _compare(table: pa.Table) -> pa.Table:
    """Spans of the runs in one bucket that stand at an earlier place, too."""
    packing, spans, held = Packing(), [], []
    for known, packed in zip(table["known"].to_pylist(), table["packed"]):
        numbers, _ = packing.unpack(packed.as_buffer())
        if known:
            spans.append(numbers[:4])
        else:
            numbers[0] = np.cumsum(numbers[0])
            held.append(numbers[:5])
    if held:
        place, key, start, size, run = np.concatenate(held, axis=1)
        _, later = _later(run, place, key, start)
        spans.append(np.stack([place[later], key[later], start[later], (start + size)[later]]))
    place, key, start, end = _joined(*np.concatenate(spans, axis=1))
    return pa.table({"place": place, "key": key, "start": start.astype(np.int32), "end": end.astype(np.int32)})


def _without(texts: pa.Array, spans: pa.Array, most_words: int) -> pa.Array:
    """Each text without the sentences in its spans, and how many those are."""
    texts = texts.fill_null("")
    data, offsets = bytes_of(texts)
    found = Sentences(pc.utf8_lower(texts), most_words)
    own = np.searchsorted(found.text, pc.list_parent_indices(spans).to_numpy())
    change = np.zeros(len(found.text) + 1, np.int64)
    for name, step in (("start", 1), ("end", -1)):
        np.add.at(change, own + pc.struct_field(pc.list_flatten(spans), name).to_numpy(), step)
    gone = np.cumsum(change)[:-1] > 0
    # A text's first sentence takes the white space before it, every sentence that after it.
    starts = _words(data, offsets)[0][found.first]
    opening = np.diff(found.text, prepend=-1) != 0
    starts[opening] = offsets[found.text[opening]]
    sizes = np.diff(np.append(starts, len(data)))
    left = np.bincount(found.text, np.where(gone, 0, sizes), len(texts)).astype(np.int64)
    return pa.StructArray.from_arrays([binary(data[np.repeat(~gone, sizes)], left).cast(pa.string()),
                                       pa.array(np.bincount(found.text[gone], minlength=len(texts)).astype(np.int32))], ["text", "removed"])


def remove_repeats(docs: DataFrame, sentences: int = 3, least_chars: int = 60, most_words: int = 12) -> DataFrame:
    """``docs`` without the sentences of repeated passages, and ``removed_sentences`` as a last column.

    A passage is a run of at least ``sentences`` sentences and ``least_chars``
    characters together, which keeps chance repeats of a few short sentences;
    a sentence longer than ``most_words`` words counts as several, cut where its
    own words say so.  Case and white space between words do not matter.
    The first place of a passage, by smallest doc_id (a whole number; rows
    without one last) and position, stays.  Rows that
    repeat both doc_id and text count as one document and stay alike.  Null,
    empty and blank texts return unchanged, as do all other columns.
    """
    text = F.col("row.text")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("place"), F.xxhash64("text").alias("key"))
    # Only rows whose doc_id stands for several texts need their text's hash to tell them apart.
    shared = keep(rows.groupBy("place").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high")
                  .select("place", F.lit(True).alias("shared")))
    rows = rows.join(shared, "place", "left").withColumn("key", F.when(F.col("shared"), F.col("key")).otherwise(0)).drop("shared")
    texts = rows.select("place", "key", text.alias("text")).where(F.length("text") >= least_chars - 1)
    buckets = math.ceil((texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] + 1) / GROUP)

    dealt = texts.mapInArrow(lambda batches: _deal(batches, buckets, sentences, least_chars, most_words), RUNS)
    spans = dealt.groupBy("bucket").applyInArrow(_compare, SPANS)
    removed = keep(spans.groupBy("place", "key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    @F.arrow_udf("struct<text string, removed int>")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _without(texts, spans, most_words)

    out = rows.join(removed, ["place", "key"], "left").withColumn("out", without(F.when(F.col("spans").isNotNull(), text), "spans"))
    return out.select(*[F.when(F.col("spans").isNull(), text).otherwise(F.col("out.text")).alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c)
                        for c in docs.columns if c != "removed_sentences"],
                      F.when(F.col("spans").isNull(), 0).otherwise(F.col("out.removed")).alias("removed_sentences"))
