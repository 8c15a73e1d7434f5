"""Stupid-backoff language-model scores of documents under the corpus they are part of.

A word pair scores the share of the first word's uses that the second one
follows, as counted in all other documents.  A pair that no other document has
backs off to the second word's own share, times a factor.

Documents are dealt into slices of bounded size.  Each slice lists its distinct
n-grams once: the pairs, the words, and the empty one, whose count is the number
of all words.  These lists are shuffled by the n-grams' hashes into the buckets
of the count table, and every bucket returns the sums to the slices that asked.
However common an n-gram is, it is one entry for each slice.  No counts are
gathered on the driver or broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)


class Grams:
    """Distinct n-grams of a slice's texts: the empty one first, then words, then pairs.

    ``word`` and ``pair`` say for each word of the texts which n-gram it is and
    which it makes with the word before it (0 for the first word of a text).
    """

    def __init__(self, texts: pa.ChunkedArray):
        lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "").combine_chunks()))
        coded = lists.flatten().dictionary_encode()
        known = coded.dictionary.to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        codes = coded.indices.to_numpy().astype(np.int64)
        kept = (known != "")[codes]
        codes, self.owner = codes[kept], owner[kept]
        hashes = pd.util.hash_array(known, categorize=False)
        follows = np.flatnonzero(self.owner[1:] == self.owner[:-1]) + 1
        both, where = np.unique(codes[follows - 1] * len(known) + codes[follows], return_inverse=True)
        first, second = np.divmod(both, max(1, len(known)))
        mixed = ((hashes[first] * MIX) ^ (hashes[first] >> np.uint64(31))) + hashes[second]
        self.word = codes + 1
        self.pair = np.zeros(len(codes), np.int64)
        self.pair[follows] = where + 1 + len(known)
        self.key = np.concatenate((np.zeros(1, np.uint64), hashes, (mixed * MIX) ^ (mixed >> np.uint64(29))))
        self.n = np.bincount(np.concatenate((self.word, self.pair[follows])), minlength=len(self.key))
        self.n[0] = len(codes)
        #: Order of the count table, in which a bucket is a range of hashes.
        self.order = np.argsort(self.key)

    def own_pairs(self) -> np.ndarray:
        """How often the pair that ends at each word stands in the word's own text."""
        _, where, n = np.unique(self.owner * len(self.key) + self.pair, return_inverse=True, return_counts=True)
        return n[where]


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def score(docs: DataFrame, factor: float = 0.4, slice_chars: int = 12_000_000) -> DataFrame:
    """Mean log score of every document's words: ``(doc_id, n_words, log_score)``.

    Needs columns ``doc_id`` and ``text``; others are ignored.  Words are what
    white space separates, without case.  The first word of a text and every
    pair that no other row has score ``factor`` times the word's share of all
    words.  ``slice_chars`` is about how much text one task holds at a time; it
    does not change the scores.  A text without words, null included, has a null
    score.  Rows that repeat count as evidence for each other; an empty table
    gives no rows.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = math.ceil(size / slice_chars) + 1
    width = (1 << 64) // slices + 1
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)).alias("slice"), F.col("doc_id").cast("long"), "text")

    def list_grams(group: pa.Table) -> pa.Table:
        grams = Grams(group["text"])
        key = grams.key[grams.order]
        bucket, starts = np.unique(key // np.uint64(width), return_index=True)
        ends = np.append(starts, len(key))
        return pa.table({"slice": pa.array(np.full(len(bucket), group["slice"][0].as_py())), "bucket": bucket.astype(np.int64),
                         "key": _lists(key.view(np.int64), ends), "n": _lists(grams.n[grams.order].astype(np.int32), ends)})

    def add_up(group: pa.Table) -> pa.Table:
        keys, n = group["key"].combine_chunks(), group["n"].combine_chunks()
        _, where = np.unique(keys.flatten().to_numpy(), return_inverse=True)
        total = np.bincount(where, n.flatten().to_numpy()).astype(np.int64)[where]
        ends = np.append(0, np.cumsum(pc.list_value_length(keys).to_numpy()))
        return pa.table({"slice": group["slice"], "bucket": group["bucket"], "total": _lists(total, ends)})

    def score_texts(group: pa.Table, counted: pa.Table) -> pa.Table:
        grams = Grams(group["text"])
        total = np.empty(len(grams.key))
        total[grams.order] = counted.sort_by("bucket")["total"].combine_chunks().flatten().to_numpy()
        others = np.where(grams.pair > 0, total[grams.pair] - grams.own_pairs(), 0)
        before = np.append(0, grams.word[:-1])
        share = np.where(others > 0, others / total[before], factor * total[grams.word] / total[0])
        words = np.bincount(grams.owner, minlength=len(group))
        mean = np.bincount(grams.owner, np.log(share), len(group)) / np.maximum(words, 1)
        return pa.table({"doc_id": group["doc_id"], "n_words": words, "log_score": pa.array(mean, mask=words == 0)})

    counts = (texts.groupBy("slice").applyInArrow(list_grams, "slice long, bucket long, key array<long>, n array<int>")
              .groupBy("bucket").applyInArrow(add_up, "slice long, bucket long, total array<long>"))
    return (texts.groupBy("slice").cogroup(counts.groupBy("slice"))
            .applyInArrow(score_texts, "doc_id long, n_words long, log_score double"))
