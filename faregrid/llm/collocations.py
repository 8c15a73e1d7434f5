"""Phrases whose words occur together more often than apart, mined shard by shard.

A phrase that occurs often enough in the whole corpus occurs in some shard at
least as often as that shard's part of the support.  So every shard is mined
completely at that lower support, the phrases found are joined into one set of
candidates, and only those are counted over all shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.columns import Packing, binary, bytes_of, cut, slices
from faregrid.llm.storage import keep

#: Text counted at once, and text whose phrases share one bucket, in bytes.
SLICE, GROUP = 4 << 20, 3 << 20
#: Words of a very long text whose phrases are counted at once.
WORDS = 1 << 20

BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_KIND = np.zeros(256, np.uint8)  # 0: part of a word, 1: between words, 2: ends a piece
_KIND[list(BLANKS)], _KIND[list(BREAKS)] = 1, 2
_PLAIN = np.arange(256, dtype=np.uint8)  # A to Z in lower case, a space for all that is not part of a word
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[_KIND > 0] = 32
_WEIGHTS = np.random.default_rng(1).integers(1, 1 << 62, 256, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(words: pa.Array) -> np.ndarray:
    """A number for each word that depends on its bytes alone."""
    data, offsets = bytes_of(words)
    place = np.arange(len(data), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_WEIGHTS[data] * (2 * place + 1), out=sums[1:])
    return (sums[offsets[1:]] - sums[offsets[:-1]]) * _MIX


def _codes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal keys as equal numbers from 0, and the key of each number."""
    coded = pa.array(keys).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_numpy()


def _phrases(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, piece: np.ndarray, lang: np.ndarray,
             longest: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(start, size, count, lang, hash)`` of the distinct phrases of one word, then of two, up to ``longest``.

    Phrases are told apart by the numbers of their words, so that only distinct ones are ever spelt out.
    """
    coded = cut(text, starts, sizes).dictionary_encode()
    word, known = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
    hashes = _hashes(coded.dictionary)[word]
    at = np.arange(min(len(word), WORDS))
    keys, mixed = lang[at] * known + word[at], hashes[at]
    for n in range(longest):
        if n:
            whole = at < len(word) - n
            whole[whole] = piece[at[whole]] == piece[at[whole] + n]
            at = at[whole]
            keys, mixed = codes[whole] * np.int64(known) + word[at + n], (mixed[whole] ^ (mixed[whole] >> np.uint64(29))) * _MIX + hashes[at + n]
        codes, distinct = _codes(keys)
        some = np.zeros(len(distinct), np.int64)
        some[codes] = np.arange(len(codes))
        first = at[some]
        yield starts[first], starts[first + n] + sizes[first + n] - starts[first], np.bincount(codes, minlength=len(distinct)), lang[first], mixed[some]


def _count(batches: Iterator[pa.RecordBatch], longest: int, buckets: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Counted phrases of every slice, packed by bucket; a language's empty phrase counts all its words."""
    shard, packing = TaskContext.get().partitionId() % shards, Packing(level=1)
    for batch in batches:
        for some in slices(batch, SLICE):
            data, offsets = bytes_of(some["text"])
            langs = some["lang"].dictionary_encode()
            kind = _KIND[data]
            held = kind == 0
            edges = np.flatnonzero(np.diff(held, prepend=False))  # every text ends outside a word
            begins, ends = edges[::2], edges[1::2]
            if not len(begins):
                continue
            held[ends] = True
            text, sizes = _PLAIN[data[held]], ends - begins
            text[np.cumsum(sizes + 1) - 1] = 32
            starts = np.cumsum(sizes + 1) - sizes - 1
            piece = np.cumsum(kind == 2, dtype=np.int32)[begins]
            lang = langs.indices.to_numpy().astype(np.int64)[np.searchsorted(offsets[1:], begins, "right")]
            del kind, held, edges, ends, begins
            for a in range(0, len(starts), WORDS):
                part = slice(a, a + WORDS + longest - 1)
                yield _packed(text, _phrases(text, starts[part], sizes[part], piece[part], lang[part], longest),
                              np.bincount(lang[a:a + WORDS]), langs.dictionary, buckets, shard, packing)


def _packed(text: np.ndarray, phrases: Iterator[tuple[np.ndarray, ...]], words: np.ndarray, names: pa.Array, buckets: int,
            shard: int, packing: Packing) -> pa.RecordBatch:
    """One row for each bucket that has phrases, with the languages that they are in."""
    none = np.zeros(len(words), np.int64)
    starts, sizes, counts, lang, mixed = (np.concatenate(c) for c in zip(
        (none, none, words, np.arange(len(words)), none.astype(np.uint64)), *phrases))
    bucket = ((mixed * _MIX >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    rows = []
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        used = np.flatnonzero(np.bincount(lang[part]))
        packed = packing.pack([counts[part], np.searchsorted(used, lang[part])], cut(text, starts[part], sizes[part]))
        rows.append((int(bucket[part[0]]), names.take(pa.array(used)).to_pylist(), packed))
    numbers, langs, packed = zip(*rows)
    return pa.record_batch({"bucket": pa.array(numbers, pa.int64()), "shard": pa.array([shard] * len(rows), pa.int32()),
                            "langs": pa.array(langs, pa.list_(pa.string())), "packed": pa.array(packed, pa.binary())})


def _frequent(table: pa.Table, support: int, shards: int) -> pa.Table:
    """Exact counts of one bucket's phrases that some shard finds frequent, where they reach ``support``."""
    packing = Packing()
    table = table.sort_by("shard")
    numbers, texts = zip(*[packing.unpack(packed.as_buffer()) for packed in table["packed"]])
    ends = np.cumsum([n.shape[1] for n in numbers])
    names = table["langs"].combine_chunks().flatten().dictionary_encode()
    own = np.split(names.indices.to_numpy().astype(np.int64), np.cumsum(pc.list_value_length(table["langs"]).to_numpy())[:-1])
    lang = np.concatenate([of[n[1]] for of, n in zip(own, numbers)])
    counts = np.concatenate([n[0] for n in numbers])
    phrases = binary(np.concatenate(texts), np.concatenate([n[2] for n in numbers]))
    del numbers, texts
    phrases = phrases.dictionary_encode()
    codes, keys = _codes(phrases.indices.to_numpy() * np.int64(len(names.dictionary)) + lang)
    total, candidate = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    firsts = np.flatnonzero(np.diff(table["shard"].to_numpy(), prepend=-1))  # first row of each shard
    for a, b in zip(np.append(0, ends)[firsts], [*np.append(0, ends)[firsts[1:]], len(codes)]):
        local = np.bincount(codes[a:b], counts[a:b], len(keys)).astype(np.int64)
        candidate |= local >= math.ceil(support / shards)
        total += local
    kept = np.flatnonzero(candidate & (total >= support))
    phrase, lang = np.divmod(keys[kept], len(names.dictionary))
    return pa.table({"lang": names.dictionary.take(pa.array(lang)), "phrase": phrases.dictionary.take(pa.array(phrase)).cast(pa.string()),
                     "n": total[kept]})


def frequent_phrases(docs: DataFrame, support: int = 10, longest: int = 3, shards: int = 5) -> DataFrame:
    """``(lang, phrase, n)``: phrases of up to ``longest`` words that occur ``support`` times or more in a language.

    Words are what stands between blanks, with A to Z in lower case; phrases
    don't cross punctuation or line ends.  The empty phrase counts all words of
    the language.  A null lang is ``und``; null and empty texts have no words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.concat("text", F.lit("\n")).cast("binary").alias("text"))
    texts = texts.where(F.col("text").isNotNull())
    total = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    buckets = math.ceil((total + 1) / GROUP)
    counted = texts.mapInArrow(lambda b: _count(b, longest, buckets, shards), "bucket long, shard int, langs array<string>, packed binary")
    return counted.groupBy("bucket").applyInArrow(lambda t: _frequent(t, support, shards), "lang string, phrase string, n long")


def collocations(docs: DataFrame, support: int = 10, longest: int = 3, top: int = 2000, cover: int = 50, shards: int = 5) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase of two words or more that occurs ``a`` times is cut where its parts,
    with ``l`` and ``r`` occurrences, explain it best; the score is
    ``a * a / (l * r)`` in millionths, rounded down, and ``n`` counts the
    language's words.  A phrase inside a longer frequent one goes if that has at
    least ``cover`` per cent of its occurrences.  Ties go to the more frequent
    phrase, then to the first by its UTF-8 bytes.  See ``frequent_phrases`` for
    nulls and for what a word is.
    """
    known = keep(frequent_phrases(docs, support, longest, shards))
    phrases = known.where("phrase LIKE '% %'").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    def joined(first, size):
        return F.array_join(F.slice("w", first, size), " ")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.size("w") - F.col("k")).alias("right"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    a, l, r = (F.col(c).cast("decimal(18,0)") for c in "alr")
    scored = cuts.withColumn("above", a * a * F.lit(1_000_000)).withColumn("below", l * r).withColumn("score", F.expr("above div below"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("b"))

    inside = phrases.where(F.size("w") > 2).select("lang", "a", "w", F.explode(F.sequence(F.lit(2), F.size("w") - 1)).alias("size"))
    inside = inside.select("lang", "a", F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1), lambda i: joined(i, F.col("size")))).alias("phrase"))
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    left = best.join(longer, ["lang", "phrase"], "left").where(F.col("most").isNull() | (100 * F.col("most") < cover * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("b.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = known.where("phrase = ''").select("lang", "n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "b.l", "b.r", "n", "b.score")
