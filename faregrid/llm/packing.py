"""Fixed-length training sequences filled by reciprocal size classes (harmonic packing).

A piece of a document belongs to class ``k`` if ``k`` such pieces fit one
sequence but ``k + 1`` do not, so a sequence of class ``k`` takes any ``k`` of
its pieces, in the order they come.  Workers therefore fill their sequences
without asking each other.  A rest that would leave much of its sequence empty
is cut to the next smaller class's full size first, which leaves a much
smaller rest.  What a worker has left over in a class is joined with the other
workers' in the same way; what then remains, fewer pieces than a fixed bound at
any size of input, fills the last sequences longest first.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faregrid.llm.storage import keep

#: Smallest class: pieces at most this part of a sequence share one class.
CLASSES = 128
PLACED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "worker long, class long, slot long, sequence_id long, offset long")


def cut(tokens: int, size: int = 2048, slack: float = 0.01) -> list[int]:
    """Lengths of a document's pieces: full sequences, then a rest cut until each leaves at most ``slack`` empty."""
    lengths, rest = [size] * (tokens // size), tokens % size
    while rest:
        fit = size // rest
        whole = fit >= CLASSES or fit * rest >= (1 - slack) * size
        lengths.append(rest if whole else size // (fit + 1))
        rest -= lengths[-1]
    return lengths


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it prints, else the next one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordIds:
    """Token ids of texts as little-endian 32-bit integers, each distinct word encoded once while it is remembered.

    Right for byte-level tokenizers that ignore case, drop white space and take
    a run of letters as one word.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 500_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.stops = {stop: self.encode_any(stop) for stop in ".,;:!?"}
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def encode(self, word: str) -> bytes:
        """Ids of text between two spaces; plain words go straight to the vocabulary's model."""
        if word[-1:] in self.stops and word[:-1].isalpha():
            return self.encode(word[:-1]) + self.stops[word[-1]]
        if not word.isalpha() or not unicodedata.is_normalized("NFC", word) or word != word.lower():
            return self.encode_any(word)
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.model.tokenize(letters)], "<u4").tobytes()

    def encode_any(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        # Only a capital sigma's small form depends on its neighbours, and in Python alone.
        split = [(t if "\u03a3" in t else t.lower()).replace("\n", " ").split(" ") for t in texts]
        met = set().union(*split)
        if len(self.known) > self.remembered:
            self.known = {}
        self.known.update((word, self.encode(word)) for word in met.difference(self.known))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


def _parts(batch: pa.RecordBatch, chars: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts, in column 1, hold about so many characters."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)) // chars
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def _fill(docs: DataFrame, tokenizer_json: str, end_id: int, size: int, slack: float) -> DataFrame:
    """Every piece with its class; in a full sequence of its worker, or with a null sequence_id."""
    end = np.array([end_id], "<u4").tobytes()
    names = [c.split()[0] for c in PLACED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, open_bins, sequence = WordIds(tokenizer_json), defaultdict(list), 0
        for batch in (part for whole in batches for part in _parts(whole)):
            rows = []
            doc_ids, texts, workers = (column.to_pylist() for column in batch.columns)
            for doc_id, ids, worker in zip(doc_ids, ids_of(texts), workers):
                ids += end
                tokens, start = len(ids) // 4, 0
                for length in cut(tokens, size, slack):
                    fit = min(CLASSES, size // length)
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    open_bins[fit].append((doc_id, start, length, crc, tokens, worker, fit, len(open_bins[fit])))
                    start += length
                    if len(open_bins[fit]) == fit:
                        offset = 0
                        for piece in open_bins.pop(fit):
                            rows.append((*piece, (worker << 31) + sequence, offset))
                            offset += piece[2]
                        sequence += 1
            yield _batch(rows, names)
        yield _batch([(*piece, None, None) for pieces in open_bins.values() for piece in pieces], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       F.spark_partition_id().cast("long").alias("worker"))
    return rows.mapInArrow(run, PLACED)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def pack(docs: DataFrame, tokenizer_json: str, end_id: int = 1, size: int = 2048, slack: float = 0.01) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``size`` tokens, one row per piece.

    Needs columns ``doc_id`` and ``text``; others are ignored.  A document's
    tokens are those of its text by the tokenizer (its JSON text), then
    ``end_id``; a null or empty text has ``end_id`` alone.  Returns ``doc_id,
    start, length, ids_crc32, doc_tokens, sequence_id, offset``: each token lies
    in one piece, and a sequence's pieces follow each other from offset 0.
    Repeated rows are packed each time; an empty table gives no rows.
    """
    placed = keep(_fill(docs, tokenizer_json, end_id, size, slack))
    full, left = placed.where("sequence_id is not null"), placed.where("sequence_id is null")
    counts = left.groupBy("class", "worker").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("class").orderBy("worker")
    bases = counts.select("class", "worker", (F.sum("n").over(before) - F.col("n")).alias("base"),
                          F.sum("n").over(Window.partitionBy("class")).alias("total"))
    top = F.lit(1 << 55)  # above every worker's own numbers
    numbered = (left.drop("sequence_id", "offset").join(bases, ["class", "worker"])
                .withColumn("at", F.col("base") + F.col("slot")).withColumn("bin", F.expr("at div class")))
    within = Window.partitionBy("class", "bin").orderBy("at")
    joined = numbered.where("bin < total div class").select(
        "*", (top + F.col("class") * (1 << 40) + F.col("bin")).alias("sequence_id"),
        (F.sum("length").over(within) - F.col("length")).alias("offset"))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def last(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        used: list[int] = []
        bins, offsets = [], []
        for length in pieces["length"]:
            b = next((b for b, n in enumerate(used) if n + length <= size), len(used))
            if b == len(used):
                used.append(0)
            bins.append((1 << 60) + b)
            offsets.append(used[b])
            used[b] += length
        return pieces[names].assign(sequence_id=bins, offset=offsets)

    # Fewer than k pieces remain of each class k: at most 8,128 rows in all.
    rest = numbered.where("bin >= total div class").select(*names).groupBy().applyInPandas(
        last, ", ".join(f"{n} long" for n in [*names, "sequence_id", "offset"]))
    columns = [*names, "sequence_id", "offset"]
    return full.select(*columns).unionByName(joined.select(*columns)).unionByName(rest)
