"""Exact top-k inner products over a bit-sliced index.

The index holds blocks of vectors as bitmaps: for every component and every
binary digit, one bit per vector.  A query adds the leading slices of all
components, each times the query's weight, with AND, XOR and OR on whole
bitmaps, which gives a coarse score of every vector of the block, again in
slices.  Going down from the most significant slice selects the vectors with
the highest coarse scores; the bounds of what the low slices can add decide
which vectors near the boundary may still belong to the top, and those are
scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.storage import keep

#: Quantised components beyond this count as this much, so that a component's range fits 64 bits.
LARGEST = 2.0 ** 61

def _pack(values: np.ndarray, digits: int) -> np.ndarray:
    """Bitmaps ``(component, digit, words)`` of unsigned values ``(vector, component)``."""
    rows = -(-len(values) // 64) * 64
    padded = np.zeros((values.shape[1], rows), np.int64)
    padded[:, :len(values)] = values.T
    return np.stack([np.packbits((padded >> digit & 1).astype(np.uint8), axis=-1, bitorder="little").view("<u8") for digit in range(digits)], axis=1)


def _unpack(slices: np.ndarray, n: int) -> np.ndarray:
    """Values ``(vector, component)`` of bitmaps made by ``_pack``."""
    out = np.zeros((n, slices.shape[0]), np.int64)
    for digit in range(slices.shape[1]):
        bits = np.unpackbits(np.ascontiguousarray(slices[:, digit]).view(np.uint8), axis=-1, bitorder="little")[:, :n]
        out += bits.T.astype(np.int64) << digit
    return out


def _add(total: list[np.ndarray], slices: np.ndarray, shift: int) -> None:
    """Add a number in slices, times two to the power of ``shift``, to ``total`` in place."""
    carry = None
    for k in range(shift, len(total)):
        digit = slices[k - shift] if k - shift < len(slices) else None
        if digit is None and carry is None:
            return
        if digit is None or carry is None:
            one = carry if digit is None else digit
            total[k], carry = total[k] ^ one, total[k] & one
        else:
            half = total[k] ^ digit
            total[k], carry = half ^ carry, (total[k] & digit) | (half & carry)


def _highest(total: list[np.ndarray], among: np.ndarray, k: int) -> int:
    """The k-th highest number in slices among the marked rows, found from the most significant slice down."""
    value = 0
    for digit in range(len(total) - 1, -1, -1):
        ones = among & total[digit]
        n = int(np.bitwise_count(ones).sum())
        if n >= k:
            among, value = ones, value | 1 << digit
        else:
            among, k = among & ~total[digit], k - n
    return value


def _at_least(total: list[np.ndarray], among: np.ndarray, value: int) -> np.ndarray:
    """The marked rows whose number in slices is at least ``value``."""
    above, equal = np.zeros_like(among), among.copy()
    for digit in range(len(total) - 1, -1, -1):
        if value >> digit & 1:
            equal &= total[digit]
        else:
            above |= equal & total[digit]
            equal &= ~total[digit]
    return above | equal


class Block:
    """One block of the index, ready to answer queries."""

    def __init__(self, ids: np.ndarray, slices: np.ndarray, low: np.ndarray, dropped: int):
        self.ids, self.low, self.dropped = ids, low, dropped
        self.values = _unpack(slices, len(ids)) + low
        self.leading = slices[:, dropped:]
        self.real = np.packbits(np.arange(slices.shape[-1] * 64) < len(ids), bitorder="little").view("<u8")
        # What the dropped digits hold, around their middle.
        self.middle = ((1 << dropped) - 1) / 2
        self.residue = float(np.sqrt(((((self.values - low) & ((1 << dropped) - 1)) - self.middle) ** 2).sum(1).max(initial=0)))

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the block's k best rows, the query's own id left out; ties to smaller ids."""
        weights = sum(map(abs, query.tolist()))
        width = weights * ((1 << self.leading.shape[1]) - 1)
        total = [np.zeros_like(self.real) for _ in range(width.bit_length() + 1)]
        for weight, slices in zip(query.tolist(), self.leading):
            # A negative weight adds the complement, which only moves all scores by one constant.
            used, weight = (slices, weight) if weight >= 0 else (~slices, -weight)
            shift = 0
            while weight:
                if weight & 1:
                    _add(total, used, shift)
                weight, shift = weight >> 1, shift + 1
        own = np.flatnonzero(self.ids == query_id)
        among = self.real.copy()
        for row in own:
            among[row >> 6] &= ~(np.uint64(1) << np.uint64(row & 63))
        k = min(k, len(self.ids) - len(own))
        if not k:
            return self.ids[:0], self.ids[:0]
        # An exact score is its coarse score times the step, plus a constant, give or take the error.
        step = 1 << self.dropped
        error = float(np.sqrt((query.astype(float) ** 2).sum())) * self.residue
        least = _highest(total, among, k) - int(np.ceil(2 * error / step)) - 1
        marked = _at_least(total, among, max(0, least))
        rows = np.flatnonzero(np.unpackbits(marked.view(np.uint8), bitorder="little"))
        ids, values = self.ids[rows], self.values[rows]
        if weights * int(np.abs(values).max(initial=0)) < 1 << 63:
            scores = values @ query
            order = np.lexsort((ids, -scores))[:k]
            return ids[order], scores[order]
        # Products that may pass 64 bits are added as whole numbers of any size.
        scores = [min(max(s, -1 << 63), (1 << 63) - 1) for s in values.astype(object) @ query.astype(object)]
        order = sorted(range(len(ids)), key=lambda n: (-scores[n], ids[n]))[:k]
        return ids[order], np.array([scores[n] for n in order], np.int64)


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256,
                block_rows: int = 65_536) -> DataFrame:
    """Index of ``floor(scale * x)`` of every component: rows ``(block, n, components, ids, low, slices)``.

    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows without an id.  Components are held within ``LARGEST``.  A block holds about ``block_rows`` vectors of one length.
    """
    quantised = F.transform(F.col(vector_col), lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * scale))))
    sound = ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), quantised.alias("v"))
    blocks = max(1, -(-rows.count() // block_rows))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        values = np.array(group["v"].tolist(), np.int64).reshape(len(group), -1)
        low = values.min(0, initial=0)
        digits = max(1, int((values - low).max(initial=0)).bit_length())
        slices = _pack(values - low, digits)
        return pd.DataFrame({"block": [group["b"].iloc[0]], "n": [len(group)], "components": [values.shape[1]],
                             "ids": [group["id"].to_numpy("<i8").tobytes()], "low": [low.tobytes()], "slices": [slices.tobytes()]})

    return rows.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("b"), F.size("v").alias("c")).groupBy("b", "c").applyInPandas(
        build, "block long, n long, components long, ids binary, low binary, slices binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 256, block_rows: int = 65_536, query_rows: int = 256, dropped_digits: int = 3) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``, exactly.

    Both tables need ``id_col`` and ``vector_col``.  Components count as
    ``floor(scale * x)``.  Returns ``(query_id, rank, vec_id, score)``, ties to the
    smaller id, fewer rows if there are fewer others.  A row is never a partner
    of its own id, and rows that repeat id and vector count once.  Vectors that
    are null or hold a null or non-finite component take no part; vectors meet
    only queries of their own length.  A score beyond 64 bits is given as the
    nearest 64-bit number, and such scores tie.  Every block of queries meets every block
    of the index once, and only k rows of each meeting go on.
    """
    columns = [id_col, vector_col]
    index = keep(build_index(vectors.select(*columns).distinct(), *columns, scale, block_rows))
    asked = keep(build_index(queries.select(*columns).distinct(), *columns, scale, query_rows))
    last = [t.agg(F.coalesce(F.max("block"), F.lit(0))).first()[0] for t in (index, asked)]
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n).cast("long"))) for n in last]
    pairs = index.withColumn("query_block", every[1]).join(
        asked.select("components", F.col("block").alias("query_block"), every[0].alias("block"), F.col("ids").alias("qids"),
                     F.col("low").alias("qlow"), F.col("slices").alias("qslices")), ["block", "query_block", "components"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                unpacked = []
                for ids, low, slices in ((r.ids, r.low, r.slices), (r.qids, r.qlow, r.qslices)):
                    ids = np.frombuffer(ids, "<i8")
                    words = -(-len(ids) // 64)
                    unpacked.append((ids, np.frombuffer(slices, "<u8").reshape(r.components, -1, words) if r.components else
                                     np.zeros((0, 1, words), "<u8"), np.frombuffer(low, np.int64)))
                (ids, slices, low), (query_ids, query_slices, query_low) = unpacked
                block = Block(ids, slices, low, min(dropped_digits, slices.shape[1] - 1))
                tops = [block.top(i, q, k) for i, q in zip(query_ids.tolist(), _unpack(query_slices, len(query_ids)) + query_low)]
                yield pd.DataFrame({"query_id": np.repeat(query_ids, [len(found) for found, _ in tops]),
                                    "vec_id": np.concatenate([found for found, _ in tops]),
                                    "score": np.concatenate([scores for _, scores in tops])})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
