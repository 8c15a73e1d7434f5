"""Spelling variants of words, found in a trie over their letter counts.

A word's path counts its letters group by group.  One inserted letter is a
surplus of one in some group, a deleted one a deficit of one, a replaced one
both at most, so a search needs to follow only the branches within that budget
and to compare the few words at the leaves it reaches.  The upper levels of the
trie deal the work: each subtree is one task's group, and every word visits the
subtrees within its budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.storage import keep

#: Letter groups, in the order of the trie's levels: the most frequent letters come first, as they tell most words apart.
GROUPS = 24
FREQUENT = "etaoinsrhldcumfpgwybvkxjqz"
_GROUP = np.arange(256) % GROUPS
_GROUP[[ord(letter) for letter in FREQUENT]] = np.arange(len(FREQUENT)) % GROUPS
#: Most words in one subtree, and words from which a branch is no longer divided.
SUBTREE, LEAF = 30_000, 32
DEEPEST = 8
#: Pairs of words whose letter counts are compared at once.
PAIRS = 1 << 16


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def paths(words: list[str]) -> np.ndarray:
    """Letters of each word in every group."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    group = np.where(letters < 256, _GROUP[np.minimum(letters, 255)], letters % GROUPS)
    return np.bincount(owner * GROUPS + group, minlength=len(words) * GROUPS).reshape(-1, GROUPS).astype(np.int16)


def _ends(words: list[str]) -> np.ndarray:
    """First and last three letters of each word as two numbers.

    Words of seven letters or more that are one letter apart share one of them,
    as the change leaves three letters before or after it; shorter words have 0.
    """
    return np.array([(0, 0) if len(w) < 7 else [ord(e[0]) << 42 | ord(e[1]) << 21 | ord(e[2]) for e in (w[:3], w[-3:])] for w in words], np.int64)


def _visits(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Every word in its own subtree and in those after it that a budget of one surplus and one deficit reaches.

    The words of subtrees before its own come to visit it there.
    """
    steps = np.array([s for s in np.ndindex(*(3,) * depth) if s.count(0) <= 1 and s.count(2) <= 1 and s >= (1,) * depth]) - 1
    for batch in batches:
        held = paths(batch["word"].to_pylist())[:, None, :depth] + steps
        word, step = np.nonzero((held >= 0).all(axis=2))
        node = [row.tobytes() for row in held[word, step].astype(np.int16)]
        yield pa.record_batch({"node": pa.array(node, pa.binary()), "home": pa.array(~steps[step].any(axis=1)),
                               "word": batch["word"].take(pa.array(word)), "n": batch["n"].take(pa.array(word))})


def _search(table: pa.Table, depth: int) -> pa.Table:
    """Near words of every word that visits one subtree: how many, and the most frequent one."""
    words, n, home = table["word"].to_pylist(), table["n"].to_pylist(), table["home"].to_numpy()
    counts, ends = paths(words), _ends(words)
    held = np.flatnonzero(home)
    count, best = np.zeros(len(words), np.int64), [None] * len(words)
    if len(held):
        change = counts[held[0], :depth] - counts[:, :depth]
        spent = np.maximum(change, 0).sum(axis=1), np.maximum(-change, 0).sum(axis=1)
        branches = [(depth, held, np.arange(len(words)), 1 - spent[0], 1 - spent[1])]
        while branches:  # the last branch first: depth before breadth
            level, leaves, seekers, surplus, deficit = branches.pop()
            if level == GROUPS or len(leaves) <= LEAF:
                for some in np.array_split(seekers, len(seekers) * len(leaves) // PAIRS + 1):
                    change = counts[leaves][:, None] - counts[some]
                    able = (np.abs(change).sum(axis=2) <= 2) & (np.abs(change.sum(axis=2)) <= 1)
                    alike = (ends[leaves][:, None] == ends[some]).any(axis=2)
                    able &= alike | (ends[leaves][:, None, 0] == 0) | (ends[some][:, 0] == 0)
                    for i, j in zip(*(of[at].tolist() for of, at in zip((leaves, some), np.nonzero(able)))):
                        if near(words[i], words[j]):
                            for a, b in ((i, j),) if home[j] else ((i, j), (j, i)):  # words at home seek each other both ways
                                count[b] += 1
                                best[b] = min(best[b] or (0, ""), (-n[a], words[a]))
                continue
            at = counts[leaves, level]
            for letters in np.unique(at):
                change = letters - counts[seekers, level]
                able = (change <= surplus) & (-change <= deficit)
                if able.any():
                    branches.append((level + 1, leaves[at == letters], seekers[able], (surplus - np.maximum(change, 0))[able],
                                     (deficit - np.maximum(-change, 0))[able]))
    found = np.flatnonzero(count)
    return pa.table({"word": pa.array([words[j] for j in found], pa.string()), "n_near": count[found],
                     "form_n": pa.array([-best[j][0] for j in found], pa.int64()), "form": pa.array([best[j][1] for j in found], pa.string())})


def count_words(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``(word, n)`` for the rows' column ``word``: words of at least ``shortest`` letters found at least ``least`` times; nulls don't count."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def variants(counted: DataFrame, ratio: int = 10) -> DataFrame:
    """For each distinct word of ``(word, n)`` the spelling it is a variant of: ``(word, form, root, n, n_near, form_n)``.

    Words are near if one letter inserted, deleted or replaced turns one into
    the other.  ``form`` is the near word with the largest ``n`` (ties: the
    first in code-point order) if that is at least ``ratio`` times the word's
    own, else null; ``root`` follows forms to the last and is the word itself
    where it has none.  ``n_near`` counts near words.
    """
    counted = keep(counted.select("word", F.col("n").cast("long").alias("n")))
    # The shallowest cut of the trie whose subtrees are small enough to search in one task.
    spread = counted.select("word").mapInArrow(
        lambda batches: (pa.record_batch({"depth": np.repeat(np.arange(1, DEEPEST + 1), len(b)), "node": pa.array(
            [row[:d].tobytes() for d in range(1, DEEPEST + 1) for row in paths(b["word"].to_pylist())], pa.binary())}) for b in batches),
        "depth long, node binary").groupBy("depth", "node").count().groupBy("depth").agg(F.max("count").alias("most")).collect()
    depth = min((r["depth"] for r in spread if r["most"] <= SUBTREE), default=DEEPEST)
    found = (counted.mapInArrow(lambda b: _visits(b, depth), "node binary, home boolean, word string, n long")
             .groupBy("node").applyInArrow(lambda t: _search(t, depth), "word string, n_near long, form_n long, form string"))
    nearest = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    judged = counted.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best")).alias("best"))
    judged = keep(judged.select("word", F.col("best.form").alias("form"), "n", "n_near", (-F.col("best.less")).alias("form_n")))
    links = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken; a form is more frequent than its word, so no chain returns
        links = keep(links)
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not links.join(onward, "root", "left_semi").take(1):
            break
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return judged.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
