"""Repeated passages against a plain count of every run of sentences."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from faregrid.llm import sentence_spans
from faregrid.llm.columns import Packing


def plain(rows, sentences=3, least_chars=60):
    """Texts left and sentences removed, for sentences too short to be cut."""
    cut = [re.findall(r"\s*(?:\S*[^\s.!?][^\S\n]+(?=\S))*\S+\s*", text or "") for _, text in rows]
    first, places = {}, []
    for (doc_id, text), parts in zip(rows, cut):
        words = [s.replace("İ", "i").lower().split() for s in parts]  # one letter for one letter
        for a in range(len(parts)):
            for b in range(a + sentences, len(parts) + 1):
                run = tuple(w for s in words[a:b] for w in s)
                if sum(len(w) + 1 for w in run) >= least_chars:
                    place = (doc_id is None, doc_id or 0, text, a)
                    places.append((run, place, b))
                    first[run] = min(first.get(run, place), place, key=lambda p: (p[0], p[1], p[3]))
    gone = {}
    for run, place, b in places:
        if place != first[run]:
            gone.setdefault(place[:3], set()).update(range(place[3], b))
    found = []
    for (doc_id, text), parts in zip(rows, cut):
        mine = gone.get((doc_id is None, doc_id or 0, text), set())
        found.append((doc_id, "".join(s for k, s in enumerate(parts) if k not in mine) if mine else text, len(mine)))
    return found


@pytest.mark.parametrize("partitions", [3, 40])
def test_equals_a_plain_count_of_all_runs(spark, monkeypatch, partitions):
    monkeypatch.setattr(sentence_spans, "GROUP", 2000)
    rng = random.Random(partitions)
    known = ["".join(rng.choices("abcÉİß", k=rng.randint(1, 9))) + " " + "x" * rng.randint(0, 30) + rng.choice([".", "!", "\n"]) for _ in range(25)]
    rows = []
    for n in range(120):
        at = rng.randrange(20)
        parts = [*rng.choices(known, k=rng.randint(0, 4)), *known[at:at + rng.randint(0, 9)], f"Own words {n}."]
        text = rng.choice(["", " ", "\n"]) + rng.choice([" ", "  ", "\n"]).join(p.upper() if rng.random() < .2 and "ß" not in p else p for p in parts)
        rows.append((n, text + rng.choice(["", " \n"])))
    rows += [rows[5], rows[5], (200, None), (201, ""), (202, " \n "), (None, rows[7][1] + " More."), (203, known[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    found = [tuple(r) for r in sentence_spans.remove_repeats(docs).collect()]
    assert sorted(found, key=repr) == sorted(plain(rows), key=repr)
    assert sum(n for *_, n in found) > 100
    assert sentence_spans.remove_repeats(docs.limit(0)).collect() == []


def test_a_single_packed_row_can_be_changed():
    packing = Packing()
    numbers, _ = packing.unpack(packing.pack([np.array([7]), np.array([-1])]))
    numbers[0] += 1
    assert numbers.tolist() == [[8], [-1], [0]]
