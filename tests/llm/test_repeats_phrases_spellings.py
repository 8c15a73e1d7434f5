"""Repeated byte strings, collocations and spelling variants against plain Python versions, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from unittest import mock

import pyarrow as pa
import pytest

import corpus_pipeline
from faregrid.llm import collocations, letter_trie, secrets, sentence_spans, simhash, suffix_passes

LAST = (1 << 63) - 1


def words(rng, n, alphabet="abcdefgh"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(n))


def plainly_removed(rows, length):
    """``(doc_id, kept bytes, spans)`` by looking at every string of every text."""
    first = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            string = data[i:i + length]
            first[string] = min(first.get(string, LAST), LAST if key is None else key)
    out = []
    for key, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < (LAST if key is None else key):
                gone[i:i + length] = b"\1" * length
        spans = tuple(m.span() for m in re.finditer(b"\1+", bytes(gone)))
        out.append((key, bytes(c for c, g in zip(data, gone) if not g), spans))
    return sorted(out, key=repr)


@pytest.mark.parametrize("length", [50, 23])
def test_repeated_strings(spark, length):
    rng = random.Random(4)
    passages = [words(rng, 40) for _ in range(4)]
    rows = [(n, " ".join(rng.choice([words(rng, rng.randint(1, 60)), rng.choice(passages)[rng.randint(0, 40):rng.randint(45, 160)]])
                         for _ in range(rng.randint(0, 6)))) for n in range(120)]
    rows += [(500, None), (501, ""), (502, "a" * 3000), (503, "a" * 700 + "b"), (504, "é" * 60), (505, "xé" * 60), (600, rows[3][1]),
             (601, rows[3][1]), (601, rows[3][1]), (700, passages[0][:49]),
             (7, passages[0]), (7, passages[1]),  # texts that share a doc_id with another
             (None, passages[0] + "zz"), (None, passages[2]), (-5, passages[3])]
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], "doc_id long, text string, place string, removed int, row string").repartition(5)
    left = suffix_passes.remove_repeats(docs, length)
    assert left.columns == ["doc_id", "text", "place", "row", "kept", "removed"]
    found = sorted(((r["doc_id"], bytes(r["kept"]), tuple(tuple(s) for s in r["removed"])) for r in left.collect()), key=repr)
    assert found == plainly_removed(rows, length)
    assert suffix_passes.remove_repeats(docs.limit(0)).count() == 0


def plain_collocations(rows, top):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            held = re.findall("[^ \t]+", piece)
            n[lang] += len(held)
            counts[lang].update(tuple(held[i:i + k]) for k in (1, 2, 3) for i in range(len(held) - k + 1))
    out = []
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= 10}
        scored = []
        for p, a in frequent.items():
            if not any(len(q) > len(p) and p in (q[:len(p)], q[-len(p):]) and 2 * b >= a for q, b in frequent.items()):
                score, _, l, r = min((10 ** 6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("top", "shards"), [(2000, 5), (5, 1)])
def test_collocations(spark, top, shards):
    rng = random.Random(4)
    some = ["alpha", "Beta", "c", "dé", "été", "x-y", "z　q", "A", "b", "the"]
    gaps = [" ", "  ", "\t", " ", " ", ",", ", ", "\n", "."]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(some) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), ("fr", ""), ("de", "one word"), ("en", "..."), *[("en", "again and again")] * 30]
    docs = spark.createDataFrame([(lang, text, "x", 3) for lang, text in rows], "lang string, text string, phrase string, n int").repartition(7)
    assert sorted(tuple(r) for r in collocations.collocations(docs, top=top, shards=shards).collect()) == plain_collocations(rows, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_counted_phrases_take_one_row_a_bucket():
    texts = [f"{word} {word} again and again.\n".encode() for word in ("one", "two", "three")] * 50
    text, langs = pa.array(texts, pa.binary()), pa.array(["en", "fr", "\0"] * 50)
    batch = pa.record_batch({"lang": langs, "text": text})
    with mock.patch.object(collocations.TaskContext, "get") as task:
        task.return_value.partitionId.return_value = 0
        (counted,) = collocations._count(iter([batch]), 3, 4, 5)
    assert len(set(counted["bucket"].to_pylist())) == len(counted) <= 4


def test_collocations_counted_in_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(collocations, "GROUP", 500)
    rng = random.Random(5)
    rows = [(rng.choice(["en", "fr"]), " ".join(rng.choices("abcdefgh", k=60))) for _ in range(200)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(7)
    assert sorted(tuple(r) for r in collocations.collocations(docs).collect()) == plain_collocations(rows, 2000)


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("subtree", [20_000, 20])
def test_spelling_variants(spark, monkeypatch, subtree):
    monkeypatch.setattr(letter_trie, "SUBTREE", subtree)
    rng, n = random.Random(4), {"a" * 900: 40, "a" * 901: 3, "": 2, "x": 30}
    for _ in range(100):
        word = "".join(rng.choices("abcdeéz", k=rng.randint(7, 9)))
        n[word] = rng.choice([2, 5, 20, 200, 2000])
        for _ in range(4):
            i = rng.randrange(len(word))
            other = rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice("abcÿ") + word[i:], word[:i] + rng.choice("abc") + word[i + 1:]])
            n[other] = rng.choice([2, 3, 20, 30, 200])
            word = rng.choice([other, word])
    near = {w: sorted((-n[v], v) for v in n if one_apart(v, w)) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 10 * n[w] else None for w in n}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = sorted((w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n)
    counted = spark.createDataFrame([(w, c, "x") for w, c in n.items()], "word string, n int, form string").repartition(3)
    assert sorted(tuple(r) for r in letter_trie.variants(counted).collect()) == expected
    assert letter_trie.variants(counted.limit(0)).count() == 0


def test_counted_words(spark):
    rows = spark.createDataFrame([("painting",)] * 3 + [("once only",), ("short",), ("short",), (None,), (None,)], "word string")
    assert [tuple(r) for r in letter_trie.count_words(rows).collect()] == [("painting", 3)]


def test_columns_named_like_internal_ones(spark):
    # The credential is made up for the test.
    rng = random.Random(2)
    passage = ". ".join(words(rng, 15) for _ in range(4)) + "."
    texts = [f"{words(rng, 30)}. {passage}", f"{words(rng, 30)}. {passage}", "token=abcdef123", "token=abcdef123"]
    names = ["_id", "_key", "_gone", "_spans", "_copy"]
    docs = spark.createDataFrame([(n, t, "en", "s", len(t), *names) for n, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    plain = docs.drop(*names)
    for operator in (secrets.redact, sentence_spans.remove_repeats, simhash.one_of_each, lambda d: corpus_pipeline.known_language(spark, d, "")):
        found = operator(docs)
        assert sorted(map(tuple, found.drop(*names).collect())) == sorted(map(tuple, operator(plain).collect()))
        assert {tuple(r) for r in found.select(*names).collect()} == {tuple(names)}
