"""Text operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faregrid.llm import (backoff, bit_slices, byte_pairs, graph, host_paths, language, packing, queries, secrets,
                          sentence_spans, simhash, spots)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, component_id int"


def frame(spark, texts, langs=None, sources=None):
    """Documents with made-up texts, and two more columns whose names operators also use."""
    rows = [(n, t, (langs or ["en"] * len(texts))[n], (sources or ["s"] * len(texts))[n], len(t or ""), "x", 1) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n, alphabet="abcdefgh"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    long = words(rng, 3000)
    return [None, "", " \n\t ", "a", "a", "One two three four five.", "one TWO three four five.", "\U0001f642 é ß́ ..", long, long + " x", "a" * 3000, "!!! ???"]


def test_simhash_groups(spark, odd_texts):
    rng = random.Random(1)
    base = words(rng, 400).split()
    near = []
    for _ in range(30):  # copies with a word or two changed, which chain into one group or a few
        copy = list(base)
        copy[rng.randrange(400)] = "changed"
        near.append(" ".join(copy))
    texts = odd_texts + near + [words(rng, 30) for _ in range(40)]
    prints = [simhash.fingerprint(t) & (1 << 64) - 1 for t in texts]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(texts)):
            for b in range(len(texts)):
                if (prints[a] ^ prints[b]).bit_count() <= 4 and root[b] > root[a]:
                    root[b], changed = root[a], True
    docs = frame(spark, texts)
    found = {r["doc_id"]: (r["fingerprint"] & (1 << 64) - 1, r["component_id"]) for r in simhash.near_copies(docs).collect()}
    assert found == dict(enumerate(zip(prints, root)))
    assert sorted(r["doc_id"] for r in simhash.one_of_each(docs).collect()) == sorted(set(root))
    assert simhash.one_of_each(docs.union(docs)).count() == len(set(root))
    assert simhash.near_copies(docs.limit(0)).count() == 0 and simhash.one_of_each(docs).columns == docs.columns


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).where("a <> 100")
    roots = {r["node"]: r["root"] for r in graph.components(links).collect()}
    assert roots == {n: 0 for n in range(1, 101)} | {n: 101 for n in range(102, 201)}


def test_secret_spans(spark):
    # Every credential here is made up for the test.
    texts = [None, "", "password=abc, token: abcdef", "secret=token:abcdefgh PASSWORD = 'hunter2222'", "AKIA" + "A" * 15 + " AKIA" + "B1" * 9,
             "é\U0001f642 api_key=0123456789abcdef0123456789", "x" + "0123456789abcdef" * 2 + "gh", "Aa0" * 10 + " shared", "Bb1" * 10, "Bb1" * 10,
             " ".join(f"token={n:06d}" for n in range(300))]
    docs = frame(spark, texts, sources=["a"] * 8 + ["b", "c", "a"])
    found = {r["doc_id"]: r["spans"] for r in secrets.secret_spans(docs).collect()}
    for n, text in enumerate(texts):
        plain = []
        for order, kind in enumerate(secrets.BASE):
            pattern, group, least = secrets.KINDS[kind]
            plain += [(m.start(), order, m.end()) for m in re.finditer(pattern, text or "", re.ASCII) if len(m.group(group)) >= least]
        assert [(s["start"], s["ord"], s["end"]) for s in found[n] if s["kind"] != "mixed"] == sorted(plain)
    assert [s["kind"] for s in found[7]] == [s["kind"] for s in found[8]] == [s["kind"] for s in found[9]] == ["mixed"]  # 8 and 9 are one text
    hidden = {r["doc_id"]: r["text"] for r in secrets.redact(docs).collect()}
    assert hidden[2] == "password=abc, [secret]" and hidden[5] == "é\U0001f642 [secret]" and hidden[0] is None and hidden[8] == "[secret]"
    assert hidden[10] == " ".join(["[secret]"] * 300)
    assert secrets.redact(docs.limit(0)).count() == 0


def test_widely_copied_values_and_addresses(spark):
    # Every credential here is made up for the test.
    hot, spread, real, address = "Cc2" * 10, "Dd3" * 10, "Ee4" * 10, "see https://www.example.com/Blog/2024/05/How-to-cook-rice ok"
    texts = [f"{n} {hot}" for n in range(20)] + [f"{n} {spread}" for n in range(5)] + [f"a {real}", f"b {real}", address, f"{address}?key={'Ff5' * 10}"]
    sources = ["a"] * 20 + list("abcde") + ["a", "b", "a", "a"]
    hidden = [r["text"] for r in secrets.redact(frame(spark, texts, sources=sources)).orderBy("doc_id").collect()]
    assert hidden == texts[:25] + ["a [secret]", "b [secret]", address, f"{address}?key=[secret]"]


def test_owners_of_a_value_in_one_copied_text(spark):
    # Every credential here is made up for the test.
    example, own = "Gg6" * 10, "Hh7" * 10
    texts = [f"copy {example}"] * 50 + [f"own {own}"] * 2
    sources = [f"s{n}" for n in range(50)] + ["a", "b"]
    found = {r["doc_id"]: r["spans"] for r in secrets.secret_spans(frame(spark, texts, sources=sources)).collect()}
    assert all(found[n] == [] for n in range(50))
    assert [(s["owners"], s["repositories"], s["live"]) for n in (50, 51) for s in found[n]] == [(2, 1, True)] * 2


def test_repeated_passages(spark, odd_texts):
    rng = random.Random(5)
    passage = ". ".join(words(rng, 15) for _ in range(4)) + "."
    single = words(rng, 60) + "."
    own = [words(rng, 20) + "." for _ in range(6)]
    texts = [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]} {passage} {own[3]}", f"{own[4]}\n{single}", f"{single}\n{own[5]}", *odd_texts[:4]]
    found = {r["doc_id"]: r for r in sentence_spans.remove_repeats(frame(spark, texts)).collect()}
    assert found[0]["text"] == texts[0] and found[2]["text"] == texts[2]
    assert found[1]["text"] == f"{own[2]} {own[3]}" and found[3]["text"] == own[5]
    assert [found[n]["text"] for n in range(4, 8)] == texts[4:]
    assert "".join(re.findall(r"\s*(?:\S*[^\s.!?][^\S\n]+(?=\S)){0,11}\S+\s*", texts[1])) == texts[1]


def test_passages_without_a_full_stop(spark):
    rng = random.Random(12)
    passage = words(rng, 60, "klmnop")
    own = [words(rng, n, "abcdef") for n in (5, 9, 16, 30)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage} {own[3]}", f"{own[1]} {passage}"]
    found = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeats(frame(spark, texts)).collect()}
    assert found[0] == texts[0]
    for n, around in ((1, own[2:]), (2, own[1:2])):
        left = found[n].split()
        assert [w for w in left if w[0] in "abcdef"] == " ".join(around).split()
        assert sum(w[0] in "klmnop" for w in left) <= 24  # less than a piece at either end


def test_passages_of_short_lines(spark):
    rng = random.Random(13)
    lines = [f"{n} {words(rng, 2, 'klmnop')}" for n in range(40)]
    own = [words(rng, 12, "abcdef") + "." for _ in range(6)]
    long = words(rng, 12, "klmnopqrstuvwxyz") + " and a good deal more."
    few = "\n".join(lines[:3])
    texts = ["\n".join([own[0], *lines, own[1]]), "\n".join([own[2], *lines, own[3]]),
             "\n".join([own[4], long, long[::-1], *lines[5:8], own[5]]), "\n".join([own[3], long, long[::-1], *lines[5:8], own[0]]), few]
    found = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeats(frame(spark, texts)).collect()}
    assert found[0] == texts[0] and found[1] == f"{own[2]}\n{own[3]}" and found[2] == texts[2]
    assert found[3] == f"{own[3]}\n{own[0]}"  # short lines at the end of a passage go with it
    assert found[4] == few  # too short for a passage


def test_packing(spark, odd_texts):
    vocabulary = queries.tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(vocabulary)
    rng = random.Random(2)
    texts = odd_texts + [words(rng, rng.randint(1, 900)) for _ in range(150)] + ["It's 3.5, ΑΣ. é, \x01 \xa0x"]
    found = packing.pack(frame(spark, texts), vocabulary).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for n, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[n], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids)) and r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048
    assert sum(r["length"] for r in found) > 0.9 * 2048 * (len(sequences) - 1)
    assert packing.pack(frame(spark, texts).limit(0), vocabulary).count() == 0


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(700, 8)) / 3, 1)  # coarse values give many ties
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(900, None), (901, [None] + [0.1] * 7), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = table.where("vec_id % 50 = 0")
    found = defaultdict(list)
    for r in bit_slices.top_k(table, asked, block_rows=200, query_rows=5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = np.floor(256 * vectors).astype(int)
    expected = {q: sorted(((n, int(s)) for n, s in enumerate(whole @ whole[q]) if n != q), key=lambda x: (-x[1], x[0]))[:5] for q in range(0, 700, 50)}
    assert found == expected
    assert bit_slices.top_k(table.limit(0), asked).count() == 0
    assert bit_slices.top_k(table.where("vec_id < 3"), asked.where("vec_id = 0")).count() == 2


def test_top_k_of_large_components(spark):
    rng = random.Random(15)
    rows = [(n, [rng.choice([-1, 1]) * rng.random() * rng.choice([10, 1e6, 5e6]) for _ in range(5)]) for n in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {n: [math.floor(256 * x) for x in v] for n, v in rows}
    scores = {q: sorted(((-sum(a * b for a, b in zip(whole[q], v)), n) for n, v in whole.items() if n != q))[:5] for q in (0, 1, 2)}
    found = bit_slices.top_k(table, table.where("vec_id < 3")).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in found] == [(q, n, min(-s, 2 ** 63 - 1)) for q in scores for s, n in scores[q]]
    # Scores beyond 64 bits are held at the largest number and tie.
    huge = spark.createDataFrame([(0, [1e300, 1.0]), (1, [1e300, 0.0]), (2, [1e18, 5.0]), (3, [-1e300, 0.0])], "vec_id long, embedding array<double>")
    found = bit_slices.top_k(huge, huge.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 2 ** 63 - 1), (2, 2 ** 63 - 1), (3, -2 ** 63)]


def test_byte_pairs_equal_tiktoken(spark, odd_texts):
    ranks = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})
    texts = odd_texts + ["  two  spaces\n\n and\ttabs ", "it's l'eau", "\x00\x01", "abab" * 200, "x  "]
    for r in byte_pairs.encode(frame(spark, texts), ranks).collect():
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == encoding.encode_ordinary(text) and r["decoded"].decode() == text
    assert byte_pairs.encode(frame(spark, texts).limit(0), ranks).count() == 0
    digests = byte_pairs.encode_digests(frame(spark, ["ab"]), ranks).first()
    assert digests["decoded_sha256"] == hashlib.sha256(b"ab").hexdigest()


def test_byte_pairs_of_very_long_words():
    ranks = byte_pairs.read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(14)
    encoder = byte_pairs.Encoder(ranks, byte_pairs.merge_table(ranks))
    texts = ["".join(rng.choices("ACGT", k=1_000_000)), "a" * 100_001, "=" * 5000, "\n" * 3001, "ab" * 3000 + "a" * 3000,
             "".join(rng.choices("etaoinshrdlu", k=30_000)), "".join(rng.choices("日本語文字é", k=5000)), "x" * 512, "x" * 513]
    for text, (ids, decoded) in zip(texts, encoder(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(text) and decoded.decode() == text


def test_languages_of_held_out_and_mixed_text(spark):
    rng = random.Random(6)
    make = {"en": lambda n: words(rng, n, "thewin"), "fr": lambda n: words(rng, n, "éèauxl"), "de": lambda n: words(rng, n, "schßüz")}
    texts, langs = zip(*[(make[lang](rng.randint(3, 200)), lang) for lang in make for _ in range(40)])
    model = language.learn(frame(spark, list(texts), list(langs)))
    tests = [(make[lang](50), lang) for lang in make for _ in range(10)]
    odd = [None, "", "123 !!", "\U0001f642"]
    found = {r["doc_id"]: r for r in language.identify(frame(spark, [t for t, _ in tests] + odd), model).collect()}
    assert [found[n]["lang_pred"] for n in range(30)] == [lang for _, lang in tests]
    assert all((found[n]["lang_pred"], found[n]["score"]) == ("und", 0.0) for n in range(30, 34))
    import pyarrow as pa
    means, count = language.predict(model, pa.array([make["en"](60) + " " + make["fr"](60)]))
    assert count[0] == 120 and 0.4 < means[0][model.languages.index("en")] < 0.6
    assert language.identify(frame(spark, ["a"]), language.learn(frame(spark, ["a"]).limit(0))).first()["lang_pred"] == "und"


def test_forward_backward_sums_over_all_paths():
    from itertools import product
    rng = np.random.default_rng(1)
    scores, transitions = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    total = np.zeros((4, 3))
    for path in product(range(3), repeat=4):
        weight = np.exp(sum(scores[0, t, y] for t, y in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
        total[range(4), path] += weight
    assert np.allclose(language.forward_backward(scores, transitions)[0][0], total / total.sum(1, keepdims=True))


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><ul><li><a href=/>Menu</a></ul></nav>
<div class="cookie-notice">We use cookies</div><div class="wrap"><div class="post-{n}"><h1>A  title &amp; more</h1><p>First <b>bold</b>
 words<br>go on.<p>Second &eacute; paragraph {n} with a good many words in it.<div class="ad">Buy</div><ul><li>Item one<li>Item two</ul><script>x("</p>")</script></div>
<div class=sidebar>Other posts and links</div><div id="comments"><p>A reader comment that is very long, longer than the text of the article itself, and goes on and on and on for no good reason.</p></div></div>
<form>Mail <input></form><footer>&copy; Site</footer>"""


def test_main_text(spark):
    expected = "A title & more\n\nFirst bold words go on.\n\nSecond é paragraph {n} with a good many words in it.\n\nItem one\n\nItem two"
    rows = [(n, "http://a.example/x", PAGE.replace("{n}", str(n))) for n in range(5)] + [(5, None, None), (6, "bad url", ""), (7, "http://a.example", "<p>Plain")]
    found = {r["page_id"]: r["text"] for r in host_paths.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {n: expected.replace("{n}", str(n)) for n in range(5)} | {5: "", 6: "", 7: "Plain"}


def test_main_text_in_forms_and_widgets():
    story = "<p>" + "A long first paragraph. " * 5 + "</p>", "<p>" + "Then a second one. " * 6 + "</p>"
    side = "<div class=sidebar>Other posts</div><nav><a href=/>Menu</a></nav>"
    expected = "\n\n".join(" ".join(p[3:-4].split()) for p in story)
    for page in (f"<body><form id=form1><div>{''.join(story)}</div>{side}</form>", f"<body><div class=has-sidebar><div>{''.join(story)}</div>{side}</div>",
                 "<body><div class=page>" + "".join(f'<div class="elementor-widget text">{p}</div>' for p in story) + f"</div>{side}",
                 f"<html><head><title>T</title><body><div>{''.join(story)}</div>{side}", f"<head><meta charset=utf-8><div>{''.join(story)}</div>{side}"):
        assert host_paths.main_text(page) == expected


def test_main_text_with_title_and_lead_outside():
    links = "<div class=more><ul>" + "<li><a href=/>Another story of the day</a>" * 9 + "</ul></div>"
    page = f"<body><div>{links}<article><h1>Title</h1><div class=lead><p>The lead.</div><div class=body>{'<p>Some more words.' * 9}</div></article></div>"
    assert host_paths.main_text(page) == "\n\n".join(["Title", "The lead."] + ["Some more words."] * 9)


STORY = "<p>" + "The story goes on for a while. " * 12 + "</p>"
TOLD = " ".join(["The story goes on for a while."] * 12)


@pytest.mark.parametrize("page, expected", [
    (f"<body><div class=box><p>Our new phone is out now.</div><div class=post><h1>T</h1>{STORY}</div>", ["T", TOLD]),
    (f"<body><div class=post><h1>T</h1>{STORY}</div><div class=bottom>Copyright by the site, all rights reserved.</div>", ["T", TOLD]),
    (f"<body><article><header><h1>T</h1></header>{STORY}</article>", ["T", TOLD]),
    (f"<body><article>{STORY}<section class=related-work><p>Others did it before.</section><div class=related-posts><p>More</div></article>", [TOLD, "Others did it before."]),
    (f"<body><article>{STORY}<p class=share-price>It rose.</p><div class=share>Send</div></article>", [TOLD, "It rose."]),
])
def test_names_of_parts_decide_only_outside_the_main_text(page, expected):
    assert host_paths.main_text(page) == "\n\n".join(expected)


def test_pages_of_a_host_decide_together(spark):
    """A made-up page whose story is shorter than the talk beside it is read as the host's other pages are."""
    page = "<body><div class=story>{}</div><div class=talk>{}</div>"
    odd = page.format("<p>A short story.", STORY)
    rows = [(n, "http://a.example/x", page.format(STORY, "<p>Talk.")) for n in range(4)] + [(4, "http://a.example/y", odd), (5, "http://b.example", odd)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in host_paths.extract(frame.union(frame.where("page_id = 4"))).collect()}
    assert found == dict.fromkeys(range(4), TOLD) | {4: "A short story.", 5: TOLD}
    assert host_paths.extract(frame.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<b>x", "<div>x", "<div class=ad>x", "<b></i><p>x"])
def test_time_grows_with_the_page_however_deep_it_is(piece):
    from time import process_time

    def seconds(n):
        start = process_time()
        host_paths.main_text(piece * n)
        return process_time() - start

    seconds(100)
    assert seconds(30_000) < 30 * max(seconds(3_000), 0.02)


def test_spot_signatures(spark, odd_texts):
    rng = random.Random(8)
    base = " the ".join(words(rng, 3, "bcdfg") for _ in range(60))
    texts = [base, base + " of end", base.upper(), " the ".join(words(rng, 3, "bcdfg") for _ in range(60)), "the of and " * 5000, *odd_texts]
    docs = frame(spark, texts)
    sets = {r["doc_id"]: r["s"] for r in docs.select("doc_id", spots.signatures(F.col("text")).alias("s")).collect()}
    assert sets[0] == sets[2] and len(sets[0]) >= 55 and sets[4] and sets[5] == [] == sets[6]
    like = lambda a, b: len(set(a) & set(b)) / len(set(a) | set(b)) if a or b else 1.0
    pairs = {(r["doc_id"], r["other_id"]) for r in spots.near_copies(docs).collect()}
    first = {tuple(s): min(n for n in sets if sets[n] == s) for s in sets.values()}
    expected = {(a, other) for a in sets for s, other in first.items() if list(s) != sets[a] and like(sets[a], s) >= 0.8}
    assert {p for p in pairs if p[1] is not None} == expected and (0, 1) in expected and len({a for a, _ in pairs}) == len(texts)


def test_backoff_scores(spark, odd_texts):
    rng = random.Random(9)
    texts = [words(rng, 60, "abc") for _ in range(20)] + odd_texts[:7]
    split = [(t or "").lower().split() for t in texts]
    uses, pairs = Counter(w for s in split for w in s), Counter(p for s in split for p in zip(s, s[1:]))
    total = sum(uses.values())
    for size in (100, 1_000_000):  # many slices, and one or two
        found = backoff.score(frame(spark, texts), slice_chars=size).collect()
        assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
        for r in found:
            s = split[r["doc_id"]]
            own, logs = Counter(zip(s, s[1:])), [np.log(0.4 * uses[s[0]] / total)] if s else []
            for a, b in zip(s, s[1:]):
                others = pairs[a, b] - own[a, b]
                logs.append(np.log(others / uses[a]) if others else np.log(0.4 * uses[b] / total))
            assert r["n_words"] == len(s) and (r["log_score"] is None if not s else abs(r["log_score"] - np.mean(logs)) < 1e-9)
    assert backoff.score(frame(spark, texts).limit(0)).count() == 0


def test_pipeline_on_odd_rows(spark, tmp_path, odd_texts):
    import corpus_pipeline
    rng = random.Random(10)
    texts = odd_texts + [words(rng, 80, "thewin") for _ in range(20)]
    docs = frame(spark, texts).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= 20
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_pipeline_fills_in_missing_languages(spark, tmp_path):
    import corpus_pipeline
    rng = random.Random(16)
    make = {"en": "thewin", "fr": "éèauxl"}
    langs = [rng.choice(["en", "fr"]) for _ in range(120)]
    docs = frame(spark, [words(rng, 60, make[lang]) for lang in langs], langs)
    some = docs.withColumn("lang", F.when(F.col("doc_id") % 5 > 0, F.col("lang")))
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, some, str(tmp_path)).collect()}
    assert kept == dict(enumerate(langs))


def test_pipeline_keeps_unlabelled_texts(spark, tmp_path, odd_texts):
    import corpus_pipeline
    docs = frame(spark, odd_texts).withColumn("lang", F.lit(None).cast("string"))
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()}
    assert kept == {n for n, t in enumerate(odd_texts) if any(c.isalpha() for c in t or "")}
