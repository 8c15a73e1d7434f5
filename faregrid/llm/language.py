"""Language of words and documents by a linear-chain conditional random field.

Every word has features: prefixes, suffixes, letter n-grams and the word itself
as a lexicon entry, hashed to a fixed number of weights.  Transitions between
neighbouring words' languages are learned with them, from lines that switch
language in the middle as well as from whole ones.  Forward-backward gives
every word's probability of each language in its context; a document's
language is the one with the highest mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that stand in one chain; longer texts are cut into chains of this length.
CHAIN = 32
SLOTS = 1 << 18
#: Letters of a word's start and end that its features see.
SEEN = 12


def word_list(texts: pa.Array) -> pa.ListArray:
    """Words of every text: runs of letters, in lower case."""
    return pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}]+")


def features(words: pa.Array) -> np.ndarray:
    """Weight slots of every word: ``(word, feature)``."""
    text = pc.utf8_slice_codeunits(words, 0, SEEN).to_numpy(zero_copy_only=False)
    letters = np.array(text, f"<U{SEEN}").view(np.uint32).reshape(len(words), SEEN).astype(np.uint64)
    ending = np.array(pc.utf8_reverse(pc.utf8_slice_codeunits(pc.utf8_reverse(words), 0, 4)).to_numpy(zero_copy_only=False), "<U4")
    # The last letters stand at the right, so that endings of words of any length line up.
    tail = np.array(np.char.rjust(ending, 4), "<U4").view(np.uint32).reshape(len(words), 4).astype(np.uint64)
    odd = np.uint64(0x9E3779B97F4A7C15)

    def slot(kind: int, parts: np.ndarray) -> np.ndarray:
        h = np.full(len(parts), kind, np.uint64)
        for k in range(parts.shape[1]):
            h = (h ^ parts[:, k]) * odd
            h ^= h >> np.uint64(29)
        return (h * odd >> np.uint64(46)).astype(np.int64)

    found = [slot(1, letters)] + [slot(1 + n, letters[:, :n]) for n in (1, 2, 3)] + [slot(4 + n, tail[:, -n:]) for n in (1, 2, 3, 4)]
    for n in (2, 3):
        for k in range(1, 8, 2):
            found.append(np.where(letters[:, k + n - 1] > 0, slot(8 + n, letters[:, k:k + n]), 0))
    return np.stack(found, 1)


@dataclass
class Model:
    """Languages with the weights of their features and transitions; slot 0 is always zero."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: pa.Array) -> np.ndarray:
        """Score of every language for every word by its features alone."""
        out = np.zeros((len(words), len(self.languages)), np.float32)
        for k in range(0, len(words), 50_000):
            slots = features(words.slice(k, 50_000))
            for column in slots.T:
                out[k:k + len(slots)] += self.weights[column]
        return out


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities ``(chain, place, label)`` of all chains at once, with both passes' messages."""
    n, length, labels = scores.shape
    local = np.exp(scores - scores.max(2, keepdims=True))
    step = np.exp(transitions - transitions.max()).astype(local.dtype)
    forward, backward = np.empty_like(local), np.empty_like(local)
    message = np.full((n, labels), 1 / labels, local.dtype)
    for t in range(length):
        message = local[:, t] * (message @ step if t else message)
        message /= message.sum(1, keepdims=True)
        forward[:, t] = message
    message = np.full((n, labels), 1 / labels, local.dtype)
    for t in range(length - 1, -1, -1):
        backward[:, t] = message
        message = (message * local[:, t]) @ step.T
        message /= message.sum(1, keepdims=True)
    both = forward * backward
    return both / both.sum(2, keepdims=True), forward, backward * local


def train(texts: list[str], labels: list[str], rounds: int = 6, words_of_each: int = 400, seed: int = 7) -> Model:
    """Fit the field to labelled texts by stochastic gradient steps on the likelihood of whole chains.

    At most ``words_of_each`` words of a text are used, from a random place.
    Half of the chains are joined from two texts, as code-switched text is.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    lists = word_list(pa.array(texts, pa.string()))
    coded = lists.flatten().dictionary_encode()
    codes, ends = coded.indices.to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    filled = pc.not_equal(pc.utf8_length(coded.dictionary), 0).to_numpy(zero_copy_only=False)
    slots = features(coded.dictionary)
    chains, truth = [], []
    for a, b, label in zip(ends, ends[1:], labels):
        words = codes[a:b][filled[codes[a:b]]]
        start = rng.integers(0, max(1, len(words) - words_of_each + 1))
        words = words[start:start + words_of_each]
        for k in range(0, len(words) - CHAIN + 1, CHAIN):
            chains.append(words[k:k + CHAIN])
            truth.append(np.full(CHAIN, languages.index(label)))
        if 0 < len(words) < CHAIN:  # a short text, repeated to the length of a chain
            chains.append(np.resize(words, CHAIN))
            truth.append(np.full(CHAIN, languages.index(label)))
    model = Model(languages, np.zeros((SLOTS, len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32))
    if not chains:
        return model
    x, y = np.array(chains), np.array(truth)
    other, switch = rng.permutation(len(x)), rng.integers(1, CHAIN, len(x))
    late = (np.arange(CHAIN) >= switch[:, None]) & (rng.random(len(x)) < 0.5)[:, None]
    x, y = np.where(late, x[other], x), np.where(late, y[other], y)
    squares, rate = np.full_like(model.weights, 1e-2), 0.1
    for _ in range(rounds):
        for batch in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            used = slots[x[batch]]
            scores = model.weights[used].sum(2)
            marginal, forward, later = forward_backward(scores, model.transitions)
            error = np.eye(len(languages), dtype=np.float32)[y[batch]] - marginal
            step = np.exp(model.transitions - model.transitions.max())
            pairs = forward[:, :-1, :, None] * step * later[:, 1:, None, :]
            pairs /= pairs.sum((2, 3), keepdims=True)
            seen = np.zeros_like(model.transitions)
            np.add.at(seen, (y[batch][:, :-1].ravel(), y[batch][:, 1:].ravel()), 1)
            model.transitions += 0.5 * (seen - pairs.sum((0, 1))) / (len(batch) * CHAIN)
            touched, where = np.unique(used.ravel(), return_inverse=True)
            errors = np.repeat(error.reshape(-1, len(languages)), used.shape[2], 0)
            change = np.stack([np.bincount(where.ravel(), errors[:, k], len(touched)) for k in range(len(languages))], 1)
            squares[touched] += change ** 2
            model.weights[touched] += rate * change / np.sqrt(squares[touched])
            model.weights[0] = 0
    return model


def predict(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Mean probability of each language over the words of every text, and the number of words."""
    lists = word_list(texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    owner = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    filled = pc.not_equal(pc.utf8_length(coded.dictionary), 0).to_numpy(zero_copy_only=False)[codes]
    codes, owner = codes[filled], owner[filled]
    words = np.bincount(owner, minlength=len(texts))
    # Each text takes whole chains; places behind its last word have no evidence.
    chains = -(-words // CHAIN)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(words) - words, words) + np.repeat((np.cumsum(chains) - chains) * CHAIN, words)
    emissions = model.emissions(coded.dictionary)
    total = np.zeros((len(texts), len(model.languages)))
    scores = np.zeros((int(chains.sum()) * CHAIN, len(model.languages)), np.float32)
    scores[place] = emissions[codes]
    scores = scores.reshape(-1, CHAIN, len(model.languages))
    for k in range(0, len(scores), 4096):
        scores[k:k + 4096] = forward_backward(scores[k:k + 4096], model.transitions)[0]
    found = scores.reshape(-1, len(model.languages))[place]
    for k in range(len(model.languages)):
        total[:, k] = np.bincount(owner, found[:, k], len(texts))
    return total / np.maximum(words, 1)[:, None], words


def learn(labelled: DataFrame, texts_of_each: int = 600, stretch_chars: int = 4_000, **options) -> Model:
    """Train on a sample of ``labelled`` rows ``(text, lang)``, about ``texts_of_each`` for each language.

    Of a longer text, a stretch of ``stretch_chars`` from anywhere in it is used.  The sample follows a hash of the text, so the same rows give the same model.
    Rows without a text or language are left out.
    """
    rows = labelled.where("text is not null and lang is not null").select(
        "text", "lang", F.pmod(F.xxhash64("text"), F.lit(1 << 30)).alias("h"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return Model([], np.zeros((SLOTS, 0), np.float32), np.zeros((0, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(min(1, texts_of_each / n) * (1 << 30)))])
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - stretch_chars, F.lit(0)) + 1) + 1
    stretch = F.substring(F.col("text"), start.cast("int"), F.lit(stretch_chars))
    # Copies of one text share its hash, so each text counts once and the sample stays bounded.
    sample = rows.where(F.col("h") < share[F.col("lang")]).select("lang", stretch.alias("text"), "h").dropDuplicates(["h", "lang"])
    found = sample.orderBy("h", "lang").limit(2 * texts_of_each * len(counts)).collect()
    return train([r["text"] for r in found], [r["lang"] for r in found], **options)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Language of every whole text: ``(doc_id, text_key, lang_pred, score)``.

    Needs columns ``doc_id`` and ``text``; others are never read.  ``score`` is the
    language's mean probability over the words.  A text without a letter, null
    and empty ones included, is ``und`` with score 0, as is every text if the model
    knows no language.  ``text_key`` is a hash of the text.  Repeated rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"])
        for whole in batches:
            for k in range(0, len(whole), 500):
                batch = whole.slice(k, 500)
                if not model.languages:
                    best, score = np.full(len(batch), 0), np.zeros(len(batch))
                else:
                    means, words = predict(model, batch.column(2))
                    best, score = np.where(words > 0, means.argmax(1), -1), np.clip(means.max(1), 0, 1)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names[best].tolist(), pa.string()), pa.array(score)],
                                                 names=["doc_id", "text_key", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key long, lang_pred string, score double")
