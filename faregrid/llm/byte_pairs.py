"""Byte-level BPE by recursive DuckDB queries, one database per partition.

A text falls into words by the vocabulary's split pattern.  Each word that a
partition has not met yet becomes one row per byte; a recursive query joins
neighbouring rows with the merge table and contracts each word's leftmost pair
of least rank until none is left.  Ordered aggregation then gives a word's ids
and, through the vocabulary, the bytes that they stand for.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the public rank files split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that touches other white space.
SPACES = re.compile(r"\s\s")
#: Each token is one private-use character, so that a word's state is one string.
FIRST_CHARACTER = 0xF0000
#: Bytes of a long word that are merged at once, and those that two such windows share; tokens are far shorter.
WINDOW, OVERLAP = 512, 128
#: Characters of state that one statement may start from.
STATE = 16_000_000

# Replacing all places of the leftmost pair of least rank at once gives what
# contracting the leftmost one again and again gives, unless the new token could
# join a neighbour at a still lower rank or equal pairs could overlap ("alone").
MERGE_SQL = """
WITH RECURSIVE state(word, tokens, step) AS (
    SELECT word, tokens, 0 FROM words
    UNION ALL
    SELECT word, CASE WHEN best & 1 = 1
                      THEN left(tokens, pos - 1) || chr(first_character() + rank) || substr(tokens, pos + 2)
                      ELSE replace(tokens, substr(tokens, pos, 2), chr(first_character() + rank)) END, step + 1
    FROM (
        SELECT word, tokens, step, best, (best >> 33)::INT AS rank, ((best >> 1) & 4294967295)::INT AS pos
        FROM (
            SELECT p.word, any_value(p.tokens) AS tokens, any_value(p.step) AS step, min(m.priority + 2 * p.pos) AS best
            FROM (SELECT word, tokens, step, unnest(t) AS a, unnest(t[2:]) AS b, generate_subscripts(t, 1) AS pos
                  FROM (SELECT *, string_split(tokens, '') AS t FROM state WHERE length(tokens) > 1)) p
            JOIN merges m ON m.pair = p.a || p.b
            GROUP BY p.word
        )
    )
), final AS (
    SELECT word, arg_max(tokens, step) AS tokens FROM state GROUP BY word
), positions AS (
    SELECT word, unnest(t) AS token, generate_subscripts(t, 1) AS pos FROM (SELECT word, string_split(tokens, '') AS t FROM final)
)
SELECT word, any_value(f.tokens) AS tokens, unhex(string_agg(v.bytes, '' ORDER BY pos)) AS decoded
FROM positions JOIN vocabulary v USING (token) JOIN final f USING (word) GROUP BY word ORDER BY word
"""


def read_ranks(tiktoken_file: str) -> dict[bytes, int]:
    """Ranks by token from the text of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, tiktoken_file.splitlines())}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens that joins to a token: ``(pair, priority)``, by rank, with the lowest bit for "alone"."""
    lower = {part for token, rank in ranks.items() for k in range(1, len(token))
             if token[:k] in ranks and token[k:] in ranks for part in (token[:k], token[k:]) if ranks[part] > rank}
    rows = []
    for token, rank in ranks.items():
        pairs = [(token[:k], token[k:]) for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        overlap = len(pairs) > 1 and not {a for a, _ in pairs}.isdisjoint(b for _, b in pairs)
        rows += [(character(ranks[a]) + character(ranks[b]), (rank << 33) + (overlap or token in lower)) for a, b in pairs]
    return pa.table({"pair": pa.array([pair for pair, _ in rows], pa.string()), "priority": pa.array([p for _, p in rows], pa.int64())})


def character(token_id: int) -> str:
    """The character that stands for a token; there are about 131,000."""
    return chr(FIRST_CHARACTER + token_id)


class Encoder:
    """Ids and decoded bytes of texts; remembers about ``remembered`` words."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table, pattern: str = SPLIT, remembered: int = 500_000):
        self.ranks, self.split, self.remembered = ranks, regex.compile(pattern).findall, remembered
        self.pieces: dict[str, tuple[bytes, bytes]] = {}
        self.ids: dict[str, bytes] = {}
        self.decoded: dict[str, bytes] = {}
        self.bytes = {b: character(ranks[bytes([b])]) for b in range(256)}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[list(self.tokens)] = list(map(len, self.tokens.values()))
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self.db.execute(f"CREATE MACRO first_character() AS {FIRST_CHARACTER}")
        vocabulary = pa.table({"token": list(map(character, ranks.values())), "bytes": [t.hex() for t in ranks]})
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS FROM given")
            self.db.unregister("given")

    def merge(self, words: list[str], at_once: int = 50_000) -> Iterator[tuple[np.ndarray, bytes]]:
        """Ids and decoded bytes of words whose tokens so far are given as characters."""
        # A word's rows each hold its state, so long words take a statement of few.
        weights = np.cumsum([len(w) ** 2 for w in words]) // STATE + np.arange(len(words)) // at_once
        for part in np.split(np.arange(len(words)), np.flatnonzero(np.diff(weights)) + 1):
            self.db.register("words", pa.table({"word": part, "tokens": pa.array([words[n] for n in part], pa.string())}))
            found = self.db.sql(MERGE_SQL).to_arrow_table()
            self.db.unregister("words")
            for tokens, decoded in zip(found["tokens"].to_pylist(), found["decoded"].to_pylist()):
                yield (np.frombuffer(tokens.encode("utf-32-le"), "<u4") - FIRST_CHARACTER).astype("<u4"), decoded

    def merge_long(self, word: str) -> tuple[np.ndarray, bytes]:
        """As ``merge`` for one word of any length, by windows that overlap.

        Ids are a word's own if every two neighbours among them also follow each
        other in the ids of some part of it.  So two windows join at a token that
        both have at one place.  Where they have none, as in a repeated letter,
        the later window starts at a token of the one before instead.
        """
        step, known = WINDOW - OVERLAP, {}

        def window(start: int) -> tuple[np.ndarray, np.ndarray]:
            part = word[start:start + WINDOW]
            if part not in known:
                known[part] = next(self.merge([part]))[0]
            ids = known[part]
            return ids, start + np.cumsum(self.sizes[ids]) - self.sizes[ids]

        parts = list({word[n:n + WINDOW] for n in range(0, len(word), step)})
        known.update(zip(parts, [ids for ids, _ in self.merge(parts)]))
        (ids, places), end, done = window(0), WINDOW, []
        while end < len(word):
            for start in ((end - OVERLAP) // step * step, int(places[np.searchsorted(places, end - OVERLAP)])):
                more, further = window(start)
                _, here, there = np.intersect1d(places, further, assume_unique=True, return_indices=True)
                same = np.flatnonzero(ids[here] == more[there])
                if len(same):
                    break
            else:
                return next(self.merge([word]))
            done.append(ids[:here[same[0]]])
            ids, places, end = more[there[same[0]]:], further[there[same[0]]:], start + WINDOW
        ids = np.concatenate([*done, ids])
        return ids, b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def learn(self, words: list[str]) -> None:
        """Encode words that are not known yet."""
        # A word that is a token itself is never split.
        tokens = [w.decode("latin-1").translate(self.bytes) if (i := self.ranks.get(w)) is None else character(i) for w in map(str.encode, words)]
        short = [n for n, t in enumerate(tokens) if len(t) <= WINDOW]
        for n, (ids, decoded) in zip(short, self.merge([tokens[n] for n in short])):
            self.pieces[words[n]] = ids.tobytes(), decoded
        for word, t in zip(words, tokens):
            if len(t) > WINDOW:
                ids, decoded = self.merge_long(t)
                self.pieces[word] = ids.tobytes(), decoded

    def chunks(self, text: str) -> list[str]:
        """The text cut before single spaces, where a word always begins; whole if other white space stands together."""
        if not text or text[0].isspace() or text[-1].isspace() or SPACES.search(text):
            return [text]
        first, *rest = text.split(" ")
        return [first, *[" " + chunk for chunk in rest]]

    def __call__(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Each text's ids as little-endian 32-bit integers, and the bytes that they decode to."""
        cut = [self.chunks(text) for text in texts]
        met = set().union(*cut)
        if len(self.ids) > self.remembered:
            self.ids, self.decoded, self.pieces = {}, {}, {}
        split = {chunk: self.split(chunk) for chunk in met.difference(self.ids)}
        self.learn(list(set().union(*split.values()).difference(self.pieces)))
        for chunk, words in split.items():
            found = [self.pieces[w] for w in words]
            self.ids[chunk], self.decoded[chunk] = (found[0] if len(found) == 1 else
                                                    (b"".join([i for i, _ in found]), b"".join([d for _, d in found])))
        for chunks in cut:
            yield b"".join(map(self.ids.__getitem__, chunks)), b"".join(map(self.decoded.__getitem__, chunks))


def encode(docs: DataFrame, tiktoken_file: str, pattern: str = SPLIT, batch_chars: int = 4_000_000) -> DataFrame:
    """Encode and decode every text: ``(doc_id, ids, decoded)``, ids as little-endian 32-bit integers.

    Needs columns ``doc_id`` and ``text``; others are ignored.
    ``tiktoken_file`` is the text of a rank file.  A null or empty text has no
    ids.  Repeated rows stay repeated; an empty table gives no rows.
    """
    return _encoded(docs, tiktoken_file, pattern, batch_chars, lambda ids, decoded: (ids, decoded), "ids binary, decoded binary")


def encode_digests(docs: DataFrame, tiktoken_file: str, pattern: str = SPLIT, batch_chars: int = 4_000_000) -> DataFrame:
    """As ``encode``, with the count of ids and SHA-256 of both: ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``."""
    return _encoded(docs, tiktoken_file, pattern, batch_chars, lambda ids, decoded: (
        len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()),
        "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _encoded(docs: DataFrame, tiktoken_file: str, pattern: str, batch_chars: int, shape, columns: str) -> DataFrame:
    ranks = read_ranks(tiktoken_file)
    merges = merge_table(ranks)
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names = [c.split() for c in f"doc_id long, {columns}".split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks, merges, pattern)
        for whole in batches:
            lengths = np.cumsum([len(t.as_py()) for t in whole.column(1)])
            cuts = [0, *np.flatnonzero(np.diff(lengths // batch_chars, prepend=0)).tolist(), len(lengths)]
            for a, b in zip(cuts, cuts[1:]):
                ids, texts = (c.to_pylist() for c in whole.slice(a, b - a).columns)
                rows = [(i, *shape(*found)) for i, found in zip(ids, encoder(texts))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, types[kind]) for c, (_, kind) in zip(zip(*rows) if rows else [()] * len(names), names)], names=[n for n, _ in names])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id long, {columns}")
