"""The operators of this package applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm import (backoff, bit_slices, byte_pairs, collocations, host_paths, language, packing, secrets,
                          sentence_spans, simhash, suffix_passes)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the plain kinds, a digest of their places, and all places."""
    found = secrets.secret_spans(_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE))
    counts = [F.size(F.filter(F.transform("spans", lambda s: s["kind"]), F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}")
              for kind in secrets.BASE]
    live = F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live")
    return found.select("doc_id", *counts, F.sha2(secrets.listed(plain), 256).alias("base_sha256"),
                        secrets.listed(F.col("spans")).alias("spans"), live)


def held_out() -> F.Column:
    """Documents that no language model learns from: a quarter of them, by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a field trained on those that are not held out."""
    docs = _table(spark, folder, "documents")
    model = language.learn(docs.where(~held_out()))
    return language.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector, among all others."""
    vectors = _table(spark, folder, "embeddings")
    return bit_slices.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5).withColumn("rank", F.col("rank").cast("int"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-copies of every document."""
    found = simhash.near_copies(_table(spark, folder, "documents"), words=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of every document, decoded again, as digests."""
    return byte_pairs.encode_digests(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of at most 2,048."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand earlier in the table."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return sentence_spans.remove_repeats(docs)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return host_paths.extract(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document's words."""
    return backoff.score(_table(spark, folder, "documents"))


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes without 50-byte strings that an earlier document has, as counts and a digest."""
    left = suffix_passes.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return left.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def phrases_that_belong_together(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most telling phrases of two and three words in each language."""
    return collocations.collocations(_table(spark, folder, "documents"))
