"""From raw documents to packed training sequences, one operator at a time.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before
it kept, and the folder of the source tables.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm import language, packing, queries, secrets, sentence_spans, simhash
from faregrid.llm.storage import keep, shared_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that have a language, and give those without a ``lang`` the predicted one.

    Texts without a letter go.  Without a labelled document to learn from, all
    others stay as they are.
    """
    model = language.learn(docs.where(~queries.held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"[\p{L}\p{M}]"))
    found = keep(language.identify(docs, model).where(F.col("lang_pred") != "und")
                 .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.min("lang_pred").alias("_lang")))
    joined = docs.join(found, docs["doc_id"].cast("long").eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_key"]))
    return joined.select(*[F.coalesce(docs[c], found["_lang"]).alias(c) if c == "lang" else docs[c] for c in docs.columns])


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return simhash.one_of_each(docs, words=4, distance=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has; documents left without text go."""
    cleaned = sentence_spans.remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.where((F.col("removed_sentences") == 0) | (F.length(F.trim("text")) > 0)).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 2,048."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again as the next one's input."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = f"{shared_folder(spark)}/pipeline-{uuid.uuid4().hex}"
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{n}")
        docs = spark.read.parquet(f"{place}/{n}")
    return docs
