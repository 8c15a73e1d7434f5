"""Document fingerprints from the content words that follow common words (SpotSigs).

Running text is full of articles, prepositions and the like; lists, menus and
other template text is not.  Each common word is an anchor, and the content
words after it form a signature.  A document's fingerprint is its set of
signatures.  Sets of very different size cannot be alike, so documents are
compared only within and between neighbouring classes of set size.  All steps
are built-in SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.storage import keep

#: The most common words of English, German, French and Spanish text.
ANCHORS = """
a about an and are as at be by for from had has have he his in is it not of on or that the their they this to was were what which with
auch auf das dem den der des die ein eine für im ist mit nicht sich und von werden zu
au avec ce dans des du elle en est et il la le les pas pour que qui sur un une
al como con de del el es las lo los más no para por se su una y
""".split()


def signatures(text: Column, chain: int = 2) -> Column:
    """Sorted distinct 32-bit hashes of the ``chain`` content words after every anchor.

    The start of a text counts as an anchor, so only a text without any letter
    or digit has none; common words inside a chain are skipped.  Null gives an empty array.
    """
    anchors = "|".join(sorted(set(ANCHORS)))
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    marked = F.concat(F.lit("~"), F.ltrim(F.regexp_replace(words, rf"(?<= )(?:(?:{anchors}) )++", "~")))
    # A text of common words alone keeps them as its content.
    content = F.when(marked.rlike(r"[^~ ]"), marked).otherwise(F.concat(F.lit("~"), F.trim(words)))
    spots = F.regexp_extract_all(content, F.lit(rf"~(?=~?([^~ ]+(?:[ ~]+[^~ ]+){{0,{chain - 1}}}))"), F.lit(1))
    return F.coalesce(F.array_sort(F.array_distinct(F.transform(spots, lambda s: F.hash(F.translate(s, "~", " "))))), F.array().cast("array<int>"))


def as_text(spots: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(spots, lambda s: F.substring(F.hex(s.cast("long") + F.lit(1 << 35)), -8, 8)), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two fingerprints; 0 without comparing them where their sizes rule out ``least``.

    Two empty fingerprints are alike (1), an empty and another one are not (0).
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when((small == 0) | (small < least * large), 0.0)
            .otherwise(common / (F.size(a) + F.size(b) - common)).cast("double"))


def size_class(spots: Column, least: float) -> Column:
    """Class of set size: sets that are ``least`` alike are in one class or in neighbouring ones."""
    return F.floor(F.log(F.size(spots).cast("double")) / -math.log(least) + 1e-9).cast("int")


def near_copies(docs: DataFrame, least: float = 0.8, chain: int = 2) -> DataFrame:
    """Pairs of distinct fingerprints at least ``least`` alike, and who has them.

    Needs columns ``doc_id`` and ``text``.  Returns ``(doc_id, first_id, other_id,
    likeness)``: every row has the smallest doc_id of its own fingerprint as
    ``first_id``, and one row for each other fingerprint like it (``other_id`` is
    that one's smallest doc_id; null if there is none).  Texts without a letter
    or digit are alike.  Two sets can only be that alike if the few smallest
    hashes of each have one in common, so documents meet on those, within their
    size classes, and are then compared whole.
    """
    prints = keep(docs.select("doc_id", signatures(F.col("text"), chain).alias("spots")))
    sets = keep(prints.groupBy("spots").agg(F.min("doc_id").alias("first_id")))
    n = F.size("spots")
    heads = sets.where(n > 0).select("first_id", "spots", size_class(F.col("spots"), least).alias("size_class"), F.explode(
        F.slice("spots", F.lit(1), n - F.ceil(n * least - 1e-9).cast("int") + 1)).alias("spot"))
    a = heads.select("size_class", "spot", F.col("first_id").alias("a"), n.alias("na"))
    b = heads.select(F.explode(F.array(F.col("size_class"), F.col("size_class") - 1)).alias("size_class"), "spot",
                     F.col("first_id").alias("b"), n.alias("nb"))
    met = (a.join(b, ["size_class", "spot"]).where("a <> b").where((F.col("na") >= least * F.col("nb")) & (F.col("nb") >= least * F.col("na")))
           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    left, right = (sets.select(F.col("first_id").alias(k), F.col("spots").alias(f"s{k}")) for k in "ab")
    alike = (met.join(left, "a").join(right, "b").withColumn("likeness", likeness(F.col("sa"), F.col("sb"), least))
             .where(F.col("likeness") >= least))
    both = F.explode(F.array(F.struct(F.col("a").alias("first_id"), F.col("b").alias("other_id"), "likeness"),
                             F.struct(F.col("b").alias("first_id"), F.col("a").alias("other_id"), "likeness"))).alias("p")
    return prints.join(sets, "spots").select("doc_id", "first_id").join(alike.select(both).select("p.*"), "first_id", "left").select(
        "doc_id", "first_id", "other_id", "likeness")


def compare(rows: DataFrame, text: str, edited: str, following: str, chain: int = 2, least: float = 0.05) -> DataFrame:
    """Fingerprint two texts of each row and compare them.

    ``text`` and ``edited`` name text columns, ``following`` a column of
    signatures of another document.  Adds ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``; likeness that set sizes hold below ``least`` counts as 0.
    """
    both = rows.withColumn("_spots", signatures(F.col(text), chain)).withColumn("_edited", signatures(F.col(edited), chain))
    return both.select(
        *rows.columns, as_text(F.col("_spots")).alias("fingerprint"), as_text(F.col("_edited")).alias("edited_fingerprint"),
        likeness(F.col("_spots"), F.col("_edited"), least).alias("near_edited"),
        likeness(F.col("_spots"), F.col(following), least).alias("near_next"))
