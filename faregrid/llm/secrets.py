"""Credentials in text, told apart by how many others hold the same value.

A value that many owners hold, or that sits in different texts of many repositories, is an
example that people copy; one that few hold looks live.  Three plain kinds
always count as secrets.  A fourth, any long token that mixes letters and digits
outside the path of a web address, counts only when it looks live.  All steps are built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.storage import keep

#: Kinds in the order in which spans with one start are listed: pattern, group that holds the value, its least length.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    # A web address up to its query matches first and has no value.
    "mixed": (r"""\b(?:[A-Za-z0-9-]{1,63}+\.){1,9}+[A-Za-z]{2,}+(?::[0-9]+)?/[^\s?#"'<>]*+|(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{24,})""", 1, 24),
}
BASE = ("assign", "access", "hex")
#: One character class for each that a "mixed" value must hold.
MIXED = ("[a-z]", "[A-Z]", "[0-9]")


def _matches(text: Column, kind: str) -> Column:
    """Matches of one kind, leftmost first, each with the length of the text between it and the one before."""
    pattern, group, _ = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    rows = F.transform(F.arrays_zip(found.alias("found"), values.alias("value"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap")),
                       lambda m: F.struct(F.lit(kind).alias("kind"), m["gap"].cast("long").alias("gap"),
                                          F.length(m["found"]).cast("long").alias("length"), m["value"].alias("value")))
    return F.when(text.rlike(pattern), rows)


def secret_spans(docs: DataFrame, owner: str = "source", repository: str = "doc_id", most_owners: int = 3,
                 most_repositories: int = 10) -> DataFrame:
    """Secrets of every row of ``docs``: ``(doc_id, text_key, spans)``.

    Needs columns ``doc_id``, ``text`` and those named by ``owner`` and
    ``repository``.  ``spans`` is an array of ``(start, ord, kind, end, owners,
    repositories, live)`` in order of start, with code-point positions and an
    exclusive end; it is empty for a text without secrets, null or empty.
    ``owners`` and ``repositories`` count the distinct holders of the value in
    the whole table, where copies of one text are one repository; ``live`` is true for at
    most ``most_owners`` owners and ``most_repositories`` repositories.  A null
    owner or repository counts as one more.  ``text_key`` is a hash of the text.
    Repeated rows stay repeated; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<kind:string,gap:bigint,length:bigint,value:string>>")
    rows = keep(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id"), F.xxhash64("text").alias("text_key"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.concat(*[F.coalesce(_matches(text, kind), none) for kind in KINDS]).alias("matches")))
    so_far = Window.partitionBy("row", "m.kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    least = F.create_map(*[F.lit(x) for kind, (_, _, n) in KINDS.items() for x in (kind, n)])
    order = F.create_map(*[F.lit(x) for n, kind in enumerate(KINDS) for x in (kind, n)])
    mixed = F.lit(True)
    for kind in MIXED:
        mixed &= F.col("m.value").rlike(kind)
    found = (rows.where(F.size("matches") > 0)
             .select("row", "text_key", "owner", "repository", F.posexplode("matches").alias("i", "m"))
             .withColumn("end", F.sum(F.expr("m.gap + m.length")).over(so_far))
             .where((F.length("m.value") >= least[F.col("m.kind")]) & (~F.col("m.kind").eqNullSafe("mixed") | mixed))
             .select("row", "text_key", "owner", "repository", F.col("m.kind").alias("kind"), order[F.col("m.kind")].alias("ord"),
                     (F.col("end") - F.col("m.length")).alias("start"), "end", F.sha2("m.value", 256).alias("value")))
    # Copies of one text are one repository, but everyone who holds one is an owner.
    texts = found.groupBy("value", "text_key").agg(F.min("repository").alias("repository"))
    holders = [held.select("value", what).distinct().groupBy("value").agg(F.count(F.lit(1)).alias(f"{what}_count"))
               for what, held in (("owner", found), ("repository", texts))]
    judged = found.join(holders[0], "value").join(holders[1], "value").withColumn(
        "live", (F.col("owner_count") <= most_owners) & (F.col("repository_count") <= most_repositories))
    spans = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", "ord", "kind", "end", F.col("owner_count").alias("owners"), F.col("repository_count").alias("repositories"), "live"))).alias("all"))
    # A mixed token joins the plain kinds only if it looks live and overlaps none of them.
    kept = F.filter("all", lambda s: (s["kind"] != "mixed") | (s["live"] & ~F.exists(
        F.filter("all", lambda p: p["kind"] != "mixed"), lambda p: (p["start"] < s["end"]) & (s["start"] < p["end"]))))
    empty = F.array().cast(spans.schema["all"].dataType)
    return (rows.select("row", "doc_id", "text_key").join(spans, "row", "left")
            .select("doc_id", "text_key", F.coalesce(kept, empty).alias("spans")))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, owner: str = "source", repository: str = "doc_id", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; texts without one stay as they are.

    All rows and columns return.  Overlapping spans are masked as one.
    """
    found = keep(secret_spans(docs, owner, repository).where(F.size("spans") > 0)
                 .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
                 .dropDuplicates(["_id", "_key"]))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_key"]), "left")
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    text = docs["text"]
    masked = F.aggregate(found["_spans"], start, lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(
        F.when(s["start"] < done["at"], done["text"]).otherwise(F.concat(
            done["text"], F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), F.lit(mask))).alias("text"),
        s["end"].alias("at"))), lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return joined.select(*[F.when(found["_spans"].isNull(), text).otherwise(masked).alias(c) if c == "text" else docs[c]
                           for c in docs.columns])
