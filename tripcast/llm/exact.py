"""Exact duplicates: frequent texts are settled by a broadcast, the rest by a shuffle.

Texts are equal when they agree after lower-casing A to Z. A Misra-Gries
summary (``freqItems``) names every digest that more than ``SUPPORT`` of the
rows share, and perhaps some that fewer do; exact counts verify them. At most
``1 / SUPPORT`` winners remain, whatever the size of the table, so they are
broadcast and their copies are settled where they are read. No digest left for
the shuffle holds more than that share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.documents import ascii_lower, store, whole_row

SUPPORT = 0.002


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in lower-case hex; null counts as empty."""
    return F.sha2(ascii_lower(text), 256)


def frequent_winners(marks: DataFrame) -> DataFrame:
    """For every frequent ``digest`` of ``marks(doc_id, digest, row)``: its last document and its size."""
    share = F.lit(SUPPORT) * marks.count()
    items = marks.stat.freqItems(["digest"], SUPPORT)
    candidates = items.select(F.explode("digest_freqItems").alias("digest"))
    return (
        marks.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count(F.lit(1)).alias("size"))
        .where(F.col("size") > share)
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document, dropped ones too: its group of equal texts and whether it stays.

    ``keep_id`` is the largest ``doc_id`` of the group; a null id counts as
    smallest. Of rows that share that id one stays. Null and empty texts are one
    group. ``text_sha256`` is the digest of the normalised text.
    """
    marks = store(
        docs.select("doc_id", text_digest(docs["text"]).alias("digest"), F.monotonically_increasing_id().alias("row")),
        "exact",
    )
    winners = store(frequent_winners(marks), "exact")
    rows = marks.join(F.broadcast(winners), "digest", "left")
    group = Window.partitionBy("digest")
    rare = rows.where("last is null").withColumns(
        {"last": F.max(F.struct("doc_id", "row")).over(group), "size": F.count(F.lit(1)).over(group)}
    )
    return rows.where("last is not null").unionByName(rare).select(
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("last.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the last document of each group of equal texts, all columns as they are.

    Copies of frequent texts are removed where they are read. The others are
    ranked within their digest; Spark applies that limit before the shuffle
    too, so rows that repeat even the id don't gather either.
    """
    digest = text_digest(docs["text"])
    marks = store(docs.select("doc_id", digest.alias("digest"), F.lit(0).alias("row")), "exact")
    winners = store(frequent_winners(marks).select("digest", "last"), "exact")
    rows = docs.select(digest.alias("digest"), docs["doc_id"], whole_row(docs).alias("document"))
    rows = rows.join(F.broadcast(winners), "digest", "left").where(
        F.col("last").isNull() | F.col("last.doc_id").eqNullSafe(F.col("doc_id"))
    )
    newest = Window.partitionBy("digest").orderBy(F.desc("doc_id"))
    return rows.withColumn("place", F.row_number().over(newest)).where("place = 1").select("document.*")
