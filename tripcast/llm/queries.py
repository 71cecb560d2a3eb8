"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns one row per document or vector."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import credentials, exact, fill_middle, licences, mixture, quality, repeated_lines, shards, simhash, tokens, toxicity, vectors
from tripcast.llm.documents import store, whole_text

# Rank file in the folder that the environment variable TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_50k.tiktoken"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def default_ranks() -> bytes:
    return tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_groups(documents(spark, folder)).select("doc_id", "fingerprint", "component_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and whether it stays."""
    return exact.copy_groups(documents(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the bytes they decode to."""
    coded = tokens.encode_and_decode(documents(spark, folder), default_ranks())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of near-equal vectors of every embedding."""
    return vectors.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def licence_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licences.licences(documents(spark, folder)).drop("matches")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and all spans."""
    found = credentials.secrets(documents(spark, folder))

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")), F.sha2(joined(base), 256).alias("base_sha256"), joined("found").alias("spans")
    )


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that earlier ones already have."""
    found = repeated_lines.drop_repeated_lines(documents(spark, folder))
    return found.select("row.doc_id", "n_lines", F.size("removed").alias("n_removed"), "removed", "row.text")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, toxic)`` of the labelled documents that may be learnt from, one row each."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    return labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg((F.avg("toxic") >= 0.5).alias("toxic"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and where it is toxic."""
    docs = documents(spark, folder)
    model = toxicity.train(docs, training_labels(spark, folder))
    scored = docs.select("doc_id", toxicity.toxicity(whole_text(docs["text"]), model).alias("t"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "t.score",
        (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
        "t.spans",
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document after shuffling the corpus into 40 shards."""
    written, _ = shards.write_shards(documents(spark, folder))
    text = whole_text(F.col("record.text"))
    return shards.shard_slots(written).select(
        "record.doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at their target weights takes from every document."""
    return mixture.mix_plan(documents(spark, folder))


def middle_filling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Form and digest of every document's fill-in-the-middle example, and of the text rebuilt from it."""
    restored = fill_middle.restore(fill_middle.fill_in_middle(documents(spark, folder)))
    return restored.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.col("example_sha256").alias("output_sha256"), F.col("sha256").alias("restored_sha256")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that quality depends on, for every document, and whether it stays."""
    measured = store(quality.measures(documents(spark, folder)), "quality")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").where(~held_out(F.col("doc_id")))
    rules = quality.learn(measured, labels.groupBy("doc_id").agg((F.avg("quality") < 0.5).alias("poor")))
    return quality.judge(measured, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
