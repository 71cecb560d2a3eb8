"""Corpus pipeline: from raw documents to the token ids of a deduplicated, mixed training corpus.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.llm import exact, mixture, queries, simhash, tokens, toxicity
from tripcast.llm.documents import store, whole_row, whole_text


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model learnt from the folder's labels."""
    model = toxicity.train(docs, queries.training_labels(spark, folder))
    scored = docs.select(whole_row(docs).alias("row"), toxicity.toxicity(whole_text(docs["text"]), model)["score"].alias("score"))
    return scored.where("score < 0.5").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The last document of each group of equal texts."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies: 3-word shingles, at most 2 differing bits."""
    return simhash.drop_near_copies(docs, shingle=3, reach=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixture.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: token ids, and the bytes they stand for."""
    return tokens.encode_and_decode(docs, queries.default_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = queries.documents(spark, folder)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
