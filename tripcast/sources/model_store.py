"""Stored models, found by name.

A model is its vectors by fold and the city codes it was trained with. Both are
written before the index names them, so readers go from one version to the
next in a single step and never see half a model. Older versions stay.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX = "name string, version long, seed long, path string"


@dataclass
class StoredModel:
    """``vectors(fold, role, city_id, bias, vector)`` and ``dictionary(city_id, code)`` of one version of a model."""

    name: str
    version: int
    seed: int | None
    vectors: DataFrame
    dictionary: DataFrame


def publish(store: str, name: str, vectors: DataFrame, dictionary: DataFrame, seed: int | None = None) -> int:
    """Add a version of ``name`` to ``store``, which becomes the one that readers get; returns its number."""
    spark = vectors.sparkSession
    path = f"{store}/models/{uuid.uuid4().hex}"
    vectors.select("fold", "role", "city_id", "bias", "vector").write.partitionBy("fold").parquet(f"{path}/vectors")
    dictionary.select("city_id", "code").write.parquet(f"{path}/dictionary")
    version = time.time_ns()
    spark.createDataFrame([(name, version, seed, path)], INDEX).write.mode("append").parquet(f"{store}/index")
    return version


def load(spark: SparkSession, store: str, name: str, version: int | None = None) -> StoredModel:
    """The newest version of ``name``, or the given one."""
    rows = spark.read.schema(INDEX).parquet(f"{store}/index").where(F.col("name") == name)
    rows = rows if version is None else rows.where(F.col("version") == version)
    found = rows.orderBy(F.desc("version")).first()
    if found is None:
        raise LookupError(f"no model {name!r}" + ("" if version is None else f" of version {version}") + f" in {store}")
    read = spark.read.parquet
    return StoredModel(name, found["version"], found["seed"], read(f"{found['path']}/vectors"), read(f"{found['path']}/dictionary"))
