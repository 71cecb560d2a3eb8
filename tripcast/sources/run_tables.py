"""Tables that grow from run to run: each run adds its rows, a repeated run replaces its own.

Nothing is deleted. A repetition is written beside the earlier attempt, and
readers take the latest attempt of each run, so a job that fails half-way
leaves the stored rows as they were.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def store_run(rows: DataFrame, path: str, run_id: int) -> None:
    rows.write.parquet(f"{path}/run_id={run_id}/attempt={time.time_ns()}")


def read_runs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """``run_id`` and the columns of ``schema``, for all runs stored under ``path``."""
    fields = T.StructType.fromDDL(schema).fields
    partitions = [T.StructField("run_id", T.IntegerType()), T.StructField("attempt", T.LongType())]
    stored = spark.read.schema(T.StructType([*fields, *partitions])).parquet(path)
    latest = stored.groupBy("run_id").agg(F.max("attempt").alias("attempt"))
    return stored.join(latest, ["run_id", "attempt"], "left_semi").select("run_id", *[f.name for f in fields])
