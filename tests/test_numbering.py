"""Global numbering across partitions equals the rank in a plain sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tripcast.functions.sizing import dense_index


def test_positions_follow_the_global_order(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(50), f"t{rng.randrange(1000):04d}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp int, label string, uid int").repartition(13)
    numbered = dense_index(df, ["grp", "label", "uid"], "position").collect()
    expected = {r[2]: pos for pos, r in enumerate(sorted(rows))}
    assert len(numbered) == len(rows)
    assert {r["uid"]: r["position"] for r in numbered} == expected


def test_positions_of_an_empty_and_a_single_row_table(spark):
    empty = spark.createDataFrame([], "v int")
    assert dense_index(empty, ["v"]).count() == 0
    one = dense_index(spark.range(1).select(F.col("id").alias("v")), ["v"]).collect()
    assert [r["position"] for r in one] == [0]
