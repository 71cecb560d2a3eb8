"""Dimension tables are broadcast only within their counted bound; past it the join shuffles."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripcast.functions.sizing import broadcast_if_small, broadcast_within


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _joined(spark, dim):
    facts = spark.range(2000).select((F.col("id") % 10).cast("string").alias("k"), "id")
    return facts.join(dim, "k", "left")


def test_broadcast_follows_the_counted_bound(spark, capsys):
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dim = spark.range(10).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
        within = _joined(spark, broadcast_if_small(dim, max_rows=10))
        beyond = _joined(spark, broadcast_if_small(dim, max_rows=9))
        assert "BroadcastHashJoin" in _plan(within, capsys)
        assert "BroadcastHashJoin" not in _plan(beyond, capsys)
        assert "SortMergeJoin" in _plan(beyond, capsys)
        assert sorted(within.collect()) == sorted(beyond.collect())
        assert "BroadcastHashJoin" in _plan(_joined(spark, broadcast_within(dim, rows=4 * 10, max_rows=40)), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
