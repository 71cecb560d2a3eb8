"""Whole-trip sampling: deterministic by seed, whole trips only, share close to the fraction."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tripcast.operators import stays as st


def test_sample_is_whole_trips_and_near_fraction(spark):
    trips = 4000
    stays = spark.range(trips * 3).select(
        F.col("id").alias("row_id"), F.concat(F.lit("t"), (F.col("id") % trips).cast("string")).alias("utrip_id")
    )
    for fraction in (0.05, 0.3, 1.0):
        sample = st.sample_trips(stays, fraction, seed=11)
        per_trip = sample.groupBy("utrip_id").count()
        assert per_trip.filter("count != 3").count() == 0
        share = per_trip.count() / trips
        assert abs(share - fraction) <= 0.01 + 3 * math.sqrt(fraction * (1 - fraction) / trips)
    a = {r[0] for r in st.sample_trips(stays, 0.2, seed=5).select("utrip_id").distinct().collect()}
    b = {r[0] for r in st.sample_trips(stays, 0.2, seed=5).select("utrip_id").distinct().collect()}
    c = {r[0] for r in st.sample_trips(stays, 0.2, seed=6).select("utrip_id").distinct().collect()}
    assert a == b and a != c
