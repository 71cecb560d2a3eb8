"""Replaying history: what was known at the start of each month, and how well it predicted that month.

A record counts from the month after it arrived, in the version that was newest
by then. A trip is indexed again only for months in which one of its records
changed. Each such state of a trip adds its transitions from that month on and
takes them back when the next state begins, so the work follows the changes,
not months times stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.operators.stays import current_versions, stays_of
from tripcast.operators.transitions import attach_candidate_arrays, ranked_lists
from tripcast.sources.workspace import materialize


def record_periods(loads: DataFrame) -> DataFrame:
    """Record versions with the months ``since`` (included) and ``until`` (excluded, null if open) for which they are the newest known."""
    known = loads.withColumn("since", F.add_months(F.trunc("loaded_at", "month"), 1))
    newest = current_versions(known.withColumn("record", F.struct("row_id", "since")), "record").drop("record")
    return newest.withColumn("until", F.lead("since").over(Window.partitionBy("row_id").orderBy("since")))


def trip_states(periods: DataFrame) -> DataFrame:
    """The stays of every trip, indexed anew for each month in which its records changed, with ``since`` and ``until``."""
    months = periods.select("utrip_id", F.explode(F.array("since", "until")).alias("at")).where("at is not null").distinct()
    after = F.lead("at").over(Window.partitionBy("utrip_id").orderBy("at"))
    months = months.withColumn("next", after)
    rows = periods.join(months, "utrip_id").where("since <= at and (until is null or at < until)")
    # A state is a trip of its own while its stays are numbered.
    state = F.concat_ws("@", "at", "utrip_id")
    stays = stays_of(rows.withColumn("utrip_id", state).drop("since", "until", "at", "next"))
    ends = months.select(state.alias("utrip_id"), F.col("at").alias("since"), F.col("next").alias("until"))
    return stays.join(ends, "utrip_id")


def monthly_counts(states: DataFrame, months: DataFrame) -> DataFrame:
    """``(f, ctx, city_id, cnt)``: transitions known at the start of every month ``f`` of ``months(month)``."""
    before = F.lag("city_id").over(Window.partitionBy("utrip_id").orderBy("dcount"))
    moves = states.withColumn("ctx", before.cast("string")).where("dcount > 0")
    changes = F.explode(F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("n")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("n"))))
    deltas = moves.select("ctx", "city_id", changes.alias("c")).where("c.month is not null").groupBy("ctx", "city_id", "c.month").agg(F.sum("c.n").alias("n"))
    pair = Window.partitionBy("ctx", "city_id").orderBy("month")
    running = deltas.select("ctx", "city_id", "month", F.sum("n").over(pair).alias("cnt"), F.lead("month").over(pair).alias("until")).where("cnt > 0")
    # A count holds for every month until it changes; what is repeated are pairs of cities, not stays.
    every = months.agg(F.sort_array(F.collect_set("month")).alias("m"))
    held = F.filter("months", lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))
    return running.withColumn("months", every.scalar()).select(F.explode(held).alias("f"), "ctx", "city_id", "cnt")


def monthly_backtest(loads: DataFrame, k: int = 4, min_len: int = 4) -> DataFrame:
    """Top-``k`` accuracy of counted transitions for every month's last stays, each month knowing only earlier loads.

    Trips and their true last cities come from all rows of ``loads``.
    """
    stays = stays_of(current_versions(loads))
    before = F.lag("city_id").over(Window.partitionBy("utrip_id").orderBy("dcount"))
    last = stays.withColumn("ctx", before.cast("string")).where((F.col("icount") == 0) & (F.col("n") >= min_len))
    scored = materialize(last.select(F.trunc("checkin", "month").alias("f"), "ctx", F.col("city_id").alias("truth")))
    counts = materialize(monthly_counts(trip_states(record_periods(loads)), scored.select(F.col("f").alias("month")).distinct()))
    hit = F.exists("cands", lambda c: c["city_id"] == F.col("truth"))
    hits = attach_candidate_arrays(scored, *ranked_lists(counts, k), k).groupBy("f").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.coalesce(hit, F.lit(False))).alias("hits")
    )
    rows = counts.groupBy("f").agg(F.sum("cnt").alias("train_rows"))
    return hits.join(rows, "f", "left").select(
        F.col("f").alias("month"), F.coalesce("train_rows", F.lit(0)).alias("train_rows"), "trips", "hits", (F.col("hits") / F.col("trips")).alias("accuracy")
    )
