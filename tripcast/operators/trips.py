"""Trip directions and per-stay history, gap, span and calendar features.

The recurrent ranker trains on every trip read both ways.  ``reversed_trips``
makes both directions from one scan by exploding a direction flag.  All windows
below partition by ``(utrip_id, reverse)`` - the same groups as ``trip_key`` -
so they reuse the ``utrip_id`` partitioning of the stay table instead of adding
an exchange per feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.columns import signed_log, weekday

TRIP = ["utrip_id", "reverse"]
DIRECTED_COLUMNS = [
    "trip_key", "utrip_id", "row_id", "reverse", "dcount", "icount", "n", "city_id",
    "hotel_country", "checkin", "checkout", "istest", "submission", "fold",
]


def trip_window() -> Window:
    return Window.partitionBy(*TRIP).orderBy("dcount")


def whole_trip() -> Window:
    return Window.partitionBy(*TRIP)


def _directed(stays: DataFrame, reverse: F.Column) -> DataFrame:
    flagged = stays.withColumn("reverse", reverse).withColumn("reverse", F.col("reverse").cast("int"))
    backwards = F.col("reverse") == 1
    return flagged.withColumns(
        {
            "trip_key": F.when(backwards, F.concat(F.col("utrip_id"), F.lit("_r"))).otherwise(
                F.col("utrip_id")
            ),
            "dcount": F.when(backwards, F.col("icount")).otherwise(F.col("dcount")),
            "icount": F.when(backwards, F.col("dcount")).otherwise(F.col("icount")),
        }
    )


def reversed_trips(stays: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every stay forward (``reverse = 0``) and backward (``reverse = 1``).

    A backward copy keys its trip as ``utrip_id || '_r'`` and swaps ``dcount``
    with ``icount``; dates and all other columns stay as they are.
    """
    both = _directed(stays, F.explode(F.array(F.lit(0), F.lit(1))))
    return both.select(*DIRECTED_COLUMNS, *(extra or []))


def reversed_train_trips(stays: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Backward copies for training trips only; test trips appear once, forward."""
    directions = F.when(
        F.col("istest") == 0, F.array(F.lit(0), F.lit(1))
    ).otherwise(F.array(F.lit(0)))
    both = _directed(stays, F.explode(directions))
    return both.select(*DIRECTED_COLUMNS, *(extra or []))


def city_history(trips: DataFrame, lags: int = 5, country_lag: int = 1) -> DataFrame:
    """Cities of the ``lags`` previous stays (0 when none) and an earlier country."""
    w = trip_window()
    cols = {
        f"city_lag{k}": F.lag("city_id", k, 0).over(w).cast("long") for k in range(1, lags + 1)
    }
    cols[f"country_lag{country_lag}"] = F.lag("hotel_country", country_lag).over(w)
    return trips.withColumns(cols)


def stay_gaps(trips: DataFrame) -> DataFrame:
    """Check-in minus the previous stay's check-out in days; -1 on the first stay."""
    prev_out = F.lag("checkout", 1).over(trip_window())
    gap = F.when(prev_out.isNull(), F.lit(-1)).otherwise(F.datediff(F.col("checkin"), prev_out))
    return trips.withColumn("gap", gap.cast("int"))


def trip_span(trips: DataFrame) -> DataFrame:
    """Days from the first stay's check-in to the last stay's check-out, per direction.

    First and last are by position.  A negative span (reversed trips) is
    replaced by the first check-out minus the last check-in.
    """
    per_trip = trips.groupBy("trip_key", *TRIP).agg(
        F.min_by("checkin", "dcount").alias("first_checkin"),
        F.min_by("checkout", "dcount").alias("first_checkout"),
        F.max_by("checkin", "dcount").alias("last_checkin"),
        F.max_by("checkout", "dcount").alias("last_checkout"),
    )
    return per_trip.withColumn("length_total", total_days())


def total_days() -> Column:
    """Days of a trip direction from its first and last stay's dates; reversed trips are repaired."""
    forward = F.datediff("last_checkout", "first_checkin")
    return F.when(forward < 0, F.datediff("first_checkout", "last_checkin")).otherwise(forward).cast("int")


def trip_bounds(trips: DataFrame) -> DataFrame:
    """First and last stay's dates on every stay, and the signed log of the span."""
    w = whole_trip()
    first = F.struct("checkin", "checkout")
    out = trips.withColumns(
        {
            "_first": F.min_by(first, "dcount").over(w),
            "_last": F.max_by(first, "dcount").over(w),
        }
    )
    out = out.withColumns(
        {
            "first_checkin": F.col("_first.checkin"),
            "first_checkout": F.col("_first.checkout"),
            "last_checkin": F.col("_last.checkin"),
            "last_checkout": F.col("_last.checkout"),
        }
    ).drop("_first", "_last")
    return out.withColumn("span_log", signed_log(F.datediff("last_checkout", "first_checkin")))


def first_stay(trips: DataFrame) -> DataFrame:
    """City and country of the trip direction's first stay on all its stays."""
    w = whole_trip()
    first = F.min_by(F.struct("city_id", "hotel_country"), "dcount").over(w)
    return (
        trips.withColumn("_first", first)
        .withColumns(
            {"city_first": F.col("_first.city_id"), "country_first": F.col("_first.hotel_country")}
        )
        .drop("_first")
    )


def calendar_features(trips: DataFrame) -> DataFrame:
    """Month, weekdays (Monday 0), weekend flag, season, nights and log counts."""
    mn = F.month("checkin")
    dy1 = weekday("checkin")
    nights = F.datediff("checkout", "checkin")
    return trips.withColumns(
        {
            "mn": mn.cast("int"),
            "dy1": dy1.cast("int"),
            "dy2": weekday("checkout").cast("int"),
            "weekend": F.when(dy1.isin(5, 6), 1).otherwise(0).cast("int"),
            "season": F.floor((mn - 1) / 3).cast("int"),
            "nights": nights.cast("int"),
            "log_nights": F.log1p(nights.cast("double")),
            "log_icount": F.log1p(F.col("icount").cast("double")),
            "log_dcount": F.log1p(F.col("dcount").cast("double")),
        }
    )


def distinct_calendar_values(calendar: DataFrame) -> DataFrame:
    """How often each month and weekday value occurs."""
    long = calendar.select(
        F.explode(
            F.array(
                F.struct(F.lit("mn").alias("feature"), F.col("mn").alias("value")),
                F.struct(F.lit("dy1").alias("feature"), F.col("dy1").alias("value")),
                F.struct(F.lit("dy2").alias("feature"), F.col("dy2").alias("value")),
            )
        ).alias("fv")
    ).select("fv.feature", "fv.value")
    return long.filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )


def lookup_trips(trips: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of the named trips (both directions); ``ids`` has a ``utrip_id`` column."""
    return trips.join(ids.select("utrip_id").distinct(), "utrip_id", "left_semi")


def preview_trips(stays: DataFrame, m: int = 20) -> DataFrame:
    """The first ``m`` stays by ``(utrip_id, dcount)``; a top-m, not a full sort."""
    return stays.orderBy("utrip_id", "dcount").limit(m)
