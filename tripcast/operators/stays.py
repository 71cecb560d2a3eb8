"""From raw booking loads to the stay table every other job reads.

Loads arrive with exact repeats, corrections (a later ``loaded_at`` for the same
``row_id``) and invalid rows.  The steps here keep the current version of each
record, split valid from invalid rows, and index each trip's stays.

Shuffles: one hash exchange on ``row_id`` for the current version (partial
aggregation collapses repeats before the exchange) and one on ``utrip_id`` for
the trip window; everything downstream that works per trip reuses the latter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.columns import normalize_label
from tripcast.sources.tables import BOOKING_COLUMNS

N_FOLDS = 5

STAY_COLUMNS = [
    "row_id", "utrip_id", "user_id", "checkin", "checkout", "city_id", "hotel_country",
    "booker_country", "device_class", "affiliate_id", "loaded_at", "n", "dcount", "icount",
    "istest", "submission", "fold",
]

QUARANTINE_REASONS = ["null_checkin", "null_checkout", "null_city", "nonpositive_nights"]


def combine_loads(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stack training and test loads, flagging test rows with ``istest = 1``."""
    return train.select(*BOOKING_COLUMNS, F.lit(0).alias("istest")).unionByName(
        test.select(*BOOKING_COLUMNS, F.lit(1).alias("istest"))
    )


def current_versions(loads: DataFrame, key: str = "row_id", version: str = "loaded_at") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version``.

    ``max`` over a struct led by the version column picks the newest row whole;
    the remaining fields only break exact ties deterministically.  It is a
    declarative aggregate, so Spark combines map-side before the shuffle.
    """
    others = [c for c in loads.columns if c not in (key, version)]
    latest = loads.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in [version, *others]]).select(
        *loads.columns
    )


def validation_reason() -> Column:
    """The first failed check of a stay, or null for a valid stay."""
    return (
        F.when(F.col("checkin").isNull(), F.lit("null_checkin"))
        .when(F.col("checkout").isNull(), F.lit("null_checkout"))
        .when(F.col("city_id").isNull(), F.lit("null_city"))
        .when(F.col("checkout") <= F.col("checkin"), F.lit("nonpositive_nights"))
    )


def with_reason(current: DataFrame) -> DataFrame:
    return current.withColumn("reason", validation_reason())


def clean_labels(df: DataFrame, cols=("device_class", "hotel_country", "booker_country")) -> DataFrame:
    return df.withColumns({c: normalize_label(c) for c in cols})


def index_trips(valid: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Number the stays of each trip by ``(checkin, row_id)`` and add trip facts."""
    w = Window.partitionBy("utrip_id").orderBy("checkin", "row_id")
    w_all = Window.partitionBy("utrip_id")
    out = (
        valid.withColumn("dcount", (F.row_number().over(w) - 1).cast("int"))
        .withColumn("n", F.count(F.lit(1)).over(w_all).cast("int"))
        .withColumn("icount", (F.col("n") - F.col("dcount") - 1).cast("int"))
        .withColumn(
            "submission",
            F.when((F.col("istest") == 1) & (F.col("city_id") == 0), 1).otherwise(0).cast("int"),
        )
        .withColumn("fold", F.pmod(F.col("user_id"), F.lit(n_folds)).cast("int"))
        .withColumn("istest", F.col("istest").cast("int"))
    )
    return out.select(*STAY_COLUMNS)


def stays_of(current: DataFrame) -> DataFrame:
    """The valid, cleaned and indexed stays of a table of current versions."""
    return index_trips(clean_labels(current.filter(validation_reason().isNull())))


def clean_stays(train: DataFrame, test: DataFrame) -> DataFrame:
    """Current, valid, cleaned and indexed stays of both loads."""
    return stays_of(current_versions(combine_loads(train, test)))


def merge_load(records: DataFrame, load: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current versions after ``load`` arrived, and the trips whose stays it may change.

    ``records`` holds current versions, invalid ones too: an older row that
    arrives late must not bring back a record whose newest version is invalid.
    Only records that the load names are compared; a record that moves to
    another trip touches both.
    """
    named = load.select("row_id").distinct()
    before = records.join(named, "row_id", "left_semi")
    after = current_versions(before.unionByName(load))
    trips = before.select("utrip_id").unionByName(after.select("utrip_id")).distinct()
    return records.join(named, "row_id", "left_anti").unionByName(after), trips


def refresh_stays(stays: DataFrame, records: DataFrame, trips: DataFrame) -> DataFrame:
    """``stays`` with the given trips indexed anew from ``records``; all others as they are."""
    renewed = stays_of(records.join(trips, "utrip_id", "left_semi"))
    return stays.join(trips, "utrip_id", "left_anti").select(*STAY_COLUMNS).unionByName(renewed)


def quarantined(current: DataFrame) -> DataFrame:
    """The invalid rows of a current-version table that carries ``reason``."""
    return current.filter(F.col("reason").isNotNull()).select(
        "row_id", "utrip_id", F.col("istest").cast("int").alias("istest"), "reason", "loaded_at"
    )


def quarantine(train: DataFrame, test: DataFrame) -> DataFrame:
    """Current records that fail validation, with the first failing reason."""
    return quarantined(with_reason(current_versions(combine_loads(train, test))))


def record_versions(train: DataFrame, test: DataFrame) -> DataFrame:
    """Records delivered more than once: copies, distinct versions and changed columns.

    Exact repeats are counted by a grouping on every column, which combines
    them map-side, so a record delivered a very large number of times costs
    one partial row per task.  The per-record summary then runs over distinct
    versions only, with aggregates that also combine map-side: a column
    changed when its smallest and largest non-null values differ, or when it is
    null in some versions only.
    """
    loads = train.select(*BOOKING_COLUMNS).unionByName(test.select(*BOOKING_COLUMNS))
    distinct_rows = loads.groupBy(*BOOKING_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    compared = sorted(c for c in BOOKING_COLUMNS if c != "loaded_at")

    def differs(c: str):
        return F.coalesce(F.min(F.col(c)) != F.max(F.col(c)), F.lit(False)) | (
            F.max(F.col(c).isNull().cast("int")) + F.max(F.col(c).isNotNull().cast("int")) == 2
        )

    summary = distinct_rows.groupBy("row_id").agg(
        F.sum("_copies").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        *[differs(c).alias(f"_d_{c}") for c in compared],
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    changed = F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in compared]))
    return summary.filter(F.col("copies") > 1).select(
        "row_id", "copies", "versions", changed.alias("changed"), "first_loaded", "last_loaded"
    )


def late_arrivals(train: DataFrame, test: DataFrame, late_days: int = 30) -> DataFrame:
    """Rows per load day and how many arrived more than ``late_days`` after checkout."""
    loads = train.select(*BOOKING_COLUMNS).unionByName(test.select(*BOOKING_COLUMNS))
    checkout_midnight = F.col("checkout").cast("timestamp_ntz")
    is_late = F.col("checkout").isNotNull() & (
        F.col("loaded_at") > checkout_midnight + F.make_interval(days=F.lit(late_days))
    )
    return (
        loads.select(
            F.to_date("loaded_at").alias("load_date"),
            is_late.alias("_late"),
            F.datediff(F.to_date("loaded_at"), F.col("checkout")).alias("_delay"),
        )
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_if("_late").cast("long").alias("late"),
            F.max(F.when(F.col("_late"), F.col("_delay"))).cast("int").alias("max_delay_days"),
        )
    )


def fold_assignment(train: DataFrame, test: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Every trip of either load in one fold, chosen by its user so a user's trips stay together."""
    loads = train.select("utrip_id", "user_id").unionByName(test.select("utrip_id", "user_id"))
    return (
        loads.groupBy("utrip_id")
        .agg(F.min("user_id").alias("user_id"))
        .withColumn("fold", F.pmod(F.col("user_id"), F.lit(n_folds)).cast("int"))
    )


def sample_trips(stays: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Whole trips chosen by a hash of ``(utrip_id, seed)``; the same seed picks the same trips."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    resolution = 1 << 30
    bucket = F.pmod(F.xxhash64(F.col("utrip_id"), F.lit(int(seed))), F.lit(resolution))
    return stays.filter(bucket < F.lit(int(round(fraction * resolution))))
