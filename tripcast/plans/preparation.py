"""Jobs that load, clean, split and index the booking loads.

Each job takes ``(spark, folder)`` where ``folder`` holds the input tables, and
returns a DataFrame.  Jobs that keep a written table write it
under the session's shared folder (see ``tripcast.sources.workspace``) and
return what they read back.  Constants ending in ``_SQL`` state the same
results in DuckDB SQL over the raw tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import splits as sp
from tripcast.operators import stays as st
from tripcast.operators import trips as tr
from tripcast.plans.common import directed_train_trips, directed_trips, stay_table, with_stays
from tripcast.sources.tables import Tables
from tripcast.sources.workspace import materialize, new_output_dir, write_and_reload


def clean_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Current, valid, cleaned stays of both loads, indexed per trip.

    Writes the stay table partitioned by fold, with the quarantined rows beside
    it, and returns the stay table as read back.
    """
    t = Tables(spark, folder)
    out = new_output_dir(spark, "clean_stays")
    current = materialize(st.with_reason(st.current_versions(st.combine_loads(t.bookings(), t.bookings_test()))))
    st.quarantined(current).write.parquet(f"{out}/quarantine")
    stays = st.index_trips(st.clean_labels(current.filter(F.col("reason").isNull()).drop("reason")))
    return write_and_reload(stays, f"{out}/stays", partition_by=["fold"])


def load_into_snapshot(stays: DataFrame, records: DataFrame, load: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Bring a stored stay table and its records up to date with a new load; both are written under ``out``.

    ``load`` is a booking load with its ``istest`` flag. Only trips that a new
    row touches are indexed again.
    """
    merged, trips = st.merge_load(records, load)
    merged, trips = write_and_reload(merged, f"{out}/records"), materialize(trips)
    return write_and_reload(st.refresh_stays(stays, merged, trips), f"{out}/stays", partition_by=["fold"]), merged


def stays_from_snapshot(spark: SparkSession, folder: str, cutoff: str = "2017-01-01 00:00:00") -> DataFrame:
    """The stay table, stored from the rows loaded before ``cutoff`` and brought up to date with the others.

    Set ``spark.tripcast.stays`` to a stored table's path to let other jobs start from it.
    """
    t = Tables(spark, folder)
    loads = st.combine_loads(t.bookings(), t.bookings_test())
    early = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    out = new_output_dir(spark, "stays_from_snapshot")
    records = write_and_reload(st.current_versions(loads.where(early)), f"{out}/first/records")
    stays = write_and_reload(st.stays_of(records), f"{out}/first/stays", partition_by=["fold"])
    return load_into_snapshot(stays, records, loads.where(~early), f"{out}/second")[0]


def quarantine_bad_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Current records failing validation, with the first failing reason."""
    t = Tables(spark, folder)
    out = new_output_dir(spark, "quarantine_bad_stays")
    return write_and_reload(st.quarantine(t.bookings(), t.bookings_test()), f"{out}/quarantine")


def record_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once, with their copies, versions and changed columns."""
    t = Tables(spark, folder)
    return st.record_versions(t.bookings(), t.bookings_test())


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per load day: rows loaded and rows that arrived over 30 days after checkout."""
    t = Tables(spark, folder)
    return st.late_arrivals(t.bookings(), t.bookings_test())


def fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip of either load with its user's fold."""
    t = Tables(spark, folder)
    return st.fold_assignment(t.bookings(), t.bookings_test())


def sample_trips(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A whole-trip sample of the stay table for data-size studies."""
    return st.sample_trips(stay_table(spark, folder), fraction, seed).select(
        "row_id", "utrip_id", "dcount", "city_id", "fold"
    )


def trip_preview(spark: SparkSession, folder: str, m: int = 20) -> DataFrame:
    """The first ``m`` stays in trip order."""
    return tr.preview_trips(stay_table(spark, folder), m).select(
        "utrip_id", "dcount", "city_id", "checkin", "checkout"
    )


def trip_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Both directions of the trips that hold a corrected record, for inspection."""
    t = Tables(spark, folder)
    versions = st.record_versions(t.bookings(), t.bookings_test())
    loads = t.bookings().select("row_id", "utrip_id").unionByName(t.bookings_test().select("row_id", "utrip_id"))
    ids = loads.join(versions.filter(F.col("versions") > 1).select("row_id"), "row_id", "left_semi")
    return tr.lookup_trips(directed_trips(spark, folder), ids).select(
        "trip_key", "dcount", "city_id", "checkin", "checkout"
    )


def reversed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip forward and backward."""
    return directed_trips(spark, folder)


def reversed_train_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Training trips both ways, test trips forward."""
    return directed_train_trips(spark, folder).select(
        "trip_key", "utrip_id", "row_id", "reverse", "dcount", "icount", "istest"
    )


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Training and validation rows per held-out fold and training policy."""
    return sp.split_sizes(directed_trips(spark, folder))


def training_rows(spark: SparkSession, folder: str, fold: int = 0, policy: str = "strict") -> DataFrame:
    """Rows the fold-``fold`` model trains on under ``policy``; ``all_test`` takes test trips forward only."""
    trips = directed_train_trips if policy == "all_test" else directed_trips
    return sp.training_rows(trips(spark, folder), fold, policy).select(
        "trip_key", "dcount", "city_id", "fold", "istest", "reverse"
    )


def evaluation_rows(spark: SparkSession, folder: str, fold: int = 0, kind: str = "valid") -> DataFrame:
    """Held-out rows the fold-``fold`` model is scored on."""
    return sp.evaluation_rows(directed_trips(spark, folder), fold, kind).select(
        "trip_key", "dcount", "city_id", "istest", "icount"
    )


CLEAN_STAYS_SQL = with_stays("SELECT * FROM clean")
# However the loads are cut, the stored table ends as the one cleaned at once.
STAYS_FROM_SNAPSHOT_SQL = CLEAN_STAYS_SQL

QUARANTINE_BAD_STAYS_SQL = with_stays(
    """
SELECT row_id, utrip_id, CAST(istest AS INTEGER) AS istest,
       CASE WHEN checkin IS NULL THEN 'null_checkin'
            WHEN checkout IS NULL THEN 'null_checkout'
            WHEN city_id IS NULL THEN 'null_city'
            ELSE 'nonpositive_nights' END AS reason,
       loaded_at
FROM current_rows
WHERE checkin IS NULL OR checkout IS NULL OR city_id IS NULL OR checkout <= checkin
"""
)

FOLD_ASSIGNMENT_SQL = """
SELECT utrip_id, min(user_id) AS user_id, CAST(((min(user_id) % 5) + 5) % 5 AS INTEGER) AS fold
FROM (SELECT utrip_id, user_id FROM bookings UNION ALL SELECT utrip_id, user_id FROM bookings_test)
GROUP BY utrip_id
"""

LATE_ARRIVALS_SQL = """
WITH l AS (SELECT * FROM bookings UNION ALL SELECT * FROM bookings_test)
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS rows,
       count(*) FILTER (WHERE checkout IS NOT NULL AND loaded_at > CAST(checkout AS TIMESTAMP) + INTERVAL 30 DAY) AS late,
       CAST(max(CASE WHEN checkout IS NOT NULL AND loaded_at > CAST(checkout AS TIMESTAMP) + INTERVAL 30 DAY
                THEN date_diff('day', checkout, CAST(loaded_at AS DATE)) END) AS INTEGER) AS max_delay_days
FROM l GROUP BY 1
"""

TRIP_PREVIEW_SQL = with_stays(
    "SELECT utrip_id, dcount, city_id, checkin, checkout FROM clean ORDER BY utrip_id, dcount LIMIT 20"
)

REVERSED_TRIPS_SQL = with_stays(
    """
SELECT trip_key, utrip_id, row_id, reverse, dcount, icount, n, city_id, hotel_country, checkin,
       checkout, istest, submission, fold
FROM directed
"""
)

REVERSED_TRAIN_TRIPS_SQL = with_stays(
    """
SELECT trip_key, utrip_id, row_id, reverse, dcount, icount, istest
FROM directed WHERE reverse = 0 OR istest = 0
"""
)

SPLIT_SIZES_SQL = with_stays(
    """
, folds AS (SELECT range AS f FROM range(5)), policies AS (
  SELECT * FROM (VALUES ('strict'), ('test_by_fold'), ('all_test')) p(policy)
)
SELECT CAST(f AS INTEGER) AS fold, policy,
  (SELECT count(*) FROM directed d WHERE
     CASE policy
       WHEN 'strict' THEN d.fold <> f AND d.dcount > 0 AND d.istest = 0
       WHEN 'test_by_fold' THEN d.fold <> f AND d.dcount > 0 AND (d.istest = 0 OR (d.istest = 1 AND d.icount > 0 AND d.reverse = 0))
       ELSE (d.fold <> f AND d.dcount > 0 AND d.istest = 0) OR (d.istest = 1 AND d.icount > 0) END) AS train_rows,
  (SELECT count(*) FROM directed d WHERE d.fold = f AND d.istest = 0 AND d.icount = 0 AND d.reverse = 0 AND d.n >= 4) AS valid_rows
FROM folds, policies
"""
)

TRAINING_ROWS_SQL = with_stays(
    """
SELECT trip_key, dcount, city_id, fold, istest, reverse FROM directed
WHERE fold <> 0 AND dcount > 0 AND istest = 0
"""
)

EVALUATION_ROWS_SQL = with_stays(
    """
SELECT trip_key, dcount, city_id, istest, icount FROM directed
WHERE fold = 0 AND istest = 0 AND icount = 0 AND reverse = 0 AND n >= 4
"""
)

_VERSIONED = """
loads_all AS (SELECT * FROM bookings UNION ALL SELECT * FROM bookings_test),
distinct_rows AS (
  SELECT row_id, user_id, checkin, checkout, city_id, device_class, affiliate_id, booker_country, hotel_country,
         utrip_id, loaded_at, count(*) AS c
  FROM loads_all GROUP BY ALL
)"""


def _differs(col: str) -> str:
    return (
        f"CASE WHEN count(DISTINCT {col}) > 1 OR (count({col}) > 0 AND count({col}) < count(*)) "
        f"THEN '{col}' END"
    )


_COMPARED = [
    "affiliate_id", "booker_country", "checkin", "checkout", "city_id", "device_class", "hotel_country",
    "row_id", "user_id", "utrip_id",
]

RECORD_VERSIONS_SQL = (
    "WITH "
    + _VERSIONED.strip()
    + """
SELECT row_id, sum(c) AS copies, count(*) AS versions,
       list_filter(["""
    + ", ".join(_differs(c) for c in _COMPARED)
    + """], lambda x: x IS NOT NULL) AS changed,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM distinct_rows GROUP BY row_id HAVING sum(c) > 1
"""
)

TRIP_LOOKUP_SQL = with_stays(
    ", "
    + _VERSIONED.strip()
    + """
, corrected AS (SELECT row_id FROM distinct_rows GROUP BY row_id HAVING count(*) > 1),
ids AS (SELECT DISTINCT utrip_id FROM loads_all WHERE row_id IN (SELECT row_id FROM corrected))
SELECT trip_key, dcount, city_id, checkin, checkout FROM directed WHERE utrip_id IN (SELECT utrip_id FROM ids)
"""
)
