"""Shared building blocks of the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import stays as st
from tripcast.operators import trips as tr
from tripcast.sources.tables import Tables
from tripcast.sources.workspace import materialize


# Session setting that names a stored stay table; jobs then start from it instead of the raw loads.
STORED_STAYS = "spark.tripcast.stays"


def stay_table(spark: SparkSession, folder: str, shared: bool = False) -> DataFrame:
    """The cleaned, indexed stays of both booking loads of ``folder``.

    With ``shared`` the table is computed once into the checkpoint folder, for
    jobs that read it in several branches (after column pruning the branches
    differ, so Spark could not reuse one shuffle for both). Where the session
    names a stored stay table, that table is read instead.
    """
    stored = spark.conf.get(STORED_STAYS, None)
    if stored:
        return spark.read.parquet(stored).select(*st.STAY_COLUMNS)
    t = Tables(spark, folder)
    stays = st.clean_stays(t.bookings(), t.bookings_test())
    return materialize(stays) if shared else stays


def directed_trips(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    """Both directions of every trip."""
    return tr.reversed_trips(stay_table(spark, folder), extra)


def directed_train_trips(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    """Both directions of training trips, test trips forward only."""
    return tr.reversed_train_trips(stay_table(spark, folder), extra)


# DuckDB text of the cleaned stay table, shared by the SQL restatements of the
# jobs.  Views ``bookings`` and ``bookings_test`` must exist.
CLEAN_STAYS_CTE = """
loads AS (
  SELECT *, 0 AS istest FROM bookings
  UNION ALL
  SELECT *, 1 AS istest FROM bookings_test
), current_rows AS (
  SELECT * FROM loads
  QUALIFY row_number() OVER (
    PARTITION BY row_id
    ORDER BY loaded_at DESC, user_id DESC, checkin DESC NULLS LAST, checkout DESC NULLS LAST,
             city_id DESC NULLS LAST, device_class DESC NULLS LAST, affiliate_id DESC NULLS LAST,
             booker_country DESC NULLS LAST, hotel_country DESC NULLS LAST, utrip_id DESC,
             istest DESC) = 1
), valid_rows AS (
  SELECT row_id, utrip_id, user_id, checkin, checkout, city_id,
         nullif(lower(regexp_replace(hotel_country, '^\\s+|\\s+$', '', 'g')), '') AS hotel_country,
         nullif(lower(regexp_replace(booker_country, '^\\s+|\\s+$', '', 'g')), '') AS booker_country,
         nullif(lower(regexp_replace(device_class, '^\\s+|\\s+$', '', 'g')), '') AS device_class,
         affiliate_id, loaded_at, istest
  FROM current_rows
  WHERE checkin IS NOT NULL AND checkout IS NOT NULL AND city_id IS NOT NULL AND checkout > checkin
), stays AS (
  SELECT *,
         CAST(count(*) OVER (PARTITION BY utrip_id) AS INTEGER) AS n,
         CAST(row_number() OVER (PARTITION BY utrip_id ORDER BY checkin, row_id) - 1 AS INTEGER) AS dcount
  FROM valid_rows
), clean AS (
  SELECT row_id, utrip_id, user_id, checkin, checkout, city_id, hotel_country, booker_country,
         device_class, affiliate_id, loaded_at, n, dcount, CAST(n - dcount - 1 AS INTEGER) AS icount,
         CAST(istest AS INTEGER) AS istest,
         CAST(CASE WHEN istest = 1 AND city_id = 0 THEN 1 ELSE 0 END AS INTEGER) AS submission,
         CAST(((user_id % 5) + 5) % 5 AS INTEGER) AS fold
  FROM stays
), directed AS (
  SELECT CASE WHEN r = 1 THEN utrip_id || '_r' ELSE utrip_id END AS trip_key, utrip_id, row_id,
         r AS reverse,
         CASE WHEN r = 1 THEN icount ELSE dcount END AS dcount,
         CASE WHEN r = 1 THEN dcount ELSE icount END AS icount,
         n, city_id, hotel_country, checkin, checkout, istest, submission, fold,
         booker_country, device_class, affiliate_id
  FROM clean, (SELECT 0 AS r UNION ALL SELECT 1) dirs
)"""


def with_stays(body: str) -> str:
    """Prefix ``body`` (a query over ``clean`` and ``directed``) with the stay CTEs."""
    return "WITH " + CLEAN_STAYS_CTE.strip() + "\n" + body
