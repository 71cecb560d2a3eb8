"""Jobs that replay a folder's booking loads through the streaming operators.

Each run takes fresh target and checkpoint folders under the shared root, so
the stream starts from the beginning of the loads; rerunning a stream on its
own checkpoint continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.sources.workspace import new_output_dir, write_and_reload
from tripcast.streaming import bookings as sb

# As a pattern the table's path stands for one file as well as for a folder of part files.
BOOKINGS_TABLE = "bookings.parque[t]"


def stream_stay_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Booking loads merged by record id; corrections replace older versions."""
    out = new_output_dir(spark, "stream_stay_upsert")
    sb.upsert_stream(sb.booking_stream(spark, f"{folder}/{BOOKINGS_TABLE}"), f"{out}/target", f"{out}/checkpoint")
    return sb.compact_upserted(spark, f"{out}/target", f"{out}/merged")


def stream_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per city over the current version of each record."""
    out = new_output_dir(spark, "stream_city_counts")
    sb.city_count_stream(sb.booking_stream(spark, f"{folder}/{BOOKINGS_TABLE}"), f"{out}/deltas", f"{out}/checkpoint")
    return write_and_reload(sb.read_counts(spark, f"{out}/deltas", sb.CITY_GROUP), f"{out}/counts")


def stream_daily_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per check-in day and hotel country over the current version of each record."""
    out = new_output_dir(spark, "stream_daily_bookings")
    sb.daily_booking_stream(sb.booking_stream(spark, f"{folder}/{BOOKINGS_TABLE}"), f"{out}/deltas", f"{out}/checkpoint")
    return write_and_reload(sb.read_counts(spark, f"{out}/deltas", sb.DAY_COUNTRY_GROUP), f"{out}/counts")


STREAM_STAY_UPSERT_SQL = """
SELECT row_id, user_id, checkin, checkout, city_id, device_class, affiliate_id, booker_country, hotel_country,
       utrip_id, loaded_at
FROM bookings
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC, user_id DESC, checkin DESC NULLS LAST,
  checkout DESC NULLS LAST, city_id DESC NULLS LAST, device_class DESC NULLS LAST, affiliate_id DESC NULLS LAST,
  booker_country DESC NULLS LAST, hotel_country DESC NULLS LAST, utrip_id DESC) = 1
"""

STREAM_CITY_COUNTS_SQL = """
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY row_id
  ORDER BY loaded_at DESC, user_id DESC, checkin DESC NULLS LAST,
  checkout DESC NULLS LAST, city_id DESC NULLS LAST, device_class DESC NULLS LAST, affiliate_id DESC NULLS LAST,
  booker_country DESC NULLS LAST, hotel_country DESC NULLS LAST, utrip_id DESC) = 1)
SELECT city_id, count(*) AS stays FROM cur WHERE city_id IS NOT NULL GROUP BY city_id
"""

STREAM_DAILY_BOOKINGS_SQL = """
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY row_id
  ORDER BY loaded_at DESC, user_id DESC, checkin DESC NULLS LAST,
  checkout DESC NULLS LAST, city_id DESC NULLS LAST, device_class DESC NULLS LAST, affiliate_id DESC NULLS LAST,
  booker_country DESC NULLS LAST, hotel_country DESC NULLS LAST, utrip_id DESC) = 1)
SELECT checkin, nullif(lower(regexp_replace(hotel_country, '^\\s+|\\s+$', '', 'g')), '') AS hotel_country,
       count(*) AS stays
FROM cur WHERE checkin IS NOT NULL GROUP BY ALL
"""
