"""Jobs that build per-stay features, dictionaries, city counts and feature statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import encoding as en
from tripcast.operators import features as fe
from tripcast.operators import trips as tr
from tripcast.plans.common import directed_train_trips, directed_trips, stay_table, with_stays
from tripcast.sources.workspace import materialize, new_output_dir, write_and_reload

TRIP_EXTRA = ["booker_country", "device_class", "affiliate_id"]


def city_history(spark: SparkSession, folder: str) -> DataFrame:
    """The five previous cities and the previous country of every directed stay."""
    return tr.city_history(directed_trips(spark, folder)).select(
        "trip_key", "dcount", *[f"city_lag{k}" for k in range(1, 6)], "country_lag1"
    )


def stay_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days between a stay's check-in and the previous stay's check-out."""
    return tr.stay_gaps(directed_trips(spark, folder)).select("trip_key", "dcount", "gap")


def trip_span(spark: SparkSession, folder: str) -> DataFrame:
    """Total days of each trip direction, with the reversed-trip repair."""
    return tr.trip_span(directed_trips(spark, folder)).select("trip_key", "length_total")


def trip_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last stay dates and the signed log span on every stay."""
    return tr.trip_bounds(directed_train_trips(spark, folder)).select(
        "trip_key", "dcount", "first_checkin", "first_checkout", "last_checkin", "last_checkout", "span_log"
    )


def first_stay(spark: SparkSession, folder: str) -> DataFrame:
    """The first stay's city and country of each trip direction on all its stays."""
    return tr.first_stay(directed_trips(spark, folder)).select("trip_key", "dcount", "city_first", "country_first")


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Month, weekdays, weekend, season, nights and log counts of every directed stay."""
    return tr.calendar_features(directed_trips(spark, folder)).select(
        "trip_key", "dcount", "mn", "dy1", "dy2", "weekend", "season", "nights",
        "log_nights", "log_icount", "log_dcount",
    )


def distinct_calendar_values(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each month and weekday value."""
    return tr.distinct_calendar_values(tr.calendar_features(directed_trips(spark, folder)))


def fit_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Dense codes of the categorical columns, written so new rows can be encoded later."""
    dictionary = en.fit_dictionaries(stay_table(spark, folder))
    return write_and_reload(dictionary, f"{new_output_dir(spark, 'fit_dictionaries')}/dictionary")


def encode_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary codes of every directed stay; cities shifted by one so 0 is padding."""
    stays = stay_table(spark, folder, shared=True)
    dictionary = materialize(en.fit_dictionaries(stays))
    trips = tr.reversed_trips(stays, TRIP_EXTRA)
    coded = en.encode_columns(trips, dictionary, shift={"city_id": 1})
    return coded.select("trip_key", "dcount", *en.CODE_NAMES.values())


def city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per city over both trip directions."""
    return en.city_counts(directed_trips(spark, folder))


def visible_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per known city over rows a model may see."""
    return en.visible_city_counts(stay_table(spark, folder))


def rare_cities(spark: SparkSession, folder: str, counts: str = "doubled", threshold: int | None = None) -> DataFrame:
    """Cities at or below the rare threshold and their share of all cities."""
    if counts == "doubled":
        table, t = en.city_counts(directed_trips(spark, folder)), 18
    elif counts == "visible":
        table, t = en.visible_city_counts(stay_table(spark, folder)), 9
    else:
        raise ValueError("counts must be 'doubled' or 'visible'")
    return en.rare_cities(materialize(table), t if threshold is None else threshold)


def bucket_rare_inputs(spark: SparkSession, folder: str, threshold: int = 18) -> DataFrame:
    """History cities and first city with rare cities sent to the -1 bucket."""
    trips = tr.reversed_trips(stay_table(spark, folder, shared=True))
    out = en.bucket_rare_inputs(trips, materialize(en.city_counts(trips)), threshold)
    return out.select("trip_key", "dcount", "city_id", "city_first", *[f"city_lag{k}" for k in range(1, 6)])


def bucket_rare_targets(spark: SparkSession, folder: str, threshold: int = 9) -> DataFrame:
    """Cities with rare ones bucketed everywhere and hidden targets nulled."""
    stays = stay_table(spark, folder, shared=True)
    out = en.bucket_rare_targets(stays, materialize(en.visible_city_counts(stays)), threshold)
    return out.select("row_id", "utrip_id", "dcount", "city_bucketed", "city_count")


def cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary size of every code column."""
    return en.cardinalities(encode_stays(spark, folder), list(en.CODE_NAMES.values()))


def recurrent_feature_table(spark: SparkSession, folder: str, leave_out: Sequence[str] = ()) -> DataFrame:
    """The coded inputs and target of the recurrent ranker over both trip directions, without those to leave out."""
    stays = stay_table(spark, folder, shared=True)
    trips = tr.reversed_trips(stays, TRIP_EXTRA)
    dictionary = materialize(en.fit_dictionaries(stays))
    return fe.without_features(fe.recurrent_feature_table(trips, dictionary, materialize(en.city_counts(trips))), leave_out)


def dense_feature_table(spark: SparkSession, folder: str, leave_out: Sequence[str] = ()) -> DataFrame:
    """Lag arrays, codes and centred numeric inputs of the feed-forward ranker, without those to leave out."""
    stays = stay_table(spark, folder, shared=True)
    trips = tr.reversed_train_trips(stays, TRIP_EXTRA)
    dictionary = materialize(en.fit_dictionaries(stays))
    return fe.without_features(fe.dense_feature_table(trips, dictionary, materialize(en.visible_city_counts(stays))), leave_out)


def _augmented(spark: SparkSession, folder: str) -> DataFrame:
    return fe.numeric_features(directed_train_trips(spark, folder))


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, spread and range of the numeric features over the augmented table."""
    return fe.feature_profile(_augmented(spark, folder))


def center_features(spark: SparkSession, folder: str) -> DataFrame:
    """Centred span, nights and trip size (divided by three) of every augmented row."""
    rows = _augmented(spark, folder).select("trip_key", "dcount", "span_log", "n", "log_nights")
    return fe.center_features(materialize(rows)).select("trip_key", "dcount", "span_c", "n_c", "nights_c")


def feature_histogram(
    spark: SparkSession, folder: str, feature: str = "nights", bins: int = 100, clip: tuple[float, float] | None = None
) -> DataFrame:
    """Equal-width histogram of one numeric feature over the augmented table."""
    return fe.histogram(materialize(_augmented(spark, folder).select(feature)), feature, bins, clip)


_DIRECTED_FEATURES = with_stays(
    """
, feats AS (
  SELECT d.*,
    coalesce(lag(city_id, 1) OVER w, 0) AS city_lag1, coalesce(lag(city_id, 2) OVER w, 0) AS city_lag2,
    coalesce(lag(city_id, 3) OVER w, 0) AS city_lag3, coalesce(lag(city_id, 4) OVER w, 0) AS city_lag4,
    coalesce(lag(city_id, 5) OVER w, 0) AS city_lag5, lag(hotel_country, 1) OVER w AS country_lag1,
    CASE WHEN lag(checkout) OVER w IS NULL THEN -1 ELSE date_diff('day', lag(checkout) OVER w, checkin) END AS gap,
    first(city_id) OVER wa AS city_first, first(hotel_country) OVER wa AS country_first,
    CAST(month(checkin) AS INTEGER) AS mn, CAST(isodow(checkin) - 1 AS INTEGER) AS dy1,
    CAST(isodow(checkout) - 1 AS INTEGER) AS dy2,
    CASE WHEN isodow(checkin) >= 6 THEN 1 ELSE 0 END AS weekend,
    CAST((month(checkin) - 1) // 3 AS INTEGER) AS season,
    CAST(date_diff('day', checkin, checkout) AS INTEGER) AS nights,
    ln(1 + date_diff('day', checkin, checkout)) AS log_nights, ln(1 + icount) AS log_icount, ln(1 + dcount) AS log_dcount,
    first(checkin) OVER wa AS first_checkin, first(checkout) OVER wa AS first_checkout,
    last(checkin) OVER wa AS last_checkin, last(checkout) OVER wa AS last_checkout
  FROM directed d
  WINDOW w AS (PARTITION BY trip_key ORDER BY dcount),
         wa AS (PARTITION BY trip_key ORDER BY dcount ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), aug AS (
  SELECT *, sign(date_diff('day', first_checkin, last_checkout)) * ln(1 + abs(date_diff('day', first_checkin, last_checkout))) AS span_log
  FROM feats WHERE reverse = 0 OR istest = 0
)
"""
)

CITY_HISTORY_SQL = _DIRECTED_FEATURES + (
    "SELECT trip_key, dcount, city_lag1, city_lag2, city_lag3, city_lag4, city_lag5, country_lag1 FROM feats"
)
STAY_GAPS_SQL = _DIRECTED_FEATURES + "SELECT trip_key, dcount, gap FROM feats"
FIRST_STAY_SQL = _DIRECTED_FEATURES + "SELECT trip_key, dcount, city_first, country_first FROM feats"
CALENDAR_FEATURES_SQL = _DIRECTED_FEATURES + (
    "SELECT trip_key, dcount, mn, dy1, dy2, weekend, season, nights, log_nights, log_icount, log_dcount FROM feats"
)
TRIP_SPAN_SQL = _DIRECTED_FEATURES + """
SELECT DISTINCT trip_key,
  CAST(CASE WHEN date_diff('day', first_checkin, last_checkout) < 0 THEN date_diff('day', last_checkin, first_checkout)
       ELSE date_diff('day', first_checkin, last_checkout) END AS INTEGER) AS length_total
FROM feats
"""
TRIP_BOUNDS_SQL = _DIRECTED_FEATURES + (
    "SELECT trip_key, dcount, first_checkin, first_checkout, last_checkin, last_checkout, span_log FROM aug"
)
DISTINCT_CALENDAR_VALUES_SQL = _DIRECTED_FEATURES + """
SELECT feature, value, count(*) AS rows FROM (
  SELECT 'mn' AS feature, mn AS value FROM feats UNION ALL
  SELECT 'dy1', dy1 FROM feats UNION ALL SELECT 'dy2', dy2 FROM feats
) GROUP BY ALL
"""
FEATURE_PROFILE_SQL = _DIRECTED_FEATURES + """
SELECT feature, count(x) AS rows, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max FROM (
  SELECT 'nights' AS feature, CAST(nights AS DOUBLE) AS x FROM aug UNION ALL
  SELECT 'log_nights', log_nights FROM aug UNION ALL SELECT 'log_icount', log_icount FROM aug UNION ALL
  SELECT 'log_dcount', log_dcount FROM aug UNION ALL SELECT 'n', n FROM aug UNION ALL
  SELECT 'gap', gap FROM aug UNION ALL SELECT 'span_log', span_log FROM aug
) GROUP BY feature
"""
CENTER_FEATURES_SQL = _DIRECTED_FEATURES + """
SELECT trip_key, dcount, span_log - avg(span_log) OVER () AS span_c, (n - avg(n) OVER ()) / 3 AS n_c,
       log_nights - avg(log_nights) OVER () AS nights_c
FROM aug
"""
FEATURE_HISTOGRAM_SQL = _DIRECTED_FEATURES + """
, b AS (SELECT min(nights) AS lo, max(nights) AS hi FROM aug),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((nights - lo) / ((hi - lo) / 100.0)) + 1, 100) END AS bin
  FROM aug, b WHERE nights IS NOT NULL
)
SELECT CAST(r.range AS INTEGER) AS bin, lo + (r.range - 1) * (hi - lo) / 100.0 AS lower,
       lo + r.range * (hi - lo) / 100.0 AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = r.range) AS rows
FROM range(1, 101) r, b
"""

_DICTIONARY = with_stays(
    """
, vals AS (
  SELECT 'city_id' AS column_name, CAST(city_id AS VARCHAR) AS value, city_id AS num, NULL AS txt FROM clean UNION
  SELECT 'affiliate_id', CAST(affiliate_id AS VARCHAR), affiliate_id, NULL FROM clean UNION
  SELECT 'hotel_country', hotel_country, NULL, hotel_country FROM clean UNION
  SELECT 'booker_country', booker_country, NULL, booker_country FROM clean UNION
  SELECT 'device_class', device_class, NULL, device_class FROM clean
), dictionary AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY num, txt COLLATE "binary") - 1 AS INTEGER) AS code
  FROM vals WHERE value IS NOT NULL
), counts AS (SELECT city_id, count(*) AS stays FROM directed GROUP BY city_id
), visible AS (
  SELECT city_id, count(*) AS stays FROM clean WHERE (istest = 0 OR icount > 0) AND city_id <> 0 GROUP BY city_id
)
"""
)

FIT_DICTIONARIES_SQL = _DICTIONARY + "SELECT * FROM dictionary"
ENCODE_STAYS_SQL = _DICTIONARY + """
, code_of AS (SELECT * FROM dictionary)
SELECT trip_key, dcount,
  coalesce((SELECT code + 1 FROM code_of c WHERE c.column_name = 'city_id' AND c.value = CAST(d.city_id AS VARCHAR)), -1) AS city_code,
  coalesce((SELECT code FROM code_of c WHERE c.column_name = 'hotel_country' AND c.value = d.hotel_country), -1) AS hotel_country_code,
  coalesce((SELECT code FROM code_of c WHERE c.column_name = 'booker_country' AND c.value = d.booker_country), -1) AS booker_country_code,
  coalesce((SELECT code FROM code_of c WHERE c.column_name = 'device_class' AND c.value = d.device_class), -1) AS device_class_code,
  coalesce((SELECT code FROM code_of c WHERE c.column_name = 'affiliate_id' AND c.value = CAST(d.affiliate_id AS VARCHAR)), -1) AS affiliate_code
FROM directed d
"""
CITY_COUNTS_SQL = _DICTIONARY + "SELECT * FROM counts"
VISIBLE_CITY_COUNTS_SQL = _DICTIONARY + "SELECT * FROM visible"
RARE_CITIES_SQL = _DICTIONARY + """
SELECT city_id, stays, (SELECT count(*) FILTER (WHERE stays <= 18) FROM counts) / (SELECT count(*) FROM counts) AS share
FROM counts WHERE stays <= 18
"""
BUCKET_RARE_TARGETS_SQL = _DICTIONARY + """
SELECT row_id, utrip_id, dcount,
  CASE WHEN city_id = 0 THEN NULL WHEN v.stays IS NULL OR v.stays <= 9 THEN -1 ELSE city_id END AS city_bucketed,
  CASE WHEN city_id = 0 THEN NULL ELSE v.stays END AS city_count
FROM clean LEFT JOIN visible v USING (city_id)
"""
CARDINALITIES_SQL = _DICTIONARY + """
SELECT 'city_code' AS column_name, CAST(count(*) FILTER (WHERE column_name = 'city_id') + 1 AS INTEGER) AS size FROM dictionary
UNION ALL SELECT 'hotel_country_code', CAST(count(*) FILTER (WHERE column_name = 'hotel_country') AS INTEGER) FROM dictionary
UNION ALL SELECT 'booker_country_code', CAST(count(*) FILTER (WHERE column_name = 'booker_country') AS INTEGER) FROM dictionary
UNION ALL SELECT 'device_class_code', CAST(count(*) FILTER (WHERE column_name = 'device_class') AS INTEGER) FROM dictionary
UNION ALL SELECT 'affiliate_code', CAST(count(*) FILTER (WHERE column_name = 'affiliate_id') AS INTEGER) FROM dictionary
"""
