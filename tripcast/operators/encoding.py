"""Dictionaries, city counts and rare-city buckets.

Codes are dense, 0-based and ascending by typed value (numbers numerically,
strings by code point).  A dictionary is data - ``(column_name, value, code)`` -
so it can be written once and applied to new rows later.  Dictionaries and
count tables grow with the vocabulary, not with the stays; a join broadcasts
one after counting its entries, and falls back to a shuffle join past the bound
(see ``tripcast.functions.sizing``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.sizing import broadcast_if_small, broadcast_within, dense_index
from tripcast.operators import trips as tr


DICTIONARY_COLUMNS = ["city_id", "hotel_country", "booker_country", "device_class", "affiliate_id"]
CODE_NAMES = {
    "city_id": "city_code",
    "hotel_country": "hotel_country_code",
    "booker_country": "booker_country_code",
    "device_class": "device_class_code",
    "affiliate_id": "affiliate_code",
}


def fit_dictionaries(df: DataFrame, columns: list[str] = DICTIONARY_COLUMNS) -> DataFrame:
    """Dense codes per column over the distinct non-null values.

    Values are stacked into one long table with a numeric and a text sort key,
    de-duplicated (partial aggregation first), then numbered in one global
    order of ``(column, value)`` spread over range partitions; a column's codes
    are its positions minus the position of its first value.  No task holds a
    whole column's vocabulary.
    """
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("long", "integer", "short", "byte")}
    entries = []
    for c in columns:
        is_num = c in numeric
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col(c).cast("long") if is_num else F.lit(None).cast("long")).alias("num"),
                (F.lit(None).cast("string") if is_num else F.col(c)).alias("txt"),
                F.col(c).cast("string").alias("value"),
            )
        )
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    distinct = long.filter(F.col("value").isNotNull()).distinct()
    indexed = dense_index(distinct, ["column_name", "num", "txt"], "_pos")
    # One row per dictionary column: a bounded table, broadcast by design.
    starts = indexed.groupBy("column_name").agg(F.min("_pos").alias("_start"))
    return indexed.join(F.broadcast(starts), "column_name").select(
        "column_name", "value", (F.col("_pos") - F.col("_start")).cast("int").alias("code")
    )


def encode_columns(
    df: DataFrame,
    dictionary: DataFrame,
    columns: dict[str, str] = CODE_NAMES,
    shift: dict[str, int] | None = None,
    missing: int = -1,
    dictionary_of: dict[str, str] | None = None,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """Add a code column per input column (``+ shift``); null and unknown values get ``missing``.

    ``dictionary_of`` maps an input column to the dictionary column it is coded
    with, for derived columns such as a lagged country.  ``sizes`` are the
    entries per dictionary column when the caller has counted them already.
    """
    shift = shift or {}
    dictionary_of = dictionary_of or {}
    sizes = dictionary_sizes(dictionary) if sizes is None else sizes
    out = df
    for col, code_name in columns.items():
        source = dictionary_of.get(col, col)
        codes = (
            dictionary.filter(F.col("column_name") == source).select(
                F.col("value").alias("_value"), F.col("code").alias("_code")
            )
        )
        codes = broadcast_within(codes, sizes.get(source, 0))
        out = out.join(codes, out[col].cast("string") == codes["_value"], "left")
        out = out.withColumn(
            code_name,
            F.when(F.col("_code").isNull(), F.lit(missing))
            .otherwise(F.col("_code") + F.lit(shift.get(col, 0)))
            .cast("int"),
        ).drop("_value", "_code")
    return out


def dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Entries per dictionary column: one small aggregate, one row per column."""
    return {r[0]: r[1] for r in dictionary.groupBy("column_name").count().collect()}


def decode_cities(coded: DataFrame, dictionary: DataFrame, code_col: str = "city_code", shift: int = 1) -> DataFrame:
    """Map padding-shifted city codes back to city ids; padding and unknown codes drop out."""
    cities = (
        dictionary.filter(F.col("column_name") == "city_id").select(
            (F.col("code") + F.lit(shift)).alias("_code"), F.col("value").cast("long").alias("city_id")
        )
    )
    cities = broadcast_within(cities, dictionary_sizes(dictionary).get("city_id", 0))
    kept = coded.filter(F.col(code_col) >= shift)
    return kept.join(cities, kept[code_col] == cities["_code"], "inner").drop("_code", code_col)


def city_counts(rows: DataFrame) -> DataFrame:
    """Rows per city, partial-aggregated map-side so a hot city costs one row per task."""
    return rows.groupBy("city_id").agg(F.count(F.lit(1)).cast("long").alias("stays"))


def visible_city_counts(stays: DataFrame) -> DataFrame:
    """Rows per known city among stays whose city is visible to a model."""
    visible = stays.filter(
        ((F.col("istest") == 0) | (F.col("icount") > 0))
        & F.col("city_id").isNotNull()
        & (F.col("city_id") != 0)
    )
    return city_counts(visible)


def rare_cities(counts: DataFrame, threshold: int) -> DataFrame:
    """Cities with at most ``threshold`` stays and the share of all cities they make up."""
    total = counts.select(F.count(F.lit(1)).cast("double")).scalar()
    rare = counts.filter(F.col("stays") <= threshold)
    share = counts.select(F.count_if(F.col("stays") <= threshold).cast("double")).scalar()
    return rare.select("city_id", "stays", (share / total).alias("share"))


def bucket_rare_inputs(trips: DataFrame, counts: DataFrame, threshold: int = 18, bucket: int = -1) -> DataFrame:
    """City history and first city of directed trips, rare cities sent to ``bucket``; 0 (no stay) stays 0.

    Every stay's city is marked by one join, and the history is taken from the
    marked cities; ``city_id`` itself keeps its value. The rare set is bounded by
    the vocabulary and broadcast after a count (``counts`` should be a stored table).
    """
    rare = broadcast_if_small(counts.filter(F.col("stays") <= threshold).select(F.col("city_id").alias("_rare")))
    marked = trips.join(rare, F.col("city_id") == F.col("_rare"), "left")
    seen = F.when(F.col("_rare").isNotNull() & (F.col("city_id") != 0), F.lit(bucket).cast("long")).otherwise(F.col("city_id"))
    inputs = marked.withColumns({"_target": F.col("city_id"), "city_id": seen}).drop("_rare")
    history = tr.first_stay(tr.city_history(inputs))
    return history.withColumn("city_id", F.col("_target")).drop("_target")


def bucket_rare_targets(stays: DataFrame, counts: DataFrame, threshold: int = 9, bucket: int = -1) -> DataFrame:
    """Rare or uncounted cities to ``bucket`` everywhere; hidden targets (0) to null.

    Works on any table with ``city_id`` (stays or directed trips): the count
    table (bounded by the vocabulary, best stored) is broadcast after a count.
    """
    c = broadcast_if_small(counts.select(F.col("city_id").alias("_city"), F.col("stays").alias("_stays")))
    joined = stays.join(c, stays["city_id"] == c["_city"], "left")
    hidden = F.col("city_id") == 0
    bucketed = (
        F.when(hidden, F.lit(None).cast("long"))
        .when(F.col("_stays").isNull() | (F.col("_stays") <= threshold), F.lit(bucket).cast("long"))
        .otherwise(F.col("city_id"))
    )
    return joined.withColumns(
        {
            "city_bucketed": bucketed,
            "city_count": F.when(hidden, F.lit(None).cast("long")).otherwise(F.col("_stays")),
        }
    ).drop("_city", "_stays")


def cardinalities(encoded: DataFrame, code_columns: list[str]) -> DataFrame:
    """``max + 1`` of each code column, one aggregate pass then an unpivot."""
    sizes = encoded.agg(*[(F.max(c) + 1).cast("int").alias(c) for c in code_columns])
    return sizes.unpivot([], code_columns, "column_name", "size")
