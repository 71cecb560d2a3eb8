"""Typed readers for the input tables.

Every reader declares its schema, so no job pays for schema inference and a
changed file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOOKING_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("checkin", T.DateType()),
        T.StructField("checkout", T.DateType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("device_class", T.StringType()),
        T.StructField("affiliate_id", T.LongType()),
        T.StructField("booker_country", T.StringType()),
        T.StructField("hotel_country", T.StringType()),
        T.StructField("utrip_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
BOOKING_COLUMNS = [f.name for f in BOOKING_SCHEMA.fields]

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("utrip_id", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("run", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("city_ids", T.ArrayType(T.LongType())),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
    ]
)
LIST_KEY = ["utrip_id", "family", "run", "fold", "split"]

RUN_LOG_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("content", T.StringType())]
)

WORD_VECTOR_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

CITY_VECTOR_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("role", T.StringType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]
)

BATCH_LOSS_SCHEMA = "run string, fold int, epoch int, step bigint, loss double"
# Exported networks: weights per city, per value of the other categorical inputs, and per unit of a layer.
NETWORK_CITY_SCHEMA = (
    "model string, version int, fold int, city_id bigint, bias double, vector array<float>, output array<float>"
)
NETWORK_FEATURE_SCHEMA = (
    "model string, version int, fold int, position int, feature string, value string, vector array<float>"
)
NETWORK_LAYER_SCHEMA = (
    "model string, version int, fold int, layer string, unit int, bias double, slope double, weights array<float>"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_bookings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BOOKING_SCHEMA).parquet(path)


def read_candidate_lists(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CANDIDATE_SCHEMA).parquet(path)


def read_run_logs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)


def read_word_vector_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WORD_VECTOR_SCHEMA).parquet(path)


def read_city_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CITY_VECTOR_SCHEMA).parquet(path)


class Tables:
    """Named access to the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def bookings(self) -> DataFrame:
        return read_bookings(self.spark, table_path(self.folder, "bookings"))

    def bookings_test(self) -> DataFrame:
        return read_bookings(self.spark, table_path(self.folder, "bookings_test"))

    def candidate_lists(self) -> DataFrame:
        return read_candidate_lists(self.spark, table_path(self.folder, "candidate_lists"))

    def run_logs(self) -> DataFrame:
        return read_run_logs(self.spark, table_path(self.folder, "run_logs"))

    def word_vectors(self) -> DataFrame:
        return read_word_vector_lines(self.spark, table_path(self.folder, "word_vectors"))

    def city_vectors(self) -> DataFrame:
        return read_city_vectors(self.spark, table_path(self.folder, "city_vectors"))

    def batch_losses(self) -> DataFrame:
        return self.spark.read.schema(BATCH_LOSS_SCHEMA).parquet(table_path(self.folder, "batch_losses"))

    def network_cities(self) -> DataFrame:
        return self.spark.read.schema(NETWORK_CITY_SCHEMA).parquet(table_path(self.folder, "network_cities"))

    def network_features(self) -> DataFrame:
        return self.spark.read.schema(NETWORK_FEATURE_SCHEMA).parquet(table_path(self.folder, "network_features"))

    def network_layers(self) -> DataFrame:
        return self.spark.read.schema(NETWORK_LAYER_SCHEMA).parquet(table_path(self.folder, "network_layers"))
