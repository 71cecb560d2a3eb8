"""Booking loads as a stream: upsert by record id, and running counts of current versions.

Loads land as Parquet files in a folder; Structured Streaming's file source
picks them up in micro-batches.  Every sink is written through
``foreachBatch`` into a folder keyed by the micro-batch id, written with
overwrite: if a batch is replayed after a failure or restart, it replaces its
own output instead of adding to it, so the checkpointed stream applies every
batch exactly once.

* ``upsert_stream`` keeps a merge-on-read table: each batch stores the newest
  version of each record it saw, and ``read_upserted`` keeps the newest
  version per record over all batches.  A late row (an older ``loaded_at``)
  never wins; an exact repeat changes nothing.  The result does not depend on
  batch boundaries.
* ``count_stream`` keeps those versions too, in buckets of neighbouring record
  ids. Each batch compares the records it saw with what earlier batches say of
  them, reading only those records' buckets, and stores by how much the count of
  each group changes: a correction that moves a record takes it from its old
  group. Summing the changes gives the counts of current versions.

Versions loaded at the same instant are ordered by their other columns, nulls
first, in every comparison, so it doesn't matter which batch brought them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions.columns import normalize_label
from tripcast.operators.stays import current_versions
from tripcast.sources.tables import BOOKING_COLUMNS, BOOKING_SCHEMA


def booking_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int = 1000) -> DataFrame:
    """Booking loads arriving as Parquet files in ``folder`` whose names match ``pattern``."""
    return (
        spark.readStream.schema(BOOKING_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _run(stream: DataFrame, sink, checkpoint: str, query_name: str | None = None) -> None:
    """Process everything available now, in as many micro-batches as the source makes, then stop."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()


# Record ids per bucket of stored versions: about 100 MB. New records mostly open buckets of their own.
BUCKET_RECORDS = 1_000_000


def _store_versions(batch: DataFrame, batch_id: int, target: str) -> None:
    newest = current_versions(batch.select(*BOOKING_COLUMNS))
    newest.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


def _bucketed_versions(batch: DataFrame, batch_id: int, target: str) -> DataFrame:
    """Store the newest versions that ``batch`` brings; return all stored ones, with ``batch_id``, of the buckets it touches.

    A replayed batch replaces its own part of each bucket. Buckets of other
    records are neither listed nor read, however many batches came before.
    """
    spark = batch.sparkSession
    bucket = F.coalesce(F.floor(F.col("row_id") / BUCKET_RECORDS), F.lit(-1))
    newest = current_versions(batch.select(*BOOKING_COLUMNS)).withColumn("bucket", bucket)
    placed = newest.withColumn("batch_id", F.lit(batch_id).cast("long")).repartition("bucket")
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id").parquet(target)
    touched = batch.select(bucket.alias("bucket")).distinct().orderBy("bucket").collect()
    schema = T.StructType([*BOOKING_SCHEMA.fields, T.StructField("bucket", T.LongType()), T.StructField("batch_id", T.LongType())])
    folders = [f"{target}/bucket={r['bucket']}" for r in touched]
    if not folders:
        return spark.createDataFrame([], schema).drop("bucket")
    return spark.read.schema(schema).option("basePath", target).parquet(*folders).drop("bucket")


def upsert_stream(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Merge the stream into ``target`` keyed by ``row_id``, newest ``loaded_at`` winning."""
    _run(stream, lambda batch, batch_id: _store_versions(batch, batch_id, target), checkpoint)


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    """The merged table: one row per ``row_id``, its newest version over all batches."""
    changes = spark.read.schema(BOOKING_SCHEMA).parquet(target)
    return current_versions(changes.select(*BOOKING_COLUMNS))


def compact_upserted(spark: SparkSession, target: str, snapshot: str) -> DataFrame:
    """Write the merged table as one snapshot (a new folder) and return it."""
    read_upserted(spark, target).write.parquet(snapshot)
    return spark.read.schema(BOOKING_SCHEMA).parquet(snapshot)


def count_stream(stream: DataFrame, group_cols: list[tuple[str, T.DataType]], required: str, deltas: str, checkpoint: str) -> None:
    """Write ``(group..., delta)`` rows that keep per-group counts of current record versions.

    Records whose current version has no value in ``required`` count in no
    group; other nulls form groups of their own. The versions are kept beside
    ``deltas``, in buckets of record ids. Newest versions and counts are aggregates that combine before
    the shuffle, so neither a record sent very often nor a hot group gathers.
    """
    names = [name for name, _ in group_cols]
    versions = f"{deltas}-versions"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stored = _bucketed_versions(batch, batch_id, versions)
        seen = stored.where(F.col("batch_id") == batch_id).drop("batch_id")
        earlier = stored.where(F.col("batch_id") < batch_id).drop("batch_id")
        before = current_versions(earlier.join(seen.select("row_id"), "row_id", "left_semi"))
        after = current_versions(seen.unionByName(before))
        changes = after.withColumn("delta", F.lit(1)).unionByName(before.withColumn("delta", F.lit(-1)))
        changes = changes.withColumn("hotel_country", normalize_label("hotel_country")).where(F.col(required).isNotNull())
        sums = changes.groupBy(*names).agg(F.sum("delta").alias("delta")).where("delta <> 0")
        sums.write.mode("overwrite").parquet(f"{deltas}/batch_id={batch_id}")

    _run(stream, write_batch, checkpoint)


def read_counts(spark: SparkSession, deltas: str, group_cols: list[tuple[str, T.DataType]], name: str = "stays") -> DataFrame:
    """Current counts per group from a delta table; groups left at zero have no row.

    The deltas of a group are summed with map-side combine, so a hot group
    costs one partial row per task.
    """
    schema = T.StructType([*[T.StructField(n, t) for n, t in group_cols], T.StructField("delta", T.LongType())])
    names = [n for n, _ in group_cols]
    sums = spark.read.schema(schema).parquet(deltas).groupBy(*names).agg(F.sum("delta").cast("long").alias(name))
    return sums.filter(F.col(name) > 0)


CITY_GROUP = [("city_id", T.LongType())]
DAY_COUNTRY_GROUP = [("checkin", T.DateType()), ("hotel_country", T.StringType())]


def city_count_stream(stream: DataFrame, deltas: str, checkpoint: str) -> None:
    """Running stays per city of the current record versions."""
    count_stream(stream, CITY_GROUP, "city_id", deltas, checkpoint)


def daily_booking_stream(stream: DataFrame, deltas: str, checkpoint: str) -> None:
    """Running stays per check-in day and hotel country of the current record versions, late rows included."""
    count_stream(stream, DAY_COUNTRY_GROUP, "checkin", deltas, checkpoint)
