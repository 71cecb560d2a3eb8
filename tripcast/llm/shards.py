"""Shuffling a corpus into training shards in two passes.

A document's id and the number of shards decide its shard: the one that gives
the highest hash with the id. One more shard therefore takes documents only
into itself. The first pass scatters whole records by seeded hashes over
buckets of a bounded size within the shards; the second puts each bucket in
random order (Fisher-Yates) in memory and writes it. The order depends on the
records and the seed alone, not on how the table was partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.sizing import broadcast_if_small
from tripcast.llm.documents import row_mark, whole_row, whole_text
from tripcast.sources.workspace import new_output_dir

# Bytes of text that a bucket holds on average; a task shuffles one bucket at a time.
BUCKET_BYTES = 8 << 20
# Tasks that share the buckets when there are more; at 100 TB each has about 1 GB of them.
MOST_TASKS = 100_000
# Bytes counted for a record besides its text.
OVERHEAD = 16
SEED = 9


def highest_shard(name: Column, shards: int) -> Column:
    """The shard whose hash with ``name`` is highest."""
    draw = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.struct(F.xxhash64(F.lit(SEED), name, i), i.alias("shard")))
    return F.array_max(draw)["shard"]


def write_shards(docs: DataFrame, shards: int = 40) -> tuple[DataFrame, str]:
    """Write ``docs`` shuffled, one folder per shard, and return the written table and its path.

    The files hold the record (``record``, all columns as they are), ``size``,
    ``shard``, ``grown_shard`` (its shard if there were one more), ``bucket`` and
    the place within the bucket. Rows without an id are placed by their text;
    equal rows go to the same shard. Shuffling starts from the records sorted by
    a hash of all their columns.
    """
    text = whole_text(docs["text"])
    size = F.octet_length(text).cast("long") + OVERHEAD
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = total // (shards * BUCKET_BYTES) + 1
    name = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(text))
    scattered = docs.select(
        whole_row(docs).alias("record"),
        row_mark(docs).alias("mark"),
        size.alias("size"),
        highest_shard(name, shards).alias("shard"),
        highest_shard(name, shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit(SEED + 1), docs["doc_id"], text), F.lit(buckets)).cast("int").alias("bucket"),
    )
    fields = ["record", "size", "grown_shard"]

    def by_mark(a: Column, b: Column) -> Column:
        return F.when(a["mark"] < b["mark"], -1).when(a["mark"] > b["mark"], 1).otherwise(0)

    gathered = (
        scattered.repartition(min(MOST_TASKS, shards * buckets), "shard", "bucket")
        .groupBy("shard", "bucket")
        .agg(F.array_sort(F.collect_list(F.struct("mark", *fields)), by_mark).alias("rows"))
    )
    shuffled = (
        # The generator runs on from bucket to bucket, so a task takes them in a fixed order.
        gathered.sortWithinPartitions("shard", "bucket")
        .withColumn("rows", F.shuffle("rows", SEED))
        .select("shard", "bucket", F.posexplode("rows").alias("place", "row"))
        .select("shard", "bucket", "place", *[f"row.{f}" for f in fields])
        .sortWithinPartitions("shard", "bucket", "place")
    )
    path = new_output_dir(docs.sparkSession, "shards")
    shuffled.write.partitionBy("shard").parquet(path)
    schema = shuffled.schema
    return docs.sparkSession.read.schema(schema).parquet(path), path


def shard_slots(written: DataFrame) -> DataFrame:
    """``written`` with ``slot``, the record's place in its shard, without gaps from 0."""
    sizes = written.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return written.join(broadcast_if_small(starts), ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("place"))
