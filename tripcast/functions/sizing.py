"""Helpers that keep numbering and joins safe as the data grows.

Broadcast policy of the library: a dimension table (a dictionary, a per-city
table) is broadcast only after its rows are counted and found within
``BROADCAST_ROWS``; such tables grow with the vocabulary, not with the stays,
so the count is cheap and the hint saves a full shuffle of the large side
that adaptive execution would only undo after it had been written.  Beyond
the bound the join stays a plain shuffle join: adaptive query execution then
decides from measured sizes (``spark.sql.adaptive.autoBroadcastJoinThreshold``)
and splits skewed partitions (``spark.sql.adaptive.skewJoin.enabled``), so a
table that outgrows the bound never fails the driver.  Tables of ranked lists
(one array or up to ``k`` rows per context) are bounded by their entries,
``BROADCAST_CELLS``, in the same way.

``dense_index`` numbers rows in a global order without moving the table into
one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.sources.workspace import materialize

# Largest dimension table, in rows, that a join broadcasts to every task.
BROADCAST_ROWS = 1_000_000
# Largest table of ranked lists, in list entries (rows x list length), that a
# join broadcasts: about 100 MB of (rank, city, score) entries.
BROADCAST_CELLS = 4_000_000


def broadcast_within(table: DataFrame, rows: int, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast when its counted ``rows`` are within ``max_rows``, else unchanged."""
    return F.broadcast(table) if rows <= max_rows else table


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Count ``table`` and mark it for broadcast when it is within ``max_rows`` rows.

    Meant for dimension tables whose plan is cheap to run twice (a dictionary
    or a count table read from a checkpoint).
    """
    return broadcast_within(table, table.count(), max_rows)


def dense_index(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """Add a 0-based position in the global order of ``order_cols``.

    The table is range-sorted across partitions and checkpointed, so the
    partitions the offsets are counted on are the ones that are numbered; each
    row gets its index within its partition plus the number of rows in all
    earlier partitions.  Only the per-partition counts (one row per partition)
    are combined in one place.
    """
    sorted_once = materialize(df.orderBy(*order_cols))
    ordered = sorted_once.withColumn("_row_uid", F.monotonically_increasing_id())
    with_part = ordered.withColumn("_part", F.shiftright(F.col("_row_uid"), 33)).withColumn(
        "_local", F.col("_row_uid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        with_part.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
        .drop("_row_uid", "_part", "_local", "_offset")
    )
