"""Near-duplicate embeddings by hashing to the E8 lattice.

Every table of the index projects unit vectors to eight dimensions at random
and decodes them to the nearest point of the E8 lattice, the densest packing
there. A vector stays in its own cell and visits the neighbouring cells that it
is closest to; residents are compared with residents and visitors by exact
cosine. Equal vectors are one node with a count. A cell with very many
residents is dealt over blocks, each of which compares its own residents with
all others.

A pair may meet in several cells and tables; it is counted in the first table
where it meets, so that partial counts add up without listing pairs. Per node
and cell one link to the cell's smallest connected node is kept.

With the defaults, pairs at a cosine of exactly 0.9 are found with about 0.98
probability in 64 dimensions, closer ones almost surely. Unrelated vectors
share a cell with a probability of a few thousandths; a much larger ``scale``
with more tables lowers it for very large collections.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.components import connected_components, smallest_reachable
from tripcast.llm.documents import store

TABLES = 4
PROBES = 4
SCALE = 0.6
# Residents of a cell that one task compares with all others of the cell.
BLOCK = 1024
# Rows that one call compares on average.
BUCKET_ROWS = 10_000
SEED = 8
# Roles of a row in a cell's block.
VISITOR, OTHER, RESIDENT = 0, 1, 2


def lattice_roots() -> np.ndarray:
    """The 240 steps from an E8 point to its nearest neighbours."""
    pairs = [
        np.eye(8)[i] * a + np.eye(8)[j] * b
        for i, j in itertools.combinations(range(8), 2)
        for a, b in itertools.product((-1, 1), repeat=2)
    ]
    halves = [np.array(s) for s in itertools.product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(pairs + halves)


def nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: the worst coordinate is rounded the other way if need be."""
    near = np.rint(x)
    rest, row = x - near, np.arange(len(x))
    worst = np.abs(rest).argmax(axis=1)
    near[row, worst] += np.where(near.sum(axis=1) % 2, np.where(rest[row, worst] < 0, -1, 1), 0)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 points: even integer points or the same moved by one half in every coordinate."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


@lru_cache(maxsize=8)
def projections(size: int, tables: int, scale: float) -> np.ndarray:
    return np.random.default_rng(SEED).normal(scale=scale, size=(tables, size, 8))


def cells_of(units: np.ndarray, tables: int, probes: int, scale: float) -> np.ndarray:
    """Codes of each vector's cells, shape (vectors, tables, 1 + probes); the first is its own."""
    roots, mix = lattice_roots(), np.random.default_rng(SEED + 1).integers(1, 2**62, 8)
    codes = np.empty((len(units), tables, 1 + probes), np.int64)
    for table, matrix in enumerate(projections(units.shape[1], tables, scale)):
        spot = units @ matrix
        point = nearest_point(spot)
        steps = np.argsort(-(spot - point) @ roots.T, axis=1, kind="stable")[:, :probes]
        visited = np.concatenate([point[:, None], point[:, None] + roots[steps]], axis=1)
        codes[:, table] = (2 * visited).astype(np.int64) @ mix
    return codes


def to_units(vectors: Iterable[bytes], size: int) -> np.ndarray:
    """Unit vectors in double precision from packed single-precision values."""
    packed = np.frombuffer(b"".join(vectors), "<f4")
    values = packed.reshape(-1, size).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def counted_here(codes: np.ndarray, left: np.ndarray, right: np.ndarray, table: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Whether each pair's first meeting is in this table, and there in this cell."""
    home, pair = codes[:, :, 0], np.arange(len(left))
    visits = (codes[left] == home[right][:, :, None]).any(axis=2)
    visited = (codes[right] == home[left][:, :, None]).any(axis=2)
    first = (visits | visited).argmax(axis=1) == table
    both = visits[pair, table] & visited[pair, table]
    return first & (~both | (np.minimum(home[left, table], home[right, table]) == cell))


def near_vectors(
    vectors: DataFrame,
    least: float = 0.9,
    tables: int = TABLES,
    probes: int = PROBES,
    scale: float = SCALE,
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors link at a cosine of
    ``least`` or more; ``n_links`` counts the other rows linked directly and
    ``component_id`` is the smallest ``vec_id`` reachable. Null, empty and zero
    vectors and those with null or non-finite components link with nothing;
    vectors of different lengths don't link either. Repeated rows are returned
    each and link with one another.
    """
    values = F.col("embedding").cast("array<float>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(sound & F.exists(values, lambda x: x != 0), F.lit(False))
    # Equal vectors share 128 bits of hash; null for those that can't link.
    name = F.when(usable, F.struct(F.xxhash64(values).alias("a"), F.xxhash64(F.lit(1), values).alias("b")))
    rows = vectors.select("vec_id", values.alias("embedding"), name.alias("name"))
    nodes = store(
        rows.where("name is not null")
        .groupBy("name")
        .agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("smallest"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )

    def packed(column: pa.Array) -> list[bytes]:
        return [x.values.to_numpy(zero_copy_only=False).astype("<f4").tobytes() for x in column]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column(1)])
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                raw = packed(part.column(1))
                codes = cells_of(to_units(raw, int(size)), tables, probes, scale)
                raw, count = pa.array(raw, pa.binary()), part.num_rows
                for table, place in itertools.product(range(tables), range(1 + probes)):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(count, size, np.int32)),
                            pa.array(np.full(count, table, np.int32)),
                            pa.array(codes[:, table, place]),
                            pa.array(np.full(count, place == 0)),
                            part.column(0),
                            part.column(2),
                            raw,
                        ],
                        ["size", "spread", "cell", "home", "node", "copies", "vector"],
                    )

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links found in the cells of one bucket: per node their number and a root it is connected to."""
        rows = rows.sort_values(["spread", "cell", "block", "node"], ignore_index=True)
        role, copies = rows["role"].to_numpy(), rows["copies"].to_numpy()
        place = rows[["spread", "cell", "block"]].to_numpy()
        units = to_units(rows["vector"], int(key[0]))
        edges = np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1
        ends: list[tuple[np.ndarray, np.ndarray]] = []
        for first, last in zip([0, *edges], [*edges, len(rows)]):
            residents = first + np.flatnonzero(role[first:last] == RESIDENT)
            for start in range(first, last if last - first > 1 and len(residents) else first, BLOCK):
                left, right = np.nonzero(units[start : min(start + BLOCK, last)] @ units[residents].T >= least)
                left, right = left + start, residents[right]
                if len(left) > len(residents) or (left != right).any():
                    ends.append((left[left != right], right[left != right]))
        if not ends:
            return pd.DataFrame({"node": [], "links": [], "root": []}).astype("int64")
        touched = np.unique(np.concatenate([side for pair in ends for side in pair]))
        codes = cells_of(units[touched], tables, probes, scale)
        links = np.zeros(len(rows), np.int64)
        for left, right in ends:
            spots = np.searchsorted(touched, left), np.searchsorted(touched, right)
            own = counted_here(codes, *spots, place[left, 0], place[left, 1])
            # A resident meets the others of its cell from both sides, a visitor from one.
            np.add.at(links, left[own], copies[right[own]])
            guest = own & (role[left] == VISITOR)
            np.add.at(links, right[guest], copies[left[guest]])
        node = rows["node"].to_numpy()
        root = smallest_reachable(len(rows), *(np.concatenate(side) for side in zip(*ends)))
        return pd.DataFrame({"node": node[touched], "links": links[touched], "root": node[root[touched]]})

    dealt = nodes.select("node", "embedding", "copies").mapInArrow(
        deal, "size int, spread int, cell bigint, home boolean, node bigint, copies bigint, vector binary"
    )
    place = ["size", "spread", "cell"]
    crowded = store(
        dealt.where("home").groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).where("blocks > 1"), "vectors"
    )
    own_block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    spread = (
        dealt.join(crowded, place, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("role", F.when(~F.col("home"), VISITOR).when(F.col("block") == own_block, RESIDENT).otherwise(OTHER))
    )
    # Many small cells go through one call.
    bucket = F.pmod(F.xxhash64("spread", "cell", "block"), F.lit(nodes.count() * tables * (1 + probes) // BUCKET_ROWS + 1))
    found = store(
        spread.select(*place, "block", "role", "node", "copies", "vector")
        .groupBy("size", bucket.alias("bucket"))
        .applyInPandas(compare, "node bigint, links bigint, root bigint"),
        "vectors",
    )
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = (
        nodes.select("name", "node", "copies", "smallest")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(roots, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    linked = store(linked, "vectors")
    lowest = store(linked.groupBy("component").agg(F.min("smallest").alias("component_id")), "vectors")
    known = store(linked.join(lowest, "component").select("name", "copies", "links", "component_id"), "vectors")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "name", "left").select(
        "vec_id",
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
