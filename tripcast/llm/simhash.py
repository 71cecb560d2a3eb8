"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A fingerprint has 64 bits; a bit is set when it is set in over half of the
hashes of the document's word shingles. Documents link when their fingerprints
differ in a few bits at most.

Distinct fingerprints are partitioned by their Hamming distance to vantage
points. With radius ``m`` and ``r`` allowed bits, a fingerprint at distance
``d`` goes to the near side when ``d <= m`` and to the far side when
``d > m - r``: by the triangle inequality two fingerprints within ``r`` bits
then always meet on one side at least, so every pair is found in some shard.
Within a shard the same tree goes on down to small blocks that are compared
bit by bit. A shard returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.components import connected_components, smallest_reachable
from tripcast.llm.documents import document_key, store, whole_row

HASH_SEED = 42
# Shingles hashed at a time, which bounds the memory a long document takes.
SHINGLES = 1 << 16
# Fingerprints per shard that the tree aims at, and the sample its top is fitted on.
SHARD_SIZE = 4096
SAMPLE_SIZE = 200_000
# Fingerprints that are compared pair by pair at the bottom of the tree.
BLOCK = 256
# A vantage point must leave the larger side with at most this share.
USEFUL_SPLIT = 0.85


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the lower-cased words; zero when there are none."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    total = max(len(words) - shingle + 1, 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES):
        part = words[start : start + SHINGLES + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, key, bits)``: the fingerprint of every document as a signed long."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(bits.view(np.int64))], ["doc_id", "key", "bits"]
            )

    # Arrow carries texts as bytes: splitting and lower-casing bytes touches ASCII only.
    given = docs.select("doc_id", document_key(F.col("doc_id"), F.col("text")).alias("key"), F.col("text").cast("binary"))
    kind = given.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(rows, f"doc_id {kind}, key struct<a:bigint,b:bigint>, bits bigint")


def distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage).astype(np.int64)


def best_split(points: np.ndarray, reach: int) -> tuple[np.uint64, int, float]:
    """Vantage point and radius whose larger side is smallest, and that side's share."""
    best = (points[0], 0, 1.0)
    for vantage in points[:: max(1, len(points) // 6)][:6]:
        within = np.cumsum(np.bincount(distance(points, vantage), minlength=65))
        for radius in range(65):
            far = len(points) - (within[radius - reach] if radius >= reach else 0)
            share = max(within[radius], far) / len(points)
            if share < best[2]:
                best = (vantage, radius, share)
    return best


def grow(sample: np.ndarray, members: float, reach: int, path: int = 1) -> dict[int, tuple[np.uint64, int]]:
    """The tree's inner nodes by path (root 1, children 2p and 2p + 1), down to shards of ``SHARD_SIZE``.

    ``members`` is how many fingerprints of the whole table the node stands for.
    """
    if members <= SHARD_SIZE or len(sample) < 16:
        return {}
    vantage, radius, share = best_split(sample, reach)
    if share > USEFUL_SPLIT:
        return {}
    away, each = distance(sample, vantage), members / len(sample)
    near, far = sample[away <= radius], sample[away > radius - reach]
    return (
        {path: (vantage, radius)}
        | grow(near, each * len(near), reach, 2 * path)
        | grow(far, each * len(far), reach, 2 * path + 1)
    )


def shards_of(points: np.ndarray, tree: dict[int, tuple[np.uint64, int]], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of ``points`` and the shards they belong to, one entry for each membership."""
    found, open_nodes = [], [(1, np.arange(len(points)))]
    while open_nodes:
        path, index = open_nodes.pop()
        if path not in tree:
            found.append((index, np.full(len(index), path, np.int64)))
            continue
        vantage, radius = tree[path]
        away = distance(points[index], vantage)
        open_nodes += [(2 * path, index[away <= radius]), (2 * path + 1, index[away > radius - reach])]
    return np.concatenate([i for i, _ in found]), np.concatenate([s for _, s in found])


def near_links(points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that join everything within ``reach`` bits, as a forest rather than as all pairs."""
    ends, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        index = open_nodes.pop()
        if len(index) > BLOCK:
            vantage, radius, share = best_split(points[index], reach)
            if share <= USEFUL_SPLIT:
                away = distance(points[index], vantage)
                open_nodes += [index[away <= radius], index[away > radius - reach]]
                continue
        for start in range(0, len(index), BLOCK):
            rows = index[start : start + BLOCK]
            i, j = np.nonzero(np.bitwise_count(points[rows][:, None] ^ points[index[start:]][None, :]) <= reach)
            root = smallest_reachable(len(index) - start, i, j)
            joined = np.flatnonzero(root != np.arange(len(root)))
            ends.append((index[start + joined], index[start + root[joined]]))
    left, right = (np.concatenate(side) if side else np.zeros(0, int) for side in zip(*ends)) if ends else (np.zeros(0, int),) * 2
    root = smallest_reachable(len(points), left, right)
    joined = np.flatnonzero(root != np.arange(len(root)))
    return joined, root[joined]


def link_fingerprints(distinct: DataFrame, reach: int) -> DataFrame:
    """Links ``(a, b)`` between the ``bits`` of a table of distinct fingerprints."""
    count = distinct.count()
    chosen = distinct.where(F.rand(HASH_SEED) < SAMPLE_SIZE / max(count, 1)).limit(2 * SAMPLE_SIZE)
    sample = chosen.toPandas()["bits"].to_numpy(np.int64).view(np.uint64)
    tree = grow(np.sort(sample), count, reach)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy()
            index, shard = shards_of(points.view(np.uint64), tree, reach)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(points[index])], ["shard", "bits"])

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(shard["bits"].to_numpy(np.int64))
        left, right = near_links(points.view(np.uint64), reach)
        return pd.DataFrame({"a": points[left], "b": points[right]})

    dealt = distinct.select("bits").mapInArrow(deal, "shard bigint, bits bigint")
    return dealt.groupBy("shard").applyInPandas(link, "a bigint, b bigint")


def near_groups(docs: DataFrame, shingle: int = 3, reach: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint``, ``component_id`` and the document's ``key``.

    The component is the smallest ``doc_id`` reachable over links of at most
    ``reach`` differing bits. Null and empty texts have fingerprint zero and
    link like any other; rows with a null id get the smallest id of their
    component, null if there is none; repeated rows are returned each.
    """
    marks = store(fingerprints(docs, shingle), "simhash")
    distinct = store(marks.groupBy("bits").agg(F.min("doc_id").alias("smallest")), "simhash")
    roots = connected_components(link_fingerprints(distinct, reach)).withColumnRenamed("node", "bits")
    member = distinct.join(roots, "bits", "left").select(
        "bits", "smallest", F.coalesce("component", "bits").alias("component")
    )
    member = store(member, "simhash")
    lowest = store(member.groupBy("component").agg(F.min("smallest").alias("component_id")), "simhash")
    named = store(member.join(lowest, "component").select("bits", "component", "component_id"), "simhash")
    return marks.join(named, "bits").select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        "component_id",
        "component",
        "key",
    )


def drop_near_copies(docs: DataFrame, shingle: int = 3, reach: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest id.

    All columns stay as they are. Of rows equal in id and text one stays.
    """
    first = near_groups(docs, shingle, reach).groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    )
    kept = store(first.select("first.key"), "simhash")
    rows = docs.select(document_key(docs["doc_id"], docs["text"]).alias("key"), whole_row(docs).alias("row"))
    single = Window.partitionBy("key").orderBy("key")
    once = rows.withColumn("copy", F.row_number().over(single)).where("copy = 1")
    return once.join(kept, "key", "left_semi").select("row.*")
