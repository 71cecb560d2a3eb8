"""Connected components: within one task on arrays, and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.documents import store


def smallest_reachable(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size - 1``, the smallest node reachable over the links left-right."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        hooked = root.copy()
        np.minimum.at(hooked, root[left], low)
        np.minimum.at(hooked, root[right], low)
        while not np.array_equal(hooked, hooked[hooked]):
            hooked = hooked[hooked]
        if np.array_equal(hooked, root):
            return root
        root = hooked


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links(a, b)``; the component is its smallest node.

    That smallest node itself is not returned, nor are nodes without a link to another.

    Alternates large-star and small-star steps until nothing changes. A step
    links a node's neighbours to its smallest one, so a component of any size
    becomes a star in a few rounds. The smallest neighbour is an aggregate that
    combines before the shuffle, and joins meet a node with very many links as
    a hot key that adaptive execution broadcasts or splits; no component is
    gathered in one place.
    """
    stars = store(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
        .where("node <> near")
        .distinct(),
        "components",
    )
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == before:
            return stars.select("node", F.col("near").alias("component"))
        before = state
        both = stars.union(stars.select("near", "node"))
        low = store(both.groupBy("node").agg(F.min("near").alias("low")), "components")
        large = store(
            both.join(low, "node")
            .where("near > node")
            .select(F.col("near").alias("node"), F.least("node", "low").alias("near"))
            .distinct(),
            "components",
        )
        low = store(large.groupBy("node").agg(F.min("near").alias("low")), "components")
        stars = store(
            large.join(low, "node")
            .where("near <> low")
            .select(F.col("near").alias("node"), F.col("low").alias("near"))
            .union(low)
            .distinct(),
            "components",
        )
