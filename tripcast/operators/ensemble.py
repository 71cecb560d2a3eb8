"""Choice of the weights with which the model families are blended."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.operators import lists as li
from tripcast.operators import metrics as me

# Families in the order of a triple of weights.
WEIGHTED = ("recurrent", "transformer", "mlp")


def weight_triples(step: int) -> list[tuple[int, int, int]]:
    """All triples of percentages in steps of ``step`` that sum to 100."""
    return [(a, b, 100 - a - b) for a in range(0, 101, step) for b in range(0, 101 - a, step)]


def validation_scores(lists: DataFrame) -> DataFrame:
    """``(utrip_id, city_ids, recurrent, transformer, mlp)``: aligned arrays over all listed cities of a trip.

    Only validation trips that every family has lists for. A family's score is
    the mean over the lists it gives for the trip; a city it leaves out gets 0.
    """
    trip = Window.partitionBy("utrip_id")
    valid = lists.where("split = 'valid'").withColumns(
        {"of": F.count(F.lit(1)).over(Window.partitionBy("utrip_id", "family")), "families": F.size(F.collect_set("family").over(trip))}
    )
    long = li.to_long(valid.where(F.col("families") == len(WEIGHTED)), carry=["of"], first_only=True)
    cities = long.groupBy("utrip_id", "city_id").agg(
        *[F.sum(F.when(F.col("family") == f, F.col("score") / F.col("of")).otherwise(0.0)).alias(f) for f in WEIGHTED]
    )
    each = F.collect_list(F.struct("city_id", *WEIGHTED)).alias("c")
    return cities.groupBy("utrip_id").agg(each).select(
        "utrip_id", F.col("c.city_id").alias("city_ids"), *[F.col(f"c.{f}").alias(f) for f in WEIGHTED]
    )


def tune_blend_weights(lists: DataFrame, stays: DataFrame, step: int = 2, k: int = 4) -> DataFrame:
    """Top-``k`` accuracy of the blend for every triple of family weights, best triple at place 1.

    Each task tries all triples on its own trips and returns one row of counts
    per triple, so the size of the search never multiplies the shuffled rows.
    """
    triples = weight_triples(step)
    trips = validation_scores(lists).join(me.last_stays(stays).select("utrip_id", "truth"), "utrip_id")

    def count_hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, seen, hits = np.array(triples).T, 0, np.zeros(len(triples), np.int64)
        for batch in batches:
            seen += len(batch)
            for trip in batch.itertuples():
                true = np.flatnonzero(trip.city_ids == trip.truth)
                if len(true):
                    scores = np.column_stack([getattr(trip, f) for f in WEIGHTED])
                    blended = np.round(scores @ weights / 100, 12)
                    own = blended[true[0]]
                    ahead = (blended > own) | ((blended == own) & (trip.city_ids < trip.truth)[:, None])
                    hits += ahead.sum(axis=0) < k
        yield pd.DataFrame({"triple": np.arange(len(triples)), "trips": seen, "hits": hits})

    counted = trips.mapInPandas(count_hits, "triple int, trips bigint, hits bigint")
    totals = counted.groupBy("triple").agg(F.sum("trips").alias("trips"), F.sum("hits").alias("hits"))
    names = [f"{f}_pct" for f in WEIGHTED]
    grid = lists.sparkSession.createDataFrame([(i, *t) for i, t in enumerate(triples)], ["triple", *names])
    best = Window.orderBy(F.desc("hits"), *names[:2])
    return (
        grid.join(totals, "triple", "left")
        .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("trips", "hits")})
        .select(
            *[F.col(n).cast("int").alias(n) for n in names],
            "trips",
            "hits",
            F.try_divide("hits", "trips").alias("accuracy"),
            F.row_number().over(best).alias("place"),
        )
    )
