"""Embedding retrieval and re-ranking with learned city vectors.

A model is a table ``(run, fold, role, city_id, bias, vector)``: ``context``
vectors for the city a trip comes from, ``item`` vectors (with bias) for the
city it goes to.

Scoring every city for every row is a rows-by-vocabulary product, done as a
blocked matrix product: rows are hashed into buckets of about ``ROW_BLOCK``
rows and cities into blocks of about ``ITEM_BLOCK`` cities, each (bucket, block)
cell is one co-grouped task that keeps its best ``k`` cities per row, and a rank
window over the few partial lists of a row picks the final ``k``.  Rows move
``blocks`` times and cities ``buckets`` times; nothing goes through the driver.
Softmax normalisers over all cities are a log-sum-exp per cell, summed per row in
a pass of its own where the cities fill more than one block.

Re-ranking touches only a list's own cities, so it stays in DataFrame
expressions: a join to the item vectors and a softmax window per list.

Vector tables join on a city, which can be hot.  They are broadcast within
``BROADCAST_CELLS`` numbers; larger ones are shuffle joins, which adaptive
execution splits where they are skewed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions.columns import array_dot
from tripcast.functions.ranking import top_k_kernel
from tripcast.functions.sizing import BROADCAST_CELLS, broadcast_within
from tripcast.operators.lists import LIST_KEY, to_long, with_list_uid
from tripcast.sources.workspace import materialize

# Scores held at once per task: rows in a block times cities.
BLOCK_CELLS = 1 << 22
RERANK_FLOOR = 1e-6
# Cities per block and rows per bucket of one cell.
ITEM_BLOCK = 200_000
ROW_BLOCK = 50_000


def model_part(vectors: DataFrame, run: str, role: str, fold: int | None = None) -> DataFrame:
    """One row per city of a run's role (and fold); copies of a row count once."""
    part = vectors.filter((F.col("run") == run) & (F.col("role") == role))
    if fold is not None:
        part = part.filter(F.col("fold") == fold)
    return part.dropDuplicates(["run", "fold", "role", "city_id"])


def _for_join(vectors: DataFrame, columns: list[str], max_numbers: int) -> DataFrame:
    """``vectors`` marked for broadcast when its vectors hold at most ``max_numbers`` numbers together."""
    sizes = [F.coalesce(F.sum(F.greatest(F.size(c), F.lit(0))), F.lit(0)) for c in columns]
    return broadcast_within(vectors, sum(vectors.agg(*sizes).first()), max_numbers)


def score_by_dot(rows: DataFrame, vectors: DataFrame, run: str, fold: int, k: int = 50) -> DataFrame:
    """Top ``k`` cities per row by ``context . item + bias``; ``rows`` has ``utrip_id, ctx_city``.

    Rows whose context city has no context vector are left out.
    """
    with_ctx = _with_contexts(rows, vectors, run, [fold]).dropna()
    return _best_cities(with_ctx, model_part(vectors, run, "item", fold), [fold], k, "raw").withColumnRenamed("value", "score")


def average_folds(
    rows: DataFrame,
    vectors: DataFrame,
    run: str,
    folds: list[int],
    k: int = 50,
    mode: str = "probabilities",
    unknown_width: int | None = None,
) -> DataFrame:
    """Fold ensemble of the dot-product model over every city, top ``k`` per row.

    ``probabilities``: mean over folds of each fold's softmax; a fold without
    the row's context vector contributes zeros.  ``logits``: softmax of the
    mean logit; rows need a context vector in every fold.  With ``unknown_width``
    a missing context vector is a vector of that many zeros instead, so such a
    row is ranked by the biases.
    """
    keyed = _with_contexts(rows, vectors, run, folds)
    if unknown_width is not None:
        zeros = F.array_repeat(F.lit(0.0).cast("float"), unknown_width)
        keyed = keyed.withColumns({f"ctx{f}": F.coalesce(f"ctx{f}", zeros) for f in folds})
    if mode == "logits":
        keyed = keyed.dropna()
    items = model_part(vectors, run, "item").filter(F.col("fold").isin(folds))
    return _best_cities(keyed, items, folds, k, mode).withColumnRenamed("value", "prob")


def _with_contexts(rows: DataFrame, vectors: DataFrame, run: str, folds: list[int]) -> DataFrame:
    """``utrip_id`` and, per fold, the vector ``ctx<fold>`` of the row's context city, null where it has none."""
    names = [f"ctx{f}" for f in folds]
    contexts = vectors.filter((F.col("run") == run) & (F.col("role") == "context") & F.col("fold").isin(folds))
    by_fold = [F.first(F.when(F.col("fold") == f, F.col("vector")), True).alias(name) for f, name in zip(folds, names)]
    contexts = materialize(contexts.groupBy(F.col("city_id").alias("ctx_city")).agg(*by_fold))
    return rows.join(_for_join(contexts, names, BROADCAST_CELLS), "ctx_city", "left").select("utrip_id", *names)


NORM_SCHEMA = T.StructType(
    [
        T.StructField("utrip_id", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("lse", T.DoubleType()),
    ]
)
CELL_SCHEMA = T.StructType(
    [
        T.StructField("utrip_id", T.StringType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def _cell_kernel(folds: list[int], k: int, mode: str, stage: str):
    """Work of one grid cell: the rows of a bucket against the cities of a block.

    ``stage == "norm"`` emits each row's log-sum-exp over the block (per fold
    for ``probabilities``, of the mean logit for ``logits``, as fold -1).
    ``stage == "rank"`` emits each row's best ``k`` cities of the block by the
    final score, using the whole-vocabulary normalisers carried as ``lse<f>``,
    or the block's own where it holds all cities and none are carried.

    The helpers are built inside this function so that Spark ships them to the
    Python workers by value, with the task.
    """
    best_columns = top_k_kernel()
    n_folds = len(folds)

    def logsumexp(z):
        m = np.max(z, axis=1)
        safe = np.where(np.isfinite(m), m, 0.0)
        return safe + np.log(np.exp(z - safe[:, None]).sum(axis=1))

    def aligned(items_pdf):
        """City ids (ascending) and, per fold, the item matrix and bias aligned to them.

        A city missing from a fold gets a bias of minus infinity there, so it
        takes no probability from that fold.
        """
        ids = np.sort(items_pdf["city_id"].unique())
        width = len(items_pdf["vector"].iloc[0])
        mats, biases = [], []
        for f in folds:
            part = items_pdf[items_pdf["fold"] == f]
            m, b = np.zeros((len(ids), width)), np.full(len(ids), -np.inf)
            if len(part):
                at = np.searchsorted(ids, part["city_id"].to_numpy())
                m[at] = np.stack(part["vector"].to_numpy())
                b[at] = part["bias"].to_numpy(dtype=np.float64)
            mats.append(m)
            biases.append(b)
        return ids, mats, biases

    def normaliser(chunk, f, z):
        return chunk[f"lse{f}"].to_numpy(dtype=np.float64) if f"lse{f}" in chunk else logsumexp(z)

    def run(rows_pdf, items_pdf):
        columns = ["utrip_id", "fold", "lse"] if stage == "norm" else ["utrip_id", "city_id", "value"]
        if rows_pdf.empty or items_pdf.empty:
            return pd.DataFrame({c: [] for c in columns})
        ids, ms, bs = aligned(items_pdf)
        kk = min(k, len(ids))
        block = max(1, BLOCK_CELLS // max(1, len(ids) * n_folds))
        out = []
        for start in range(0, len(rows_pdf), block):
            chunk = rows_pdf.iloc[start : start + block]
            keys = chunk["utrip_id"].to_numpy()
            logits = {}
            for j, f in enumerate(folds):
                col = chunk[f"ctx{f}"]
                present = col.notna().to_numpy()
                z = np.full((len(chunk), len(ids)), -np.inf)
                if present.any():
                    c = np.stack(col[present].to_numpy()).astype(np.float64)
                    z[present] = c @ ms[j].T + bs[j]
                logits[f] = (present, z)
            if mode == "logits":
                mean = sum(z for _, z in logits.values()) / n_folds
            if stage == "norm":
                if mode == "logits":
                    parts = [(-1, np.ones(len(chunk), dtype=bool), logsumexp(mean))]
                else:
                    parts = [(f, present, logsumexp(z)) for f, (present, z) in logits.items()]
                for f, present, lse in parts:
                    keep = present & np.isfinite(lse)
                    out.append(pd.DataFrame({"utrip_id": keys[keep], "fold": np.int32(f), "lse": lse[keep]}))
                continue
            if mode == "raw":
                value = logits[folds[0]][1]
            elif mode == "logits":
                value = np.exp(mean - normaliser(chunk, -1, mean)[:, None])
            else:
                value = np.zeros((len(chunk), len(ids)))
                for f, (present, z) in logits.items():
                    lse = normaliser(chunk, f, z)
                    ok = present & np.isfinite(lse)
                    value[ok] += np.exp(z[ok] - lse[ok][:, None])
                value /= n_folds
            top = best_columns(value, kk)
            out.append(
                pd.DataFrame(
                    {
                        "utrip_id": np.repeat(keys, kk),
                        "city_id": ids[top].reshape(-1).astype(np.int64),
                        "value": np.take_along_axis(value, top, axis=1).reshape(-1),
                    }
                )
            )
        return pd.concat(out, ignore_index=True) if out else pd.DataFrame({c: [] for c in columns})

    return run


def _best_cities(keyed: DataFrame, items: DataFrame, folds: list[int], k: int, mode: str) -> DataFrame:
    """``(utrip_id, rank, city_id, value)``: the best ``k`` cities per row.

    ``keyed`` has one row per ``utrip_id`` with context vectors ``ctx<f>``;
    ``items`` has ``fold, city_id, bias, vector``.  ``mode`` is ``raw`` (the
    logit of the single fold), ``probabilities`` or ``logits``.
    """
    keyed = materialize(keyed)
    items = materialize(items.select("fold", "city_id", "bias", "vector"))
    blocks = max(1, -(-items.select("city_id").distinct().count() // ITEM_BLOCK))
    buckets = max(1, -(-keyed.count() // ROW_BLOCK))
    cell = ["_bucket", "_block"]

    def row_cells(df: DataFrame) -> DataFrame:
        return df.withColumn("_bucket", F.pmod(F.xxhash64("utrip_id"), F.lit(buckets)).cast("int")).withColumn(
            "_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        )

    item_cells = items.withColumn("_block", F.pmod(F.xxhash64("city_id"), F.lit(blocks)).cast("int")).withColumn(
        "_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))
    )
    rows = keyed
    if mode != "raw" and blocks > 1:
        norms = (
            row_cells(keyed)
            .groupBy(*cell)
            .cogroup(item_cells.groupBy(*cell))
            .applyInPandas(_cell_kernel(folds, k, mode, "norm"), NORM_SCHEMA)
        )
        totals = (
            norms.groupBy("utrip_id", "fold")
            .agg(F.max("lse").alias("_m"), F.collect_list("lse").alias("_parts"))
            .select(
                "utrip_id",
                "fold",
                (
                    F.col("_m")
                    + F.log(F.aggregate("_parts", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("_m"))))
                ).alias("lse"),
            )
        )
        pivot_folds = [-1] if mode == "logits" else folds
        wide = totals.groupBy("utrip_id").pivot("fold", pivot_folds).agg(F.first("lse"))
        wide = wide.select("utrip_id", *[F.col(str(f)).alias(f"lse{f}") for f in pivot_folds])
        rows = keyed.join(wide, "utrip_id", "left")
    partial = (
        row_cells(rows)
        .groupBy(*cell)
        .cogroup(item_cells.groupBy(*cell))
        .applyInPandas(_cell_kernel(folds, k, mode, "rank"), CELL_SCHEMA)
    )
    order = Window.partitionBy("utrip_id").orderBy(F.col("value").desc(), F.col("city_id").asc())
    return (
        partial.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("utrip_id", "rank", "city_id", "value")
    )


def project_items(vectors: DataFrame, layer: DataFrame) -> DataFrame:
    """City vectors whose items have passed a dense layer, for ``rerank``; context vectors stay.

    ``layer(unit, bias, slope, weights)`` has one row per output; ``slope``
    multiplies negative results, so 0 cuts them off. The layer is applied once
    per city, before the vectors meet any list. Its size depends on the
    vectors' width alone.
    """
    units = layer.agg(F.array_sort(F.collect_list(F.struct("unit", "bias", "slope", "weights")))).scalar()
    sums = F.transform("_units", lambda u: F.struct((u["bias"] + array_dot(u["weights"], "vector")).alias("sum"), u["slope"].alias("slope")))
    outputs = F.transform(sums, lambda s: F.when(s["sum"] < 0, s["slope"] * s["sum"]).otherwise(s["sum"]).cast("float"))
    projected = F.when(F.col("role") == "item", outputs).otherwise(F.col("vector"))
    return vectors.withColumn("_units", units).withColumn("vector", projected).drop("_units")


def rerank(
    lists: DataFrame,
    prev_city: DataFrame,
    vectors: DataFrame,
    run: str,
    floor: float = RERANK_FLOOR,
    max_numbers: int = BROADCAST_CELLS,
) -> DataFrame:
    """Softmax of ``context . item`` over each list's cities that have a vector, plus ``floor``.

    ``prev_city`` holds ``(utrip_id, ctx_city)``.  A list without fold is
    scored with fold 0's vectors; a list whose context has no vector drops out.
    """
    contexts = model_part(vectors, run, "context").select(
        F.col("fold").alias("_fold"), F.col("city_id").alias("ctx_city"), F.col("vector").alias("_ctx")
    )
    items = model_part(vectors, run, "item").select(
        F.col("fold").alias("_fold"), "city_id", F.col("vector").alias("_item")
    )
    with_ctx = (
        with_list_uid(lists)
        .withColumn("_fold", F.coalesce(F.col("fold"), F.lit(0)))
        .join(prev_city, "utrip_id")
        .join(_for_join(contexts, ["_ctx"], max_numbers), ["_fold", "ctx_city"])
    )
    long = to_long(with_ctx, carry=["list_uid", "_fold", "_ctx"])
    scored = long.join(_for_join(items, ["_item"], max_numbers), ["_fold", "city_id"]).withColumn("_z", array_dot("_ctx", "_item"))
    w = Window.partitionBy(*LIST_KEY, "list_uid")
    e = F.exp(F.col("_z") - F.max("_z").over(w))
    return scored.withColumn("_e", e).select(
        *LIST_KEY, "rank", "city_id", (F.col("_e") / F.sum("_e").over(w) + F.lit(floor)).alias("p")
    )


def average_runs(rows: DataFrame, contexts: DataFrame, items: DataFrame, dictionaries: DataFrame, k: int = 50) -> DataFrame:
    """Mean logit of several runs that number their cities differently, as a softmax over the cities that all of them know.

    ``items(run, code, bias, vector)`` are keyed by a run's own city numbers,
    which ``dictionaries(run, code, city_id)`` translate; a number means
    different cities in different runs. ``contexts(run, city_id, vector)`` are
    the context vectors of ``rows(utrip_id, ctx_city)``; a row needs one in every run.
    """
    runs = [r[0] for r in dictionaries.select("run").distinct().orderBy("run").collect()]
    number = F.array_position(F.array(*map(F.lit, runs)), F.col("run")).cast("int").alias("fold")
    named = items.join(dictionaries, ["run", "code"]).select(number, "city_id", "bias", "vector")
    shared = named.groupBy("city_id").agg(F.count_distinct("fold").alias("of")).where(F.col("of") == len(runs))
    named = named.join(shared, "city_id", "left_semi").select("fold", F.lit("item").alias("role"), "city_id", "bias", "vector")
    before = contexts.select(number, F.lit("context").alias("role"), "city_id", F.lit(0.0).alias("bias"), "vector")
    vectors = named.unionByName(before).withColumn("run", F.lit("all"))
    return average_folds(rows, vectors, "all", list(range(1, len(runs) + 1)), k, "logits")
