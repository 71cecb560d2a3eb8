"""Full-vocabulary scoring gives the same lists however rows and cities are cut into blocks.

With one block the lists equal the reference SQL (``test_oracles.py``); here the
blocks are made small, so rows and cities are spread over several cells and
every row's list is merged from several blocks.
"""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcast.operators import lists as li
from tripcast.operators import retrieval as rt
from tripcast.plans.common import stay_table
from tripcast.plans.embeddings import DEFAULT_RUN, FOLDS, context_rows
from tripcast.sources.tables import Tables

from .conftest import assert_same_rows, data_root


def _lists(df, value):
    pdf = df.toPandas().sort_values(["utrip_id", "rank"])
    return {key: (g["city_id"].tolist(), g[value].to_numpy()) for key, g in pdf.groupby("utrip_id")}


def _same(a, b):
    assert a.keys() == b.keys()
    for key in a:
        ids_a, val_a = a[key]
        ids_b, val_b = b[key]
        np.testing.assert_allclose(val_a, val_b, rtol=1e-9, atol=1e-12)
        # Equal scores may be ordered either way only if they tie to rounding.
        if ids_a != ids_b:
            assert sorted(ids_a) == sorted(ids_b), key


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture
def small_blocks(monkeypatch):
    def cut():
        monkeypatch.setattr(rt, "ITEM_BLOCK", 40)
        monkeypatch.setattr(rt, "ROW_BLOCK", 30)

    return cut


def test_score_by_dot_in_small_blocks(spark, folder, small_blocks):
    rows = context_rows(stay_table(spark, folder), 0)
    vectors = Tables(spark, folder).city_vectors()
    whole = _lists(rt.score_by_dot(rows, vectors, DEFAULT_RUN, 0, 10), "score")
    small_blocks()
    assert whole
    _same(whole, _lists(rt.score_by_dot(rows, vectors, DEFAULT_RUN, 0, 10), "score"))


@pytest.mark.parametrize("mode", ["probabilities", "logits"])
def test_fold_average_in_small_blocks(spark, folder, small_blocks, mode):
    rows = context_rows(stay_table(spark, folder), None)
    vectors = Tables(spark, folder).city_vectors()
    whole = _lists(rt.average_folds(rows, vectors, DEFAULT_RUN, FOLDS, 8, mode), "prob")
    small_blocks()
    assert whole
    _same(whole, _lists(rt.average_folds(rows, vectors, DEFAULT_RUN, FOLDS, 8, mode), "prob"))


def test_rerank_without_broadcast_gives_the_same_scores(spark, folder):
    t = Tables(spark, folder)
    prev_city = stay_table(spark, folder).filter(F.col("icount") == 1).select(
        "utrip_id", F.col("city_id").alias("ctx_city")
    )
    lists = li.distinct_lists(t.candidate_lists())
    broadcast = rt.rerank(lists, prev_city, t.city_vectors(), DEFAULT_RUN).toPandas()
    shuffled = rt.rerank(lists, prev_city, t.city_vectors(), DEFAULT_RUN, max_numbers=0).toPandas()
    assert len(broadcast) > 0
    assert_same_rows(shuffled, broadcast)


def test_rerank_with_projected_items(spark):
    items, context = {1: [1.0, -2.0], 2: [0.5, 0.5], 3: [-1.0, 1.0]}, [1.0, 2.0]
    weights, bias, slope = np.array([[1.0, 1.0], [-1.0, 2.0]]), np.array([0.5, -0.25]), np.array([0.0, 0.25])
    vectors = [("r", 0, "item", c, 0.0, v) for c, v in items.items()] + [("r", 0, "context", 9, 0.0, context)]
    vectors = spark.createDataFrame(vectors, "run string, fold int, role string, city_id long, bias double, vector array<float>")
    rows = [(u, float(bias[u]), float(slope[u]), weights[u].tolist()) for u in (1, 0)]
    layer = spark.createDataFrame(rows, "unit int, bias double, slope double, weights array<float>")
    lists = spark.createDataFrame(
        [("t", "mlp", "x", 0, "test", [3, 1, 2], [0.5, 0.3, 0.2])],
        "utrip_id string, family string, run string, fold int, split string, city_ids array<long>, scores array<double>",
    )
    before = spark.createDataFrame([("t", 9)], "utrip_id string, ctx_city long")
    found = {r.city_id: r.p for r in rt.rerank(lists, before, rt.project_items(vectors, layer), "r").collect()}
    sums = {c: weights @ v + bias for c, v in items.items()}
    e = {c: np.exp(np.dot(context, np.where(s < 0, slope * s, s))) for c, s in sums.items()}
    assert found == pytest.approx({c: x / sum(e.values()) + rt.RERANK_FLOOR for c, x in e.items()})


def test_runs_with_different_numbers_are_averaged_by_city(spark):
    """Run b lacks city 3, and both runs number their cities in another order."""
    items = {"a": {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [5.0, 5.0], 4: [0.5, 0.5]}, "b": {1: [0.5, 1.0], 2: [2.0, 0.0], 4: [0.0, 0.0]}}
    numbers = {"a": [4, 3, 2, 1], "b": [2, 4, 1]}
    keyed = [(run, i, 0.1 * i, items[run][c]) for run, cities in numbers.items() for i, c in enumerate(cities)]
    names = [(run, i, c) for run, cities in numbers.items() for i, c in enumerate(cities)]
    contexts = {"a": [1.0, 2.0], "b": [3.0, 1.0]}
    found = rt.average_runs(
        spark.createDataFrame([("t", 9), ("unknown", 8)], "utrip_id string, ctx_city long"),
        spark.createDataFrame([(run, 9, v) for run, v in contexts.items()], "run string, city_id long, vector array<float>"),
        spark.createDataFrame(keyed, "run string, code int, bias double, vector array<float>"),
        spark.createDataFrame(names, "run string, code int, city_id long"),
    ).toPandas()
    logits = {c: sum(np.dot(contexts[r], items[r][c]) + 0.1 * numbers[r].index(c) for r in "ab") / 2 for c in (1, 2, 4)}
    total = sum(np.exp(v) for v in logits.values())
    assert set(found["utrip_id"]) == {"t"}
    assert found.sort_values("rank")["city_id"].tolist() == sorted(logits, key=lambda c: -logits[c])
    np.testing.assert_allclose(found["prob"], [np.exp(logits[c]) / total for c in found["city_id"]], rtol=1e-6)
