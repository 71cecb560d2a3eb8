"""Stored models are found by name, and stored predictions follow each load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripcast.operators import stays as st
from tripcast.plans import embeddings, serving
from tripcast.sources import model_store
from tripcast.sources.tables import Tables

VECTORS = "fold int, role string, city_id long, bias double, vector array<float>"


def test_readers_get_the_newest_version_with_its_dictionary(spark, tmp_path):
    store = str(tmp_path)
    versions = []
    for seed, city in ((1, 5), (2, 6)):
        vectors = spark.createDataFrame([(f, "item", city, 0.5, [1.0, 2.0]) for f in (0, 1)], VECTORS)
        codes = spark.createDataFrame([(city, 1)], "city_id long, code int")
        versions.append(model_store.publish(store, "ranker", vectors, codes, seed))
        model_store.publish(store, "other", vectors, codes)
    newest, first = model_store.load(spark, store, "ranker"), model_store.load(spark, store, "ranker", versions[0])
    for model, seed, city in ((newest, 2, 6), (first, 1, 5)):
        assert model.seed == seed
        assert {(r["fold"], r["city_id"]) for r in model.vectors.collect()} == {(0, city), (1, city)}
        assert [tuple(r) for r in model.dictionary.collect()] == [(city, 1)]
    with pytest.raises(LookupError):
        model_store.load(spark, store, "unknown")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_refreshed_predictions_equal_those_made_at_once(spark, name):
    folder = os.path.join(data_root(), name)
    cutoff = "2016-10-01 00:00:00"
    found = serving.refresh_predictions(spark, folder, cutoff).toPandas().set_index(["utrip_id", "rank"]).sort_index()
    whole = embeddings.average_fold_logits(spark, folder).toPandas().set_index(["utrip_id", "rank"]).sort_index()
    assert found[["city_id", "prob"]].equals(whole[["city_id", "prob"]])

    t = Tables(spark, folder)
    loads = st.combine_loads(t.bookings(), t.bookings_test())
    early = loads.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz"))
    known = {r[0] for r in t.city_vectors().where(f"run = '{embeddings.DEFAULT_RUN}' and role = 'context'").groupBy("city_id").agg(F.count_distinct("fold").alias("n")).where("n = 5").collect()}
    before, after = (dict(map(tuple, embeddings.context_rows(st.stays_of(st.current_versions(rows)), None).collect())) for rows in (early, loads))
    expected = {trip: before.get(trip) not in known or before[trip] != city for trip, city in after.items() if city in known}
    assert found["refreshed"].groupby("utrip_id").first().to_dict() == expected


def test_repeated_load_changes_no_list(spark):
    folder = os.path.join(data_root(), "sf0.001")
    t = Tables(spark, folder)
    records = st.current_versions(st.combine_loads(t.bookings(), t.bookings_test()))
    stays = st.stays_of(records)
    model = model_store.StoredModel("m", 1, None, t.city_vectors().where(f"run = '{embeddings.DEFAULT_RUN}'").drop("run"), None)
    contexts = embeddings.context_rows(stays, None)
    lists = serving.score_trips(contexts, model)
    again = serving.refresh_lists(lists, stays.select("utrip_id").distinct(), contexts, model)
    assert again.where("refreshed").count() == 0 and again.count() == lists.count() > 0
