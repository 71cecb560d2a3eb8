"""Jobs that keep stored predictions current with a stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import encoding as en
from tripcast.operators import retrieval as rt
from tripcast.operators import stays as st
from tripcast.plans.embeddings import DEFAULT_RUN, FOLDS, context_rows
from tripcast.sources import model_store
from tripcast.sources.tables import Tables
from tripcast.sources.workspace import materialize, new_output_dir, write_and_reload


def score_trips(trips: DataFrame, model: model_store.StoredModel, k: int = 50) -> DataFrame:
    """``(utrip_id, ctx_city, rank, city_id, prob)`` for ``trips(utrip_id, ctx_city)``, by the mean logit of the model's folds."""
    trips = materialize(trips)
    vectors = model.vectors.withColumn("run", F.lit(model.name))
    return rt.average_folds(trips, vectors, model.name, FOLDS, k, "logits").join(trips, "utrip_id")


def refresh_lists(lists: DataFrame, touched: DataFrame, now: DataFrame, model: model_store.StoredModel) -> DataFrame:
    """``lists`` after a load changed the trips ``touched(utrip_id)``, which are now scored from ``now(utrip_id, ctx_city)``.

    A list stays as it was while its trip is scored from the same previous
    city. ``refreshed`` marks the lists that were made anew; a trip that can no
    longer be scored loses its list.
    """
    now = materialize(now.join(touched, "utrip_id", "left_semi"))
    same = materialize(lists.select("utrip_id", "ctx_city").distinct().join(now, ["utrip_id", "ctx_city"], "left_semi"))
    kept = lists.join(touched, "utrip_id", "left_anti").unionByName(lists.join(same, "utrip_id", "left_semi"))
    renewed = score_trips(now.join(same, "utrip_id", "left_anti"), model)
    return kept.withColumn("refreshed", F.lit(False)).unionByName(renewed.withColumn("refreshed", F.lit(True)))


def refresh_predictions(spark: SparkSession, folder: str, cutoff: str = "2017-01-01 00:00:00", run: str = DEFAULT_RUN) -> DataFrame:
    """Fifty likeliest next cities of every test trip, stored from the rows loaded before ``cutoff`` and kept current with the others.

    The model is stored under its name and loaded by it; the new load only
    scores trips whose previous city it changes.
    """
    t = Tables(spark, folder)
    loads = st.combine_loads(t.bookings(), t.bookings_test())
    early = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    out = new_output_dir(spark, "refresh_predictions")
    records = write_and_reload(st.current_versions(loads.where(early)), f"{out}/records")
    stays = materialize(st.stays_of(records))

    codes = en.fit_dictionaries(stays).where("column_name = 'city_id'").select(F.col("value").cast("long").alias("city_id"), "code")
    model_store.publish(f"{out}/store", run, t.city_vectors().where(F.col("run") == run), codes)
    model = model_store.load(spark, f"{out}/store", run)
    first = write_and_reload(score_trips(context_rows(stays, None), model), f"{out}/lists/load=0")

    merged, touched = st.merge_load(records, loads.where(~early))
    merged, touched = materialize(merged), materialize(touched)
    now = context_rows(st.stays_of(merged.join(touched, "utrip_id", "left_semi")), None)
    lists = write_and_reload(refresh_lists(first, touched, now, model), f"{out}/lists/load=1")
    return lists.select("utrip_id", "rank", "city_id", "prob", "refreshed")
