"""Stored tables that later runs bring up to date: the stay table and the metrics of runs."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, data_root
from tripcast.operators import stays as st
from tripcast.plans import features, preparation, reports, transitions
from tripcast.plans.common import STORED_STAYS
from tripcast.sources.run_tables import read_runs, store_run
from tripcast.sources.tables import Tables

ODD = "odd"


@pytest.mark.parametrize("cutoff", ["2000-01-01", "2016-06-15 12:00:00", "2100-01-01"])
def test_any_cutoff_gives_the_table_cleaned_at_once(spark, cutoff):
    folder = os.path.join(data_root(), ODD)
    expected = preparation.clean_stays(spark, folder).toPandas()
    assert_same_rows(preparation.stays_from_snapshot(spark, folder, cutoff).toPandas(), expected)


def test_a_load_applied_twice_changes_nothing(spark, tmp_path):
    t = Tables(spark, os.path.join(data_root(), ODD))
    loads = st.combine_loads(t.bookings(), t.bookings_test())
    records = st.current_versions(loads)
    stays = st.stays_of(records)
    again, _ = preparation.load_into_snapshot(stays, records, loads.where("row_id % 3 = 0"), str(tmp_path))
    assert_same_rows(again.toPandas(), stays.toPandas())


def test_jobs_start_from_a_stored_stay_table(spark, tmp_path):
    folder = os.path.join(data_root(), ODD)
    jobs = (features.stay_gaps, transitions.transition_submission)
    expected = [job(spark, folder).toPandas() for job in jobs]
    preparation.stays_from_snapshot(spark, folder).write.partitionBy("fold").parquet(str(tmp_path / "stays"))
    spark.conf.set(STORED_STAYS, str(tmp_path / "stays"))
    try:
        # The folder holds no booking loads, so the rows can only come from the stored table.
        for job, rows in zip(jobs, expected):
            assert_same_rows(job(spark, str(tmp_path)).toPandas(), rows)
    finally:
        spark.conf.unset(STORED_STAYS)


def test_a_repeated_run_replaces_only_its_own_rows(spark, tmp_path):
    def rows(*values):
        return spark.createDataFrame([(v,) for v in values], "value int")

    for run_id, values in ((1, [10, 11]), (2, [20, 21]), (2, [22])):
        store_run(rows(*values), str(tmp_path / "runs"), run_id)
    assert sorted(map(tuple, read_runs(spark, str(tmp_path / "runs"), "value int").collect())) == [(1, 10), (1, 11), (2, 22)]


def test_runs_hold_all_metrics_of_logs_and_sweep(spark):
    folder = os.path.join(data_root(), "sf0.001")
    found = reports.experiment_metrics(spark, folder).toPandas()
    first, second = (found[found["run_id"] == r].drop(columns="run_id") for r in (1, 2))
    assert_same_rows(first, second)
    logs = reports.parse_run_logs(spark, folder).toPandas()
    sweep = transitions.context_sweep(spark, folder).toPandas()
    assert len(first) == logs[["loss", "accuracy", "val_loss"]].notna().sum().sum() + sweep["accuracy"].notna().sum()
    assert not found.duplicated(["run_id", "job", "name", "log_run", "fold", "step", "metric"]).any()
