"""Candidate files round-trip through both wide layouts; submissions keep their header."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.conftest import assert_same_rows, data_root
from tripcast.plans import lists as jobs


def _lists(spark):
    rows = [
        ("t1", "mlp", "r", 0, "valid", [5, 7, 9], [0.5, 0.3, 0.2]),
        ("t2", "mlp", "r", 0, "valid", [7], [1.0]),
        ("t3", "mlp", "r", 0, "valid", [9, 5], [0.6, 0.4]),
    ]
    schema = "utrip_id string, family string, run string, fold int, split string, city_ids array<bigint>, scores array<double>"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_all_lists_survive_both_layouts(spark, name):
    folder = os.path.join(data_root(), name)
    assert_same_rows(jobs.wide_candidate_files(spark, folder).toPandas(), jobs.candidates_to_long(spark, folder).toPandas())
