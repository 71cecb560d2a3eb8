"""Work on candidate lists is cut into more tasks as there are more lists."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tripcast.operators import lists as li
from tripcast.plans import lists
from tripcast.sources.tables import CANDIDATE_SCHEMA


@pytest.fixture
def folder(spark, tmp_path):
    """Lists made up for the test: three families for each of 40 trips."""
    rows = [
        (f"trip{t}", family, "run", 0, "valid", [t + 1, t + 2, 7], [0.5, 0.3, 0.1 * f])
        for t in range(40)
        for f, family in enumerate(li.FAMILIES)
    ]
    spark.createDataFrame(rows, CANDIDATE_SCHEMA).write.parquet(str(tmp_path / "candidate_lists.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("job", [lists.average_fold_lists, lists.blended_scores, lists.mix_stages])
def test_tasks_grow_with_the_lists(spark, monkeypatch, folder, job):
    expected = job(spark, folder).toPandas()
    monkeypatch.setattr(li, "TASK_LISTS", 6)
    found = job(spark, folder)
    assert found.rdd.getNumPartitions() == 20
    assert_same_rows(found.toPandas(), expected)
