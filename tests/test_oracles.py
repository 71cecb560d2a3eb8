"""Every job that has a reference SQL statement must return the same rows as DuckDB.

Runs on the small folder (sf0.001) and on the folder of odd rows (nulls,
repeated rows and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, data_root, duck
from tripcast.plans import embeddings, features, lists, preparation, reports, streams, transitions

MODULES = [preparation, features, lists, transitions, reports, embeddings, streams]


def _cases():
    for mod in MODULES:
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, name):
                    yield pytest.param(mod, name, id=name)


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("mod,name", list(_cases()))
def test_matches_sql_restatement(spark, mod, name, folder_name):
    folder = os.path.join(data_root(), folder_name)
    actual = getattr(mod, name)(spark, folder).toPandas()
    expected = duck(folder).execute(getattr(mod, name.upper() + "_SQL")).df()
    assert_same_rows(actual, expected)
