"""Small hand-built trips and lists whose results are worked out by hand.

The stays below are invented for the test: three trips (A, B, C), C a test
trip whose last stay is hidden.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_root
from tripcast.operators import encoding as en
from tripcast.operators import lists as li
from tripcast.operators import splits as sp
from tripcast.operators import trips as tr
from tripcast.plans import preparation
from tripcast.plans.common import stay_table

STAYS = [
    # utrip_id, checkin, checkout, city_id, hotel_country, n, dcount, icount, istest, submission, fold
    ("A", "2016-03-30", "2016-04-01", 10, "x", 4, 0, 3, 0, 0, 0),
    ("A", "2016-04-01", "2016-04-02", 20, "x", 4, 1, 2, 0, 0, 0),
    ("A", "2016-04-03", "2016-04-06", 30, "y", 4, 2, 1, 0, 0, 0),
    ("A", "2016-04-06", "2016-04-08", 10, "x", 4, 3, 0, 0, 0, 0),
    ("B", "2016-04-01", "2016-04-02", 20, "x", 2, 0, 1, 0, 0, 1),
    ("B", "2016-04-02", "2016-04-03", 10, "x", 2, 1, 0, 0, 0, 1),
    ("C", "2016-04-01", "2016-04-02", 20, "x", 3, 0, 2, 1, 0, 0),
    ("C", "2016-04-02", "2016-04-03", 40, "y", 3, 1, 1, 1, 0, 0),
    ("C", "2016-04-03", "2016-04-06", 0, None, 3, 2, 0, 1, 1, 0),
]


@pytest.fixture(scope="module")
def stays(spark):
    rows = [
        (i, u, dt.date.fromisoformat(a), dt.date.fromisoformat(b), c, h, n, d, ic, t, s, f)
        for i, (u, a, b, c, h, n, d, ic, t, s, f) in enumerate(STAYS)
    ]
    schema = (
        "row_id long, utrip_id string, checkin date, checkout date, city_id long, hotel_country string, "
        "n int, dcount int, icount int, istest int, submission int, fold int"
    )
    return spark.createDataFrame(rows, schema)


def _by_trip(df, col):
    out = {}
    for r in df.orderBy("trip_key", "dcount").collect():
        out.setdefault(r["trip_key"], []).append(r[col])
    return out


def test_reversal_keeps_dates_and_swaps_positions(stays):
    trips = tr.reversed_trips(stays)
    assert trips.count() == 2 * len(STAYS)
    cities = _by_trip(trips, "city_id")
    assert cities["A"] == [10, 20, 30, 10]
    assert cities["A_r"] == [10, 30, 20, 10]
    assert cities["C_r"] == [0, 40, 20]


def test_gaps_spans_and_first_city(stays):
    trips = tr.reversed_trips(stays)
    gaps = _by_trip(tr.stay_gaps(trips), "gap")
    assert gaps["A"] == [-1, 0, 1, 0]
    assert gaps["A_r"] == [-1, -5, -5, -3]
    assert gaps["B_r"] == [-1, -2]
    spans = {r["trip_key"]: r["length_total"] for r in tr.trip_span(trips).collect()}
    assert spans == {"A": 9, "A_r": 9, "B": 2, "B_r": 0, "C": 5, "C_r": 5}
    firsts = _by_trip(tr.first_stay(trips), "city_first")
    assert firsts["C_r"] == [0, 0, 0]


def test_calendar_and_signed_span(stays):
    trips = tr.reversed_trips(stays)
    cal = tr.calendar_features(trips).filter(F.col("trip_key") == "A").orderBy("dcount").collect()
    assert [r["dy1"] for r in cal] == [2, 4, 6, 2]
    assert [r["dy2"] for r in cal] == [4, 5, 2, 4]
    assert [r["weekend"] for r in cal] == [0, 0, 1, 0]
    assert [r["season"] for r in cal] == [0, 1, 1, 1]
    assert [r["nights"] for r in cal] == [2, 1, 3, 2]
    bounds = {r["trip_key"]: r["span_log"] for r in tr.trip_bounds(trips).collect()}
    assert bounds["A"] == pytest.approx(2.302585, abs=1e-6)
    assert bounds["A_r"] == pytest.approx(-1.791759, abs=1e-6)


def test_history_lags_never_cross_trips(stays):
    hist = _by_trip(tr.city_history(tr.reversed_trips(stays)), "city_lag1")
    assert hist["A"] == [0, 10, 20, 30]
    assert hist["C_r"] == [0, 0, 40]
    assert hist["B"][0] == 0


def test_training_row_policies(stays):
    both = tr.reversed_trips(stays)
    counts = {
        (f, p): sp.training_rows(both, f, p).count()
        for f in (0, 1)
        for p in ("strict", "test_by_fold")
    }
    assert counts[(0, "strict")] == 2
    assert counts[(0, "test_by_fold")] == 2
    assert counts[(1, "strict")] == 6
    assert counts[(1, "test_by_fold")] == 7
    train_only = tr.reversed_train_trips(stays)
    assert sp.training_rows(train_only, 0, "all_test").count() == 4
    assert sp.training_rows(train_only, 1, "all_test").count() == 8


def test_rare_inputs_bucket_but_target_stays(stays):
    trips = tr.reversed_trips(stays)
    counts = en.city_counts(trips)
    out = en.bucket_rare_inputs(trips, counts, threshold=2)
    lag1 = _by_trip(out, "city_lag1")
    assert lag1["A"] == [0, 10, 20, -1]
    assert lag1["C"] == [0, 20, -1]
    assert _by_trip(out, "city_id")["C"] == [20, 40, 0]


def test_dictionary_codes_are_dense_and_ordered(stays):
    d = en.fit_dictionaries(stays, ["city_id", "hotel_country"])
    codes = {(r["column_name"], r["value"]): r["code"] for r in d.collect()}
    assert [codes[("city_id", str(c))] for c in (0, 10, 20, 30, 40)] == [0, 1, 2, 3, 4]
    assert codes[("hotel_country", "x")] == 0 and codes[("hotel_country", "y")] == 1
    assert ("hotel_country", None) not in codes


LIST_SCHEMA = T.StructType(
    [
        T.StructField("utrip_id", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("run", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("city_ids", T.ArrayType(T.LongType())),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
    ]
)


def test_softmax_is_shift_invariant(spark):
    lists = spark.createDataFrame(
        [("t", "mlp", "r", 0, "valid", [1, 2, 3], [2.0, 1.0, 0.0]), ("u", "mlp", "r", 0, "valid", [1, 2, 3], [1002.0, 1001.0, 1000.0])],
        LIST_SCHEMA,
    )
    got = {(r["utrip_id"], r["rank"]): r["p"] for r in li.softmax_lists(lists).collect()}
    for trip in ("t", "u"):
        assert [got[(trip, i)] for i in (1, 2, 3)] == pytest.approx([0.665241, 0.244728, 0.090031], abs=1e-6)


def test_blend_of_three_families(spark):
    lists = spark.createDataFrame(
        [
            ("t", "recurrent", "r", None, "test", [10, 20, 30], [0.5, 0.3, 0.2]),
            ("t", "transformer", "x", 0, "test", [20, 40], [0.6 * 5, 0.4 * 5]),
            ("t", "mlp", "m", None, "test", [10, 50], [0.5, 0.5]),
        ],
        LIST_SCHEMA,
    )
    blended = li.blended_scores(li.average_fold_lists(li.distinct_lists(lists)))
    ranked = [(r["city_id"], round(r["blended"], 3)) for r in blended.orderBy("rank").collect()]
    assert ranked[:4] == [(10, 0.330), (20, 0.300), (50, 0.170), (40, 0.136)]


def test_all_test_rows_stand_forward_only(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = preparation.training_rows(spark, folder, policy="all_test").toPandas()
    stays = stay_table(spark, folder).toPandas()
    visible = stays[(stays["istest"] == 1) & (stays["icount"] > 0)]
    assert (rows["istest"] == 1).sum() == len(visible) and not rows.loc[rows["istest"] == 1, "reverse"].any()
    train = stays[(stays["istest"] == 0) & (stays["fold"] != 0)]
    assert (rows["istest"] == 0).sum() == (train["dcount"] > 0).sum() + (train["icount"] > 0).sum()
