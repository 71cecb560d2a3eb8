"""Jobs without a SQL statement, checked against plain Python over the same inputs.

The stay table and the run-log metrics come from jobs that are themselves
checked against SQL; everything after them is recomputed here row by row.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tests.conftest import assert_same_rows, data_root
from tripcast.plans import lists, preparation, transitions

FOLDERS = ["sf0.001", "odd"]


def _folder(name: str) -> str:
    return os.path.join(data_root(), name)


def _none_if_nan(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def _context_of(stays: pd.DataFrame, context: str) -> dict:
    """Context value per (utrip_id, dcount) of the forward stay table."""
    by_trip = defaultdict(dict)
    for r in stays.itertuples(index=False):
        by_trip[r.utrip_id][r.dcount] = r
    out = {}
    for trip, rows in by_trip.items():
        for d, r in rows.items():
            if context == "prev_city":
                prev = rows.get(d - 1)
                value = None if prev is None else str(int(prev.city_id))
            elif context == "first_city":
                value = str(int(rows[0].city_id)) if 0 in rows else None
            else:
                value = _none_if_nan(r.booker_country)
            out[(trip, d)] = value
    return out


def _fold_hits(stays: pd.DataFrame, context: str, k: int, fold: int) -> tuple[int, int]:
    ctx = _context_of(stays, context)
    train = stays[(stays.fold != fold) & (stays.dcount > 0) & (stays.istest == 0)]
    pair_counts = Counter()
    overall = Counter()
    for r in train.itertuples(index=False):
        pair_counts[(ctx[(r.utrip_id, r.dcount)], int(r.city_id))] += 1
        overall[int(r.city_id)] += 1
    per_ctx = defaultdict(list)
    for (c, city), cnt in pair_counts.items():
        per_ctx[c].append((-cnt, city))
    popular = [city for _, city in sorted((-cnt, city) for city, cnt in overall.items())]
    valid = stays[(stays.fold == fold) & (stays.istest == 0) & (stays.icount == 0) & (stays.n >= 4)]
    hits = 0
    for r in valid.itertuples(index=False):
        listed = [city for _, city in sorted(per_ctx.get(ctx[(r.utrip_id, r.dcount)], []))][:k]
        for city in popular:
            if len(listed) >= k:
                break
            if city not in listed:
                listed.append(city)
        hits += int(int(r.city_id) in listed)
    return len(valid), hits


@pytest.fixture(scope="module")
def stay_frames(spark):
    return {name: preparation.clean_stays(spark, _folder(name)).toPandas() for name in FOLDERS}


@pytest.mark.parametrize("name", FOLDERS)
def test_cross_validate_transitions_by_hand(spark, stay_frames, name):
    stays = stay_frames[name]
    rows = []
    for f in range(5):
        trips, hits = _fold_hits(stays, "prev_city", 4, f)
        rows.append((f, trips, hits, hits / trips if trips else None))
    total_trips, total_hits = sum(r[1] for r in rows), sum(r[2] for r in rows)
    rows.append((None, total_trips, total_hits, total_hits / total_trips if total_trips else None))
    expected = pd.DataFrame(rows, columns=["fold", "trips", "hits", "accuracy"])
    actual = transitions.cross_validate_transitions(spark, _folder(name)).toPandas()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_context_sweep_by_hand(spark, stay_frames, name):
    stays = stay_frames[name]
    rows = []
    for context in ("prev_city", "first_city", "booker_country"):
        for k in (4, 10):
            for f in range(5):
                trips, hits = _fold_hits(stays, context, k, f)
                rows.append((context, k, f, trips, hits, hits / trips if trips else None))
    expected = pd.DataFrame(rows, columns=["context", "k", "fold", "trips", "hits", "accuracy"])
    actual = transitions.context_sweep(spark, _folder(name)).toPandas()
    assert_same_rows(actual, expected)


def _distinct_lists(folder: str) -> pd.DataFrame:
    raw = pd.read_parquet(os.path.join(folder, "candidate_lists.parquet"))
    cols = ["utrip_id", "family", "run", "fold", "split"]
    seen, keep = set(), []
    for r in raw.itertuples(index=False):
        key = (*[_none_if_nan(getattr(r, c)) for c in cols], tuple(r.city_ids), tuple(r.scores))
        if key not in seen:
            seen.add(key)
            keep.append(r)
    return pd.DataFrame(keep, columns=raw.columns)


@pytest.mark.parametrize("name", FOLDERS)
def test_restrict_vocabulary_by_hand(spark, stay_frames, name):
    size = 1000
    cities = sorted({int(c) for c in stay_frames[name]["city_id"].dropna()})
    vocabulary = set(cities[:size])
    rows = []
    for r in _distinct_lists(_folder(name)).itertuples(index=False):
        rank = 0
        for city, score in zip(r.city_ids, r.scores):
            if city is not None and int(city) in vocabulary:
                rank += 1
                rows.append((r.utrip_id, r.family, r.run, r.fold, r.split, rank, int(city), score))
    expected = pd.DataFrame(
        rows, columns=["utrip_id", "family", "run", "fold", "split", "rank", "city_id", "score"]
    )
    actual = lists.restrict_vocabulary(spark, _folder(name), size).toPandas()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_stored_predictions_read_back_whole(spark, stay_frames, name):
    stored = lists.store_predictions(spark, _folder(name)).toPandas()
    original = lists.candidates_to_long(spark, _folder(name)).toPandas()
    assert_same_rows(stored.drop(columns=["target"]), original)
    assert stored.loc[stored["split"] != "valid", "target"].isna().all()
    stays = stay_frames[name]
    last_city = stays[stays["icount"] == 0].set_index("utrip_id")["city_id"]
    valid = stored[(stored["split"] == "valid") & stored["utrip_id"].isin(last_city.index)]
    assert len(valid) and (valid["target"] == valid["utrip_id"].map(last_city)).all()


def _dense_rows_by_hand(stays: pd.DataFrame, threshold: int = 9, lags: int = 5) -> pd.DataFrame:
    """Feed-forward inputs of every directed stay, one trip direction at a time."""
    import math

    visible = Counter(
        int(r.city_id)
        for r in stays.itertuples(index=False)
        if (r.istest == 0 or r.icount > 0) and r.city_id is not None and int(r.city_id) != 0
    )

    def code_of(column):
        values = sorted({v for v in stays[column] if _none_if_nan(v) is not None})
        return {v: i for i, v in enumerate(values, start=1)}

    cities, country = code_of("city_id"), code_of("hotel_country")
    booker, device = code_of("booker_country"), code_of("device_class")

    def city_code(stay):
        if stay is None or int(stay.city_id) == 0:
            return 0
        return cities[stay.city_id] if visible.get(int(stay.city_id), 0) > threshold else len(cities) + 1

    def country_code(stay):
        return 0 if stay is None else country.get(_none_if_nan(stay.hotel_country), 0)

    directions = []
    for r in stays.itertuples(index=False):
        directions.append((r.utrip_id, 0, r.dcount, r.icount, r))
        if r.istest == 0:
            directions.append((r.utrip_id + "_r", 1, r.icount, r.dcount, r))
    by_key = defaultdict(dict)
    for key, rev, d, i, r in directions:
        by_key[key][d] = (rev, i, r)

    def signed_log(x):
        return math.copysign(math.log1p(abs(x)), x) if x else 0.0

    rows = []
    for key, stays_of in by_key.items():
        first = stays_of[min(stays_of)][2]
        last = stays_of[max(stays_of)][2]
        span = signed_log((last.checkout - first.checkin).days)
        for d, (rev, i, r) in stays_of.items():
            earlier = [stays_of.get(d - k, (None, None, None))[2] for k in range(1, lags + 1)]
            nights = (r.checkout - r.checkin).days
            prev = stays_of.get(d - 1)
            rows.append(
                {
                    "trip_key": key, "dcount": d, "reverse": rev,
                    "lag_cities_": tuple(map(city_code, earlier)),
                    "lag_countries_": tuple(map(country_code, earlier)),
                    "mn": r.checkin.month - 1, "dy1": r.checkin.weekday(), "dy2": r.checkout.weekday(),
                    "first_city": city_code(first), "first_country": country_code(first),
                    "booker_country_": booker.get(_none_if_nan(r.booker_country), 0),
                    "device_class_": device.get(_none_if_nan(r.device_class), 0),
                    "season": (r.checkin.month - 1) // 3, "weekend": int(r.checkin.weekday() in (5, 6)),
                    "length": math.log1p(nights), "_span": span, "_n": float(r.n),
                    "log_icount": math.log1p(i), "log_dcount": math.log1p(d),
                    "lapse": -1.0 if prev is None else float((r.checkin - prev[2].checkout).days),
                    "city_id_": city_code(r),
                }
            )
    out = pd.DataFrame(rows)
    out["trip_length"] = out["_span"] - out["_span"].mean()
    out["N"] = (out["_n"] - out["_n"].mean()) / 3.0
    return out.drop(columns=["_span", "_n"])


@pytest.mark.parametrize("name", FOLDERS)
def test_dense_feature_table_by_hand(spark, stay_frames, name):
    from tripcast.plans import features

    stays = stay_frames[name].copy()
    for c in ("checkin", "checkout"):
        stays[c] = pd.to_datetime(stays[c]).dt.date
    expected = _dense_rows_by_hand(stays)
    actual = features.dense_feature_table(spark, _folder(name)).toPandas()
    actual = actual[list(expected.columns)]
    actual["lapse"] = actual["lapse"].astype(float)
    assert_same_rows(actual, expected)
