"""Streaming jobs give the batch answer whatever the batch boundaries, and survive restarts.

The booking rows are made up for the test: record 1 is corrected to another
city, record 2 is repeated exactly, record 3 arrives late with an older
version after its newer one, record 4 has no city.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root
from tripcast.plans import streams
from tripcast.streaming import bookings as sb


def _row(row_id, city, loaded, checkin="2016-05-01", country=" Alpha "):
    return (
        row_id, 7, dt.date.fromisoformat(checkin), dt.date.fromisoformat(checkin) + dt.timedelta(days=1), city,
        "mobile", 3, "Beta", country, "7_1", dt.datetime.fromisoformat(loaded),
    )


LOADS = [
    [_row(1, 100, "2016-05-02 10:00:00"), _row(2, 200, "2016-05-02 11:00:00")],
    [_row(2, 200, "2016-05-02 11:00:00"), _row(3, 300, "2016-05-03 09:00:00", country="alpha")],
    [_row(1, 101, "2016-05-04 08:00:00"), _row(3, 301, "2016-05-01 09:00:00")],
    [_row(4, None, "2016-05-05 08:00:00", checkin="2016-05-02")],
]


ARROW_SCHEMA = pa.schema(
    [
        ("row_id", pa.int64()), ("user_id", pa.int64()), ("checkin", pa.date32()), ("checkout", pa.date32()),
        ("city_id", pa.int64()), ("device_class", pa.string()), ("affiliate_id", pa.int64()),
        ("booker_country", pa.string()), ("hotel_country", pa.string()), ("utrip_id", pa.string()),
        ("loaded_at", pa.timestamp("us")),
    ]
)


def _land(folder, parts, first=0):
    """Drop each load into the landing folder as its own Parquet file."""
    for i, rows in enumerate(parts, start=first):
        columns = list(zip(*rows))
        table = pa.table({f.name: list(c) for f, c in zip(ARROW_SCHEMA, columns)}, schema=ARROW_SCHEMA)
        pq.write_table(table, f"{folder}/load_{i}.parquet")


def _tmp():
    return tempfile.mkdtemp(prefix="tripcast-stream-")


def test_upsert_is_independent_of_batches_and_restarts(spark):
    src = _tmp()
    _land(src, LOADS[:2])
    out = _tmp()
    stream = sb.booking_stream(spark, src, "*.parquet", files_per_batch=1)
    sb.upsert_stream(stream, f"{out}/target", f"{out}/ck")
    _land(src, LOADS[2:], first=2)
    sb.upsert_stream(sb.booking_stream(spark, src, "*.parquet", 1), f"{out}/target", f"{out}/ck")
    sb.upsert_stream(sb.booking_stream(spark, src, "*.parquet", 1), f"{out}/target", f"{out}/ck")
    got = {r["row_id"]: r["city_id"] for r in sb.read_upserted(spark, f"{out}/target").collect()}
    assert got == {1: 101, 2: 200, 3: 300, 4: None}

    whole = _tmp()
    sb.upsert_stream(sb.booking_stream(spark, src, "*.parquet", 10), f"{whole}/target", f"{whole}/ck")
    again = {r["row_id"]: r["city_id"] for r in sb.read_upserted(spark, f"{whole}/target").collect()}
    assert again == got


def test_city_counts_follow_corrections(spark):
    src = _tmp()
    _land(src, LOADS)
    out = _tmp()
    sb.city_count_stream(sb.booking_stream(spark, src, "*.parquet", 1), f"{out}/deltas", f"{out}/ck")
    counts = {r["city_id"]: r["stays"] for r in sb.read_counts(spark, f"{out}/deltas", sb.CITY_GROUP).collect()}
    assert counts == {101: 1, 200: 1, 300: 1}


def test_daily_counts_restart_without_double_counting(spark):
    src = _tmp()
    _land(src, LOADS[:3])
    out = _tmp()
    sb.daily_booking_stream(sb.booking_stream(spark, src, "*.parquet", 1), f"{out}/deltas", f"{out}/ck")
    _land(src, LOADS[3:], first=3)
    sb.daily_booking_stream(sb.booking_stream(spark, src, "*.parquet", 1), f"{out}/deltas", f"{out}/ck")
    rows = sb.read_counts(spark, f"{out}/deltas", sb.DAY_COUNTRY_GROUP).orderBy("checkin").collect()
    got = {(r["checkin"].isoformat(), r["hotel_country"]): r["stays"] for r in rows}
    assert got == {("2016-05-01", "alpha"): 3, ("2016-05-02", "alpha"): 1}
    assert sb.read_counts(spark, f"{out}/deltas", sb.DAY_COUNTRY_GROUP).agg(F.sum("stays")).first()[0] == 4


def test_a_batch_reads_only_the_buckets_of_its_records(spark, monkeypatch):
    monkeypatch.setattr(sb, "BUCKET_RECORDS", 2)
    read = []
    stored = sb._bucketed_versions

    def watched(batch, batch_id, target):
        table = stored(batch, batch_id, target)
        read.append(sorted({f.split("bucket=")[1].split("/")[0] for f in table.inputFiles()}))
        return table

    monkeypatch.setattr(sb, "_bucketed_versions", watched)
    src, out = _tmp(), _tmp()
    for i, load in enumerate(LOADS):
        # Each load is read to its end before the next one lands, as after a restart.
        _land(src, [load], first=i)
        sb.city_count_stream(sb.booking_stream(spark, src), f"{out}/deltas", f"{out}/ck")
    assert read == [["0", "1"], ["1"], ["0", "1"], ["2"]]
    counts = {r["city_id"]: r["stays"] for r in sb.read_counts(spark, f"{out}/deltas", sb.CITY_GROUP).collect()}
    assert counts == {101: 1, 200: 1, 300: 1}


def test_bookings_in_one_file_or_many_part_files(spark, tmp_path):
    one = os.path.join(data_root(), "sf0.001")
    loads = spark.read.parquet(os.path.join(one, "bookings.parquet"))
    loads.repartition(3).write.parquet(str(tmp_path / "bookings.parquet"))
    for job in (streams.stream_stay_upsert, streams.stream_city_counts):
        assert_same_rows(job(spark, str(tmp_path)).toPandas(), job(spark, one).toPandas())


def test_versions_loaded_at_the_same_instant_count_alike_in_any_batches(spark):
    tied = [_row(1, 200, "2016-05-02 10:00:00"), _row(1, None, "2016-05-02 10:00:00"), _row(1, 100, "2016-05-02 10:00:00")]
    for parts in ([tied], [tied[:1], tied[1:]], [tied[1:], tied[:1]], [[r] for r in tied], [[r] for r in reversed(tied)]):
        src, out = _tmp(), _tmp()
        # Each load is read to its end before the next one lands, as after a restart.
        for i, part in enumerate(parts):
            _land(src, [part], first=i)
            sb.city_count_stream(sb.booking_stream(spark, src), f"{out}/deltas", f"{out}/ck")
        counts = {r["city_id"]: r["stays"] for r in sb.read_counts(spark, f"{out}/deltas", sb.CITY_GROUP).collect()}
        assert counts == {200: 1}
