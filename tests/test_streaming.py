"""Streams fed in several batches, out of order, with a restart, end equal to the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from oracle import assert_same, rows_of
from quire.plans import rentals, rides
from quire.sources.tables import read_table
from quire.streaming import drivers
from quire.streaming import rentals as stream_rentals
from quire.streaming import rides as stream_rides
from quire.streaming.sources import run_to_end, table_stream


def _split(spark, data_dir: str, table: str, parts: int, folder: str) -> list[str]:
    """Write ``table`` as ``parts`` files, rows shuffled so late and resent events land in other files."""
    df = read_table(spark, data_dir, table)
    os.makedirs(folder, exist_ok=True)
    staged = f"{folder}/_staged"
    df.repartition(parts).write.mode("overwrite").parquet(staged)
    names = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return [os.path.join(staged, n) for n in names]


def _drop(files: list[str], folder: str, table: str) -> None:
    for f in files:
        os.link(f, os.path.join(folder, f"{table}-{os.path.basename(f)}"))


@pytest.fixture()
def feeds(spark, sf001, tmp_path):
    def make(table: str):
        src = str(tmp_path / f"src_{table}")
        files = _split(spark, sf001, table, 6, str(tmp_path / f"stage_{table}"))
        os.makedirs(src, exist_ok=True)
        return src, files
    return make


def test_rental_state_across_restart(spark, sf001, tmp_path, feeds):
    src, files = feeds("rentals")
    work = str(tmp_path / "work")
    for batch in (files[:3], files[3:]):
        _drop(batch, src, "rentals")
        stream = table_stream(spark, src, "rentals", files="rentals-*.parquet", max_files_per_trigger=1)
        run_to_end(stream_rentals.start_rental_state(stream, f"{work}/sink", f"{work}/checkpoint", compact_every=2))
    got = stream_rentals.read_rental_state(spark, f"{work}/sink")
    want = rentals.current_rentals(read_table(spark, sf001, "rentals"))
    assert rows_of(got) == rows_of(want)
    kinds = {r["kind"] for r in spark.read.parquet(f"{work}/sink/log").select("kind").distinct().collect()}
    assert kinds == {"delta", "full"}


def test_overdue_log_across_restart(spark, sf001, tmp_path, feeds):
    src, files = feeds("rentals")
    work = str(tmp_path / "work")
    films = read_table(spark, sf001, "films")
    for batch in (files[:2], files[2:]):
        _drop(batch, src, "rentals")
        stream = table_stream(spark, src, "rentals", files="rentals-*.parquet", max_files_per_trigger=2)
        run_to_end(stream_rentals.start_overdue_audit(stream, films, f"{work}/sink", f"{work}/checkpoint"))
    got = spark.read.parquet(f"{work}/sink")
    want = rentals.overdue_rows(read_table(spark, sf001, "rentals"), films)
    assert rows_of(got) == rows_of(want)


def test_ride_ingest_across_restart(spark, sf001, tmp_path, feeds):
    src, files = feeds("ride_events")
    work = str(tmp_path / "work")
    riders = read_table(spark, sf001, "riders")
    for batch in (files[:4], files[4:]):
        _drop(batch, src, "ride_events")
        stream = table_stream(spark, src, "ride_events", files="ride_events-*.parquet", max_files_per_trigger=1)
        run_to_end(stream_rides.start_ride_ingest(stream, riders, f"{work}/sink", f"{work}/checkpoint"))
    got = stream_rides.read_event_log(spark, f"{work}/sink")
    want = rides.validated(read_table(spark, sf001, "ride_events"), riders)
    assert rows_of(got) == rows_of(want)
    assert sorted(os.listdir(f"{work}/sink"))[-2:] == ["valid=false", "valid=true"]


def test_ride_outcomes_across_restart(spark, sf001, tmp_path, feeds):
    src, files = feeds("ride_events")
    work = str(tmp_path / "work")
    for batch in (files[:3], files[3:]):
        _drop(batch, src, "ride_events")
        stream = table_stream(spark, src, "ride_events", files="ride_events-*.parquet", max_files_per_trigger=1)
        run_to_end(stream_rides.start_ride_outcomes(stream, f"{work}/sink", f"{work}/checkpoint", compact_every=4))
    got = stream_rides.read_ride_outcomes(spark, f"{work}/sink")
    want = rides.outcomes(read_table(spark, sf001, "ride_events"))
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_driver_board_over_several_batches(spark, request, folder, tmp_path):
    data, source, sink = request.getfixturevalue(folder), f"{tmp_path}/in", f"{tmp_path}/sink"
    for part in read_table(spark, data, "ride_events").randomSplit([1.0] * 3, seed=5):  # late events come with every batch
        part.coalesce(1).write.mode("append").parquet(source)
        stream = table_stream(spark, source, "ride_events", files="*.parquet", max_files_per_trigger=1)
        run_to_end(drivers.start_driver_board(stream, sink, f"{tmp_path}/checkpoint", compact_every=2))
    assert_same(drivers.read_driver_board(spark, sink), data, drivers.STREAM_DRIVER_STATUS_SQL)


def test_ride_ingest_forgets_keys_but_adds_no_late_copy(spark, tmp_path):
    """Made-up events: copies of old ones arrive after the state has dropped their keys, one even without a time."""
    riders = spark.createDataFrame([(1, "passenger")], "id long, role string")
    schema = "ride_id long, passenger_id long, driver_id long, event_name string, created_at timestamp_ntz"
    old, other = dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 2, 1)
    batches = [[(1, old), (1, old), (2, None)], [(1, old), (1, other), (2, None)], [(3, old), (1, other)]]
    sink = str(tmp_path / "log")
    for i, keys in enumerate(batches):  # each run has a state of its own, as if all keys had been dropped in between
        spark.createDataFrame([(r, 1, None, "ride requested", at) for r, at in keys], schema).write.parquet(str(tmp_path / f"in{i}"))
        events = spark.readStream.schema(schema).parquet(str(tmp_path / f"in{i}"))
        query = stream_rides.start_ride_ingest(events, riders, sink, str(tmp_path / f"checkpoint{i}"))
        run_to_end(query)
        state = [s for p in query.recentProgress for s in p["stateOperators"]]
        assert {s["operatorName"] for s in state} == {"dedupeWithinWatermark"}
    got = stream_rides.read_event_log(spark, sink)
    assert sorted((r.ride_id, str(r.created_at)) for r in got.collect()) == [
        (1, str(old)), (1, str(other)), (2, "None"), (3, str(old))]


def test_a_running_ingest_looks_up_old_events(spark, tmp_path):
    """Made-up rows handed to one writer: only the first batch and old events meet the log."""
    schema = "ride_id long, created_at timestamp_ntz, valid boolean"
    write, old = stream_rides._append_new(str(tmp_path)), dt.datetime(2024, 1, 31)
    for i in range(3):
        write(spark.createDataFrame([(1, old, True), (i + 2, old, True)], schema), i)
    assert sorted(r.ride_id for r in spark.read.parquet(str(tmp_path)).collect()) == [1, 2, 3, 4]


def test_ride_ingest_writes_few_files_for_many_months(spark, tmp_path):
    """Made-up events of 24 months in one batch: a file a month, not one for each month and task."""
    schema = "ride_id long, passenger_id long, driver_id long, event_name string, created_at timestamp_ntz"
    rows = [(i, 1, None, "ride requested", dt.datetime(2023 + i % 2, 1 + i // 2 % 12, 5)) for i in range(2400)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "in"))
    riders = spark.createDataFrame([(1, "passenger")], "id long, role string")
    events = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
    run_to_end(stream_rides.start_ride_ingest(events, riders, str(tmp_path / "log"), str(tmp_path / "checkpoint")))
    assert stream_rides.read_event_log(spark, str(tmp_path / "log")).count() == 2400
    assert len(list((tmp_path / "log").rglob("*.parquet"))) == 24


@pytest.mark.parametrize("job, table, sql", [
    (stream_rentals.stream_overdue_audit, "rentals", rentals.OVERDUE_AUDIT_SQL),
    (stream_rentals.stream_rental_state, "rentals", rentals.RENTAL_CURRENT_STATE_SQL),
    (stream_rides.stream_ride_ingest, "ride_events", rides.INGEST_RIDE_EVENTS_SQL),
    (stream_rides.stream_ride_outcomes, "ride_events", rides.RIDE_OUTCOMES_SQL),
])
def test_table_stored_as_a_folder_of_files(spark, tiny, tmp_path, job, table, sql):
    for name in ("films", "riders"):
        os.symlink(f"{tiny}/{name}.parquet", tmp_path / f"{name}.parquet")
    read_table(spark, tiny, table).repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert_same(job(spark, str(tmp_path)), tiny, sql)
