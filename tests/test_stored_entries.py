"""Landing, merging, folding and the dashboard feed: stopped runs, late rows and concurrent work, on small made-up responses."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from timeledger import catalog
from timeledger.plans import jobs as J
from timeledger.plans import refresh as RF
from timeledger.sources.merged_table import latest_version, read_version
from timeledger.streaming.ingest import response_stream, start_entry_merge

TZ = "UTC"
MONDAY = 1767571200000  # 2026-01-05 00:00 UTC
RESPONSES = "response_id BIGINT, team_id STRING, query STRING, fetched_at TIMESTAMP, status INT, body STRING"


def _response(spark, number, entries, status=200):
    """One saved response with (id, task, duration) entries of user ann."""
    data = [{"id": i, "task": {"id": t}, "start": MONDAY, "duration": d, "user": {"id": "1", "username": "ann"}} for i, t, d in entries]
    at = dt.datetime(2026, 1, 6) + dt.timedelta(minutes=number)
    return spark.createDataFrame([(number, "t", "", at, status, json.dumps({"data": data}))], RESPONSES)


def _tasks(spark, projects):
    schema = "lookup_id STRING, id STRING, list STRUCT<id: STRING, name: STRING>, folder STRUCT<id: STRING>, space STRUCT<id: STRING>, fetched_at TIMESTAMP"
    return spark.createDataFrame([(t, t, (p, p), ("f",), ("s",), dt.datetime(2026, 1, 1)) for t, p in projects.items()], schema)


def _stop_at(monkeypatch, module, name, call):
    """Make the ``call``-th use of a function fail, as if the run had been stopped there."""
    real, calls = getattr(module, name), []

    def failing(*args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            raise RuntimeError("stopped")
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, failing)


@pytest.mark.parametrize("where", [("write_part", 1), ("commit_part", 1)])
def test_stopped_landing_with_more_input_lands_each_response_once(spark, tmp_path, monkeypatch, where):
    landed, quarantine = str(tmp_path / "landed"), str(tmp_path / "quarantine")
    first = _response(spark, 1, [("a", "x", 1)]).unionByName(_response(spark, 2, [], status=500))
    with monkeypatch.context() as m:
        _stop_at(m, J, *where)
        with pytest.raises(RuntimeError):
            J.land_responses(first, landed, quarantine)
    assert J.read_landed(spark, landed).count() == 0
    more = first.unionByName(_response(spark, 3, [("b", "x", 1)]))
    J.land_responses(more, landed, quarantine)
    assert sorted(r["id"] for r in J.read_landed(spark, landed).collect()) == ["a", "b"]
    assert [r["response_id"] for r in J.read_quarantine(spark, quarantine).collect()] == [2]
    assert J.land_responses(more, landed, quarantine) is None


def _changes(df):
    return {(r["list_name"], r["hours_before"], r["hours_after"], r["n_before"], r["n_after"]) for r in df.collect()}


def test_feed_lists_changed_figures_once(spark, tmp_path, monkeypatch):
    folders = [str(tmp_path / n) for n in ("landed", "quarantine", "table", "feed")]
    hour = 3_600_000
    tasks = _tasks(spark, {"x": "X", "y": "Y", "z": "Z"})
    first = _response(spark, 1, [("a", "x", hour), ("b", "x", hour), ("c", "y", hour)])
    assert _changes(RF.refresh_dashboard(first, tasks, TZ, *folders)) == {("X", 0.0, 2.0, 0, 2), ("Y", 0.0, 1.0, 0, 1)}
    assert _changes(RF.refresh_dashboard(first, tasks, TZ, *folders)) == set()
    # One entry moves to another task, one gets longer; the run is stopped after the merge and completed by the next.
    second = first.unionByName(_response(spark, 2, [("a", "z", hour), ("b", "x", 2 * hour)]))
    with monkeypatch.context() as m:
        _stop_at(m, RF, "refresh_feed", 1)
        with pytest.raises(RuntimeError):
            RF.refresh_dashboard(second, tasks, TZ, *folders)
    assert _changes(RF.refresh_dashboard(second, tasks, TZ, *folders)) == {("X", 2.0, 2.0, 2, 1), ("Z", 0.0, 1.0, 0, 1)}
    # A task that has got another project takes its unchanged entries along.
    moved = _tasks(spark, {"x": "X", "y": "New", "z": "Z"})
    assert _changes(RF.refresh_dashboard(second, moved, TZ, *folders)) == {("Y", 1.0, 0.0, 1, 0), ("New", 0.0, 1.0, 0, 1)}
    feed = {(r["list_name"], r["hours"], r["n_entries"]) for r in RF.read_feed(spark, folders[3]).collect()}
    assert feed == {("X", 2.0, 1), ("Z", 1.0, 1), ("New", 1.0, 1)}


def test_stream_merges_each_batch_and_survives_a_stop(spark, tmp_path, monkeypatch):
    source, table, quarantine, checkpoint = (str(tmp_path / n) for n in ("source", "table", "quarantine", "checkpoint"))
    for i in range(1, 4):
        _response(spark, i, [("same", "x", i), (f"e{i}", "x", i)], status=500 if i == 2 else 200).write.mode("append").parquet(source)

    def run():
        start_entry_merge(response_stream(spark, source, max_files_per_trigger=1), table, quarantine, checkpoint).awaitTermination()

    import timeledger.streaming.ingest as ingest

    with monkeypatch.context() as m:
        _stop_at(m, ingest, "merge_candidates", 2)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert latest_version(spark, table) == 1
    run()
    assert {r["id"]: r["duration_ms"] for r in J.read_merged(spark, table).collect()} == {"same": 3, "e1": 1, "e3": 3}
    assert [r["response_id"] for r in J.read_quarantine(spark, quarantine, "batch").collect()] == [2]
    _response(spark, 0, [("same", "x", 99)]).write.mode("append").parquet(source)
    run()
    assert J.read_merged(spark, table).where(F.col("duration_ms") == 99).count() == 0


def test_daily_hours_survive_a_stop_in_mid_batch(spark, odd_root, tmp_path, monkeypatch):
    import timeledger.streaming.daily_hours as daily

    entries = spark.read.parquet(f"{odd_root}/time_entries.parquet")
    source, deltas, checkpoint = (str(tmp_path / n) for n in ("source", "deltas", "checkpoint"))

    def run():
        daily.start_daily_user_hours(daily.entry_stream(spark, source, 1), catalog.STANDARD_SPEC.tz, deltas, checkpoint).awaitTermination()

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    # The later half arrives first; then the run is stopped after a batch was merged, before its differences were written.
    entries.where("fetched_at >= '2026-01-05'").coalesce(1).write.parquet(source)
    run()
    entries.where("fetched_at < '2026-01-05'").repartition(2).write.mode("append").parquet(source)
    with monkeypatch.context() as m:
        _stop_at(m, daily, "write_part", 1)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    assert rows(daily.daily_user_hours(spark, deltas)) == rows(catalog.stream_daily_user_hours(spark, odd_root))
