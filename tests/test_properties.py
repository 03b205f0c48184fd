"""Operators checked against brute-force versions on small rows built here, odd rows included."""

import datetime as dt
import itertools
import json

import pytest
from pyspark.sql import functions as F

from timeledger.operators.estimates import approx_distinct_tasks, approx_duration_quantiles
from timeledger.operators.history import weekly_restatements
from timeledger.operators.ordering import with_global_position
from timeledger.operators.overlaps import overlapping_user_entries
from timeledger.operators.quality import REASONS, quarantine_bad_entries
from timeledger.operators.taskdocs import task_redirects
from timeledger.operators.versions import current_time_entries
from timeledger.streaming.daily_hours import daily_user_hours, entry_stream, start_daily_user_hours

ENTRY_SCHEMA = (
    "id STRING, task STRING, description STRING, start STRING, `end` STRING, duration STRING, "
    "user STRUCT<id: STRING, username: STRING>, billable BOOLEAN, at STRING, team_id STRING, "
    "fetched_at TIMESTAMP, response_id BIGINT, entry_pos INT"
)
T0 = dt.datetime(2026, 3, 20, 9, 0)
HOUR = 3_600_000


def _row(eid, user, start, duration, fetched=T0, response=1, pos=0, task='{"id": "t1", "name": "A"}', end="auto"):
    if end == "auto":
        try:
            end = str(int(start) + int(duration))
        except (TypeError, ValueError):
            end = None
    return (eid, task, "", start, end, duration, (user, user), True, None, "T", fetched, response, pos)


def test_overlaps_match_brute_force(spark):
    base = 1772420400000
    spans = [(0, 2), (1, 1), (1, 3), (5, 1), (5, 1), (0, 300), (2, 0), (400, 2), (4000, 1)]
    rows = [_row(f"e{i}", "u1" if i % 3 else "u2", str(base + s * HOUR), str(d * HOUR), pos=i) for i, (s, d) in enumerate(spans)]
    rows.append(_row("bad", "u1", "not a number", str(HOUR), pos=99))
    rows.append(_row("neg", "u1", str(base), str(-HOUR), pos=98))
    rows.append(_row("nouser", None, str(base), str(HOUR), pos=97))
    df = spark.createDataFrame(rows, ENTRY_SCHEMA)
    got = {(r["user_id"], r["time_id_a"], r["time_id_b"], r["overlap_ms"]) for r in overlapping_user_entries(df).collect()}
    valid = [(f"e{i}", "u1" if i % 3 else "u2", base + s * HOUR, base + (s + d) * HOUR) for i, (s, d) in enumerate(spans) if d > 0]
    want = set()
    for a, b in itertools.combinations(valid, 2):
        if a[1] == b[1]:
            ov = min(a[3], b[3]) - max(a[2], b[2])
            if ov >= 1:
                want.add((a[1], min(a[0], b[0]), max(a[0], b[0]), ov))
    assert got == want


def test_redirects_follow_chains_and_stop_at_cycles(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("y", "x"), ("z", "x"), ("p", "q")]
    docs = spark.createDataFrame(
        [(s, d, False) for s, d in edges] + [("q", "q", False), ("f", None, True)],
        "lookup_id STRING, id STRING, failed BOOLEAN",
    )
    got = {r["lookup_id"]: (r["final_id"], r["hops"]) for r in task_redirects(docs).collect()}
    assert got == {
        "a": ("d", 3), "b": ("d", 2), "c": ("d", 1), "p": ("q", 1),
        "x": (None, None), "y": (None, None), "z": (None, None),
    }


def test_current_versions_pick_latest(spark):
    rows = [
        _row("e1", "u1", "1", "10", fetched=T0, response=1, pos=0),
        _row("e1", "u1", "2", "20", fetched=T0 + dt.timedelta(days=7), response=2, pos=5),
        _row("e1", "u1", "3", "30", fetched=T0 + dt.timedelta(days=7), response=3, pos=0),
        _row("e2", "u1", "4", "40", fetched=T0, response=1, pos=1),
        _row("e2", "u1", "4", "40", fetched=T0, response=1, pos=1),
    ]
    got = {r["id"]: r["start"] for r in current_time_entries(spark.createDataFrame(rows, ENTRY_SCHEMA)).collect()}
    assert got == {"e1": "3", "e2": "4"}


def test_quarantine_reasons(spark):
    rows = [
        _row("ok", "u1", "100", "10"),
        _row("run", "u1", "100", "-100", end=None, pos=1),
        _row("mis", "u1", "100", "10", end="200", pos=2),
        _row("blk", "u1", "100", "10", task="0", pos=3),
        _row("bad", None, " 1e3", "x", task="[1]", pos=4),
        _row("bad", None, " 1e3", "x", task="[1]", pos=4),
        _row("nt", "u1", "100", "10", task=None, pos=5),
    ]
    got = {r["id"]: r["reasons"] for r in quarantine_bad_entries(spark.createDataFrame(rows, ENTRY_SCHEMA)).collect()}
    assert all(set(reasons) <= set(REASONS) for reasons in got.values())
    assert got == {
        "run": ["negative_duration", "running"],
        "mis": ["duration_mismatch"],
        "bad": ["bad_duration", "bad_start", "bad_task", "no_user", "running"],
        "nt": ["no_task"],
    }


def test_approximations_within_bounds(spark):
    rows = [
        _row(f"e{i}", f"u{i % 3}", "1772420400000", str((i * 7919) % 100000), pos=i,
             task=json.dumps({"id": f"t{i % 700}", "name": "n"}))
        for i in range(3000)
    ]
    df = spark.createDataFrame(rows, ENTRY_SCHEMA)
    est = approx_distinct_tasks(df).first()["n_tasks_est"]
    assert abs(est - 700) / 700 <= 0.05
    for r in approx_duration_quantiles(df).collect():
        values = sorted((i * 7919) % 100000 for i in range(3000) if f"u{i % 3}" == r["user_id"])
        n = len(values)
        assert r["n_entries"] == n
        for q, got in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"])):
            exact_rank = -(-int(q * n * 1_000_000) // 1_000_000)
            tolerance = max(1, n // 100)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= tolerance


def test_global_position_is_dense(spark):
    df = spark.createDataFrame([(f"u{i % 7}", f"p{i}") for i in range(200)], "user_name STRING, list_name STRING")
    got = with_global_position(df, ["user_name", "list_name"], "pos").orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(1, 201))
    assert [(r["user_name"], r["list_name"]) for r in got] == sorted((r["user_name"], r["list_name"]) for r in got)


def test_restatements_match_brute_force(spark):
    m = dt.date(2026, 3, 2)
    start = "1772460000000"
    rows = [
        _row("e1", "u1", start, "1000", fetched=dt.datetime(2026, 3, 9), response=1),
        _row("e1", "u1", start, "5000", fetched=dt.datetime(2026, 3, 20), response=2),
        _row("e2", "u1", start, "700", fetched=dt.datetime(2026, 3, 30), response=3),
        _row("e3", "u1", start, "100", fetched=dt.datetime(2026, 3, 9), response=1, pos=2),
    ]
    got = {(r["user_id"], r["week_start"]): (r["reported_ms"], r["final_ms"])
           for r in weekly_restatements(spark.createDataFrame(rows, ENTRY_SCHEMA), "America/Sao_Paulo").collect()}
    assert got == {("u1", m): (1100, 5800)}


def test_stream_daily_hours_equals_batch(spark, tmp_path):
    rows = [
        _row("e1", "u1", "1772460000000", "1000", fetched=dt.datetime(2026, 3, 9), response=1),
        _row("e2", "u1", "1772460000000", "2000", fetched=dt.datetime(2026, 3, 9), response=1, pos=1),
        _row("e3", "u2", "1772546400000", "-50", fetched=dt.datetime(2026, 3, 9), response=1, pos=2),
    ]
    later = [
        _row("e1", "u1", "1772546400000", "4000", fetched=dt.datetime(2026, 3, 16), response=2),
        _row("e2", "u1", "1772460000000", "9999", fetched=dt.datetime(2026, 3, 1), response=0),
    ]
    src = tmp_path / "src"
    spark.createDataFrame(rows, ENTRY_SCHEMA).coalesce(1).write.parquet(str(src / "a"))
    deltas, ckpt = str(tmp_path / "deltas"), str(tmp_path / "ckpt")
    start_daily_user_hours(entry_stream(spark, str(src / "*")), "America/Sao_Paulo", deltas, ckpt).awaitTermination()
    spark.createDataFrame(later, ENTRY_SCHEMA).coalesce(1).write.parquet(str(src / "b"))
    start_daily_user_hours(entry_stream(spark, str(src / "*")), "America/Sao_Paulo", deltas, ckpt).awaitTermination()
    got = {(r["user_id"], r["local_date"]): (r["total_ms"], r["n_entries"]) for r in daily_user_hours(spark, deltas).collect()}
    assert got == {
        ("u1", dt.date(2026, 3, 2)): (2000, 1),
        ("u1", dt.date(2026, 3, 3)): (4000, 1),
        ("u2", dt.date(2026, 3, 3)): (-50, 1),
    }


def test_estimates_on_saved_entries(spark, data_root):
    import os

    from timeledger import catalog
    from timeledger.functions.parsing import int_text, is_task_object, task_id_of

    base = os.path.join(data_root, "sf0.01")
    current = catalog.current_time_entries(spark, base)
    exact = {
        r["team_id"]: r["n"]
        for r in current.where(is_task_object("task")).groupBy("team_id").agg(
            F.count_distinct(task_id_of("task")).alias("n")
        ).collect()
    }
    est = {r["team_id"]: r["n_tasks_est"] for r in catalog.approx_distinct_tasks(spark, base).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[t] - exact[t]) <= 0.05 * exact[t] for t in exact)

    durations = {}
    rows = current.select(F.col("user.id").alias("u"), int_text("duration").alias("d")).where(
        F.col("u").isNotNull() & (F.col("d") >= 0)
    ).collect()
    for r in rows:
        durations.setdefault(r["u"], []).append(r["d"])
    for r in catalog.approx_duration_quantiles(spark, base).collect():
        values = sorted(durations[r["user_id"]])
        n = len(values)
        assert r["n_entries"] == n
        for q, got in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"])):
            exact_rank = -(-int(round(q * n * 1000)) // 1000)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, n // 100)


def test_suggestions_beat_the_majority_guess_on_held_out_entries(spark, data_root):
    import os

    from timeledger import catalog
    from timeledger.operators.suggest import placement_rows, suggest_projects
    from timeledger.sources.tables import read_table

    base = os.path.join(data_root, "sf0.01")
    current = catalog.current_time_entries(spark, base)
    rows = placement_rows(current, read_table(spark, base, "tasks"))
    matched = rows.where(F.col("list_name").isNotNull())
    held_out = F.pmod(F.xxhash64("time_id"), F.lit(5)) == 0
    truth = matched.where(held_out).select("time_id", F.col("list_name").alias("truth"))
    # Held-out entries lose their project and become the rows to place.
    training = matched.select(
        "time_id", "user_id", "task_name", "time_duration",
        F.when(held_out, F.lit(None)).otherwise(F.col("list_name")).alias("list_name"),
        F.when(held_out, F.lit("held_out")).alias("reason"),
    )
    suggested = suggest_projects(training)
    scored = truth.join(suggested, "time_id", "left")
    n = scored.count()
    correct = scored.where(F.col("suggested_list_name") == F.col("truth")).count()
    majority = training.where(F.col("list_name").isNotNull()).groupBy("list_name").count().orderBy(F.desc("count")).first()
    baseline = scored.where(F.col("truth") == majority["list_name"]).count()
    assert n > 0
    assert correct / n > 0.5
    assert correct > baseline


@pytest.mark.parametrize("max_broadcast_rows", [1_000_000, 0])
def test_skew_safe_join_matches_plain_join(spark, max_broadcast_rows):
    from timeledger.operators.joins import skew_safe_join

    # One hot key holding most rows, a few cold keys, unmatched keys on both sides.
    big = spark.createDataFrame(
        [(i, "hot" if i % 10 else f"k{i % 7}") for i in range(2000)] + [(5000, "none"), (5001, None)],
        "row_id INT, key STRING",
    )
    small = spark.createDataFrame(
        [("hot", "H", 1), ("k0", "A", 2), ("k3", "B", 3), ("k3", "B2", 4), ("orphan", "O", 5)],
        "_key STRING, label STRING, rank INT",
    )
    extra = F.col("rank") < 4
    got = skew_safe_join(big, small, "key", "_key", "left", extra=extra, max_broadcast_rows=max_broadcast_rows,
                         hot_key_rows=100, salts=8)
    want = big.join(small, (F.col("key") == F.col("_key")) & extra, "left")
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_redirects_long_chains_match_a_walk(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(150)]
    cycle = [(f"y{i}", f"y{(i + 1) % 40}") for i in range(40)]
    tail = [(f"t{i}", f"t{i + 1}") for i in range(10)] + [("t10", "y3")]
    edges = dict(chain + cycle + tail)
    docs = spark.createDataFrame([(s, d, False) for s, d in edges.items()], "lookup_id STRING, id STRING, failed BOOLEAN")

    def walk(start):
        seen, node, hops = {start}, edges[start], 1
        while node in edges:
            if node in seen:
                return (None, None)
            seen.add(node)
            node, hops = edges[node], hops + 1
        return (node, hops)

    got = {r["lookup_id"]: (r["final_id"], r["hops"]) for r in task_redirects(docs).collect()}
    assert got == {s: walk(s) for s in edges}
