"""Column expressions on odd inputs, under a non-UTC session zone as well."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from timeledger.functions.parsing import int_text, is_blocked, is_task_object, task_id_of
from timeledger.functions.text import csv_field, summary_line
from timeledger.functions.timeutil import day_text, local_date, local_instant, local_label, week_start
from timeledger.settings import ReportSpec, parse_day


def _one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def test_int_text(spark):
    values = ["12", " 12 ", "+7", "-3", "1.5", "1e3", "", "NaN", None, "99999999999999999999", "0x10", "1_000"]
    got = _one(spark, int_text("v"), [(v,) for v in values], "v STRING")
    assert got == [12, 12, 7, -3, None, None, None, None, None, None, None, None]


def test_task_text(spark):
    values = ['{"id": "a", "name": "x"}', '{"id": 5}', '{"name": "no id"}', "0", " 0", "00", "[1]", '"s"', None, "{broken"]
    rows = spark.createDataFrame([(v,) for v in values], "t STRING").select(
        task_id_of("t"), is_task_object("t"), is_blocked("t")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("a", True, False), ("5", True, False), (None, False, False), (None, False, True), (None, False, False),
        (None, False, False), (None, False, False), (None, False, False), (None, False, False), (None, False, False),
    ]


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo", "America/Sao_Paulo"])
def test_times_ignore_session_zone(spark, session_zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(1550367000000,), (1550370600000,), (1704337199500,)], "ms BIGINT")
        ts = F.timestamp_millis("ms")
        labels = [r[0] for r in df.select(local_label(ts, "America/Sao_Paulo")).collect()]
        assert labels == ["2019-02-16 23:30:00-02:00", "2019-02-16 23:30:00-03:00", "2024-01-03 23:59:59-03:00"]
        days = [r[0] for r in df.select(local_date(ts, "America/Sao_Paulo")).collect()]
        assert days == [dt.date(2019, 2, 16), dt.date(2019, 2, 16), dt.date(2024, 1, 3)]
        gap = spark.range(1).select(
            F.unix_millis(local_instant(F.lit(dt.date(2018, 11, 4)), "America/Sao_Paulo")).alias("m")
        ).first()["m"]
        assert gap == 1541300400000
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_day_text_and_week_start(spark):
    values = ["2025-9-22", " 2025-09-22 ", "2025-02-30", "25-9-2", "", None, "2025/09/22"]
    got = _one(spark, day_text("v"), [(v,) for v in values], "v STRING")
    assert got == [dt.date(2025, 9, 22), dt.date(2025, 9, 22), None, None, None, None, None]
    assert [parse_day(v) for v in values[:4]] == [dt.date(2025, 9, 22), dt.date(2025, 9, 22), None, None]
    days = [dt.date(2026, 3, d) for d in (1, 2, 8, 9)]
    assert _one(spark, week_start("d"), [(d,) for d in days], "d DATE") == [
        dt.date(2026, 2, 23), dt.date(2026, 3, 2), dt.date(2026, 3, 2), dt.date(2026, 3, 9)
    ]


def test_report_spec_bounds():
    spec = ReportSpec(start_date="2026-03-02", end_date="2026-03-15", tz="America/Sao_Paulo")
    assert (spec.start_ms, spec.end_ms) == (1772420400000, 1773629999000)
    assert (spec.start_label, spec.end_label) == ("Mar 02", "Mar 15")
    assert len(spec.days) == 14
    assert ReportSpec(start_date="2026-03-02", end_date="", today="2026-07-06").end_day == dt.date(2026, 7, 6)
    assert ReportSpec(start_date="2026-03-05", end_date="2026-03-02").days == []


def test_summary_line_formats(spark):
    rows = [
        ("Alpha", 4.0, 0.8),
        ("A name well over twenty characters", 1.0, 0.2),
        ("Beta", 0.25, 0.25),
        ("Gamma", 0.35, None),
        ("Delta", -492374.9, 1.0),
        ("Epsilon", 0.05, 0.00005),
    ]
    got = _one(spark, summary_line("n", "h", "s"), rows, "n STRING, h DOUBLE, s DOUBLE")
    assert got == [
        "### Alpha                |  4.0 hrs | 80.00%",
        "### A name well over twenty characters |  1.0 hrs | 20.00%",
        "### Beta                 |  0.2 hrs | 25.00%",
        "### Gamma                |  0.3 hrs |   nan%",
        "### Delta                | -492374.9 hrs | 100.00%",
        "### Epsilon              |  0.1 hrs |  0.01%",
    ]
    expected = [f"### {n.ljust(20)} | {h:4.1f} hrs | {s:6.2%}" for n, h, s in rows if s is not None]
    assert [g for g, r in zip(got, rows) if r[2] is not None] == expected


def test_csv_field_quoting(spark):
    # Made-up field values covering every character that forces quotes.
    values = ["plain", " padded ", 'say "hi"', "a,b", "tab\there", "two\nlines", "", None]
    got = _one(spark, csv_field("v"), [(v,) for v in values], "v STRING")
    assert got == ["plain", " padded ", '"say ""hi"""', '"a,b"', '"tab\there"', '"two\nlines"', "", ""]


def test_unknown_zone_gives_null_bounds(spark):
    from timeledger.operators.periods import period_bounds, period_labels

    # Made-up requests: one with a zone that does not exist.
    requests = spark.createDataFrame(
        [(1, "2026-03-02", "2026-03-15", "America/Sao_Paulo"), (2, "2026-03-02", "2026-03-15", "Mars/Olympus")],
        "request_id INT, start_date STRING, end_date STRING, tz STRING",
    )
    bounds = {r["request_id"]: (r["start_ms"], r["end_ms"]) for r in period_bounds(requests, "2026-07-06").collect()}
    assert bounds == {1: (1772420400000, 1773629999000), 2: (None, None)}
    assert [r["request_id"] for r in period_labels(requests, "2026-07-06").collect()] == [1]
