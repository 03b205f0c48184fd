from pyspark.sql import functions as F

from timeledger.functions.parsing import is_task_object
from timeledger.operators.overlaps import overlapping_user_entries
from timeledger.operators.suggest import suggest_projects


def test_task_must_be_one_json_object(spark):
    texts = ['{"id": "a"}', '{"id": 5, "name": "x"}', "{'id': 'a'}", '{"id": "a"} more', '{"id": "a"}, {"id": "b"}', '{"name": "x"}', '"0"', "0", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, task STRING")
    found = [r[1] for r in rows.select("i", is_task_object("task")).orderBy("i").collect()]
    assert found == [True, True] + [False] * 8


def test_overlaps_with_extreme_durations(spark):
    entries = spark.createDataFrame(
        [("a", 0, 900_000_000_000_000_000), ("b", 1_000, 1_000), ("c", 5_000, 1_000)], "id STRING, start BIGINT, duration BIGINT"
    ).select("id", F.col("start").cast("string"), F.col("duration").cast("string"), F.struct(F.lit("u").alias("id")).alias("user"))
    pairs = {(r["time_id_a"], r["time_id_b"]) for r in overlapping_user_entries(entries).collect()}
    assert pairs == {("a", "b"), ("a", "c")}


def test_suggestions_come_from_the_same_user(spark):
    rows = spark.createDataFrame(
        [("1", "ana", "Call", "Own", 10, None), ("2", "bob", "Call", "Other", 1000, None), ("3", "ana", "Call", None, 5, "no_document")],
        "time_id STRING, user_id STRING, task_name STRING, list_name STRING, time_duration BIGINT, reason STRING",
    )
    found = suggest_projects(rows).first()
    assert (found["suggested_list_name"], found["basis"]) == ("Own", "task_name")
