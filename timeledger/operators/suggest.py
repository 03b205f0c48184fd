"""Project suggestions for entries that reports cannot place in a project.

An entry whose task is hidden ("0"), missing, or has no usable document counts
in its user's total but in no project. The suggestion uses two signals learned
from the entries that do have a project:

1. the task name: if the entry's task name maps to projects elsewhere, the
   project holding most hours under that name;
2. otherwise the user's own history: the project with most of the user's
   matched hours.

``confidence`` is the winning project's share of the hours behind the signal.
The history is read once: every current entry with its task's project becomes
one narrow, checkpointed row; both signals come from one grouping-sets
aggregation followed by a top-1 per key over aggregated rows, so heavy users or
names never gather into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeledger.functions.parsing import int_text, is_task_object, task_doc
from timeledger.operators.history import latest_task_by_id
from timeledger.operators.joins import skew_safe_join
from timeledger.session import reliable_checkpoint


def placement_rows(current: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every current entry with its task, its task's project (if any) and why it has none; ``published`` entries have an integer start."""
    doc = task_doc("task")
    entries = current.select(
        F.col("id").alias("time_id"),
        F.col("user.id").alias("user_id"),
        F.when(is_task_object("task"), doc.getField("id")).alias("task_id"),
        F.when(is_task_object("task"), doc.getField("name")).alias("task_name"),
        int_text("duration").alias("time_duration"),
        int_text("start").isNotNull().alias("published"),
    )
    docs = latest_task_by_id(tasks).select("_doc_id", "list_name")
    joined = skew_safe_join(entries, docs, "task_id", "_doc_id", "left")
    reason = F.when(F.col("task_id").isNull(), F.lit("hidden_task")).when(
        F.col("list_name").isNull(), F.lit("no_document")
    )
    return joined.select("time_id", "user_id", "task_id", "task_name", "list_name", "time_duration", "published", reason.alias("reason"))


def _top_project(hours: DataFrame, key: str, *within: str) -> DataFrame:
    """Per ``key`` (and each of ``within``): the project with most milliseconds (ties to the smaller name) and its share."""
    w = Window.partitionBy(key, *within).orderBy(F.col("_ms").desc(), F.col("list_name"))
    total = F.sum("_ms").over(Window.partitionBy(key, *within))
    ranked = hours.select(key, *within, "list_name", "_ms", F.row_number().over(w).alias("_rank"), total.alias("_total"))
    return ranked.where("_rank = 1").select(
        key,
        *within,
        F.col("list_name").alias(f"{key}_project"),
        F.try_divide(F.col("_ms"), F.col("_total")).cast("double").alias(f"{key}_confidence"),
    )


def suggest_projects(rows: DataFrame) -> DataFrame:
    """Suggestions for the rows with a ``reason``, learned from the rows with a project.

    ``rows`` has time_id, user_id, task_name, list_name, time_duration and reason.
    """
    rows = reliable_checkpoint(rows.select("time_id", "user_id", "task_name", "list_name", "time_duration", "reason"))
    matched = rows.where(F.col("list_name").isNotNull() & (F.coalesce(F.col("time_duration"), F.lit(0)) > 0))
    sums = matched.groupingSets(
        [["user_id", "task_name", "list_name"], ["user_id", "list_name"]], "task_name", "user_id", "list_name"
    ).agg(F.sum("time_duration").alias("_ms"), (1 - F.grouping("task_name")).alias("_by_name"))
    name_top = _top_project(sums.where((F.col("_by_name") == 1) & F.col("task_name").isNotNull()), "task_name", "user_id")
    user_top = _top_project(sums.where((F.col("_by_name") == 0) & F.col("user_id").isNotNull()), "user_id")
    unplaced = rows.where(F.col("reason").isNotNull()).select("time_id", "user_id", "task_name", "reason")
    joined = unplaced.join(name_top, ["task_name", "user_id"], "left").join(user_top, "user_id", "left")
    use_name = F.col("task_name_project").isNotNull()
    return joined.select(
        "time_id",
        "user_id",
        "task_name",
        "reason",
        F.when(use_name, F.col("task_name_project")).otherwise(F.col("user_id_project")).alias("suggested_list_name"),
        F.when(use_name, F.lit("task_name")).when(F.col("user_id_project").isNotNull(), F.lit("user_history")).alias("basis"),
        F.when(use_name, F.col("task_name_confidence")).otherwise(F.col("user_id_confidence")).alias("confidence"),
    )


def suggest_entry_project(current: DataFrame, tasks: DataFrame) -> DataFrame:
    """A suggested project for every current entry whose task is hidden or has no document."""
    return suggest_projects(placement_rows(current, tasks))


def _two_best(cases: DataFrame, keys: list[str], amount: str, name: str) -> DataFrame:
    """Per key the two projects with the greatest sum of ``amount``, best first (ties to the smaller name)."""
    sums = cases.groupBy(*keys, "list_name").agg(F.sum(amount).alias("amount")).where("amount > 0")
    best_first = Window.partitionBy(*keys).orderBy(F.desc("amount"), "list_name")
    two = sums.withColumn("rank", F.row_number().over(best_first)).where("rank <= 2")
    return two.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct((-F.col("amount")).alias("less"), "list_name"))).alias(name))


def _best_without(two_best: str, own: str) -> Column:
    """The best project once the amount ``own`` is taken off the case's own project.

    Only that project's sum changes, and it shrinks, so the winner is one of the two best.
    """
    left = F.transform(two_best, lambda p: F.struct((p["less"] + F.when(p["list_name"] == F.col("list_name"), F.coalesce(own, F.lit(0))).otherwise(0)).alias("less"), p["list_name"].alias("list_name")))
    return F.array_min(F.filter(left, lambda p: p["less"] < 0))["list_name"]


def suggestion_accuracy(current: DataFrame, tasks: DataFrame) -> DataFrame:
    """How often suggestions are right on entries whose project is known: one row for each ``reason`` to need one.

    A hidden or undocumented task has no entry with a project, so each entry is
    tested with suggestions learned without its own task. Nothing is learned
    again for that: the task's share is taken off the sums. For ``hidden`` only
    the user is known, for ``no_document`` the task's name, too. ``n_usual`` counts
    the entries that the user's most frequent other project would get right.
    """
    rows = placement_rows(current, tasks).where("user_id IS NOT NULL AND list_name IS NOT NULL")
    learned = F.when(F.col("time_duration") > 0, F.col("time_duration"))
    cases = reliable_checkpoint(rows.groupBy("user_id", "task_id", "task_name", "list_name").agg(F.sum(learned).alias("name_ms"), F.count(F.when(F.col("published"), 1)).alias("n")))
    task = Window.partitionBy("user_id", "task_id")
    tested = (
        cases.select("*", F.sum("name_ms").over(task).alias("task_ms"), F.sum("n").over(task).alias("task_n"))
        .join(_two_best(cases, ["user_id"], "name_ms", "by_user"), "user_id", "left")
        .join(_two_best(cases, ["user_id"], "n", "by_count"), "user_id", "left")
        .join(_two_best(cases.where("task_name IS NOT NULL"), ["user_id", "task_name"], "name_ms", "by_name"), ["user_id", "task_name"], "left")
    )
    from_user, usual = _best_without("by_user", "task_ms"), _best_without("by_count", "task_n")
    suggested = F.explode(F.create_map(F.lit("hidden"), from_user, F.lit("no_document"), F.coalesce(_best_without("by_name", "name_ms"), from_user))).alias("reason", "suggested")
    judged = tested.select("n", "list_name", usual.alias("usual"), suggested)

    def right(guess: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(guess) == F.col("list_name"), F.col("n"))), F.lit(0))

    counts = judged.groupBy("reason").agg(F.sum("n").alias("n_entries"), right("suggested").alias("n_correct"), right("usual").alias("n_usual"))
    reasons = current.sparkSession.createDataFrame([("hidden",), ("no_document",)], "reason STRING")
    found = reasons.join(counts, "reason", "left").na.fill(0, ["n_entries", "n_correct", "n_usual"])
    return found.select("reason", "n_entries", "n_correct", F.try_divide("n_correct", "n_entries").alias("accuracy"), "n_usual")
