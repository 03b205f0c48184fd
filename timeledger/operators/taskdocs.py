"""Task documents: the current document per lookup, moved-task redirects, and
the project a task belonged to at a given time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeledger.functions.parsing import is_task_object, task_doc
from timeledger.operators.joins import skew_safe_join
from timeledger.operators.versions import latest_per_key
from timeledger.session import reliable_checkpoint


def load_task_docs(tasks: DataFrame) -> DataFrame:
    """One row per requested id: its latest lookup, marked failed when that lookup errored.

    A newer failed lookup hides an older successful one.
    """
    latest = latest_per_key(tasks, ["lookup_id"], [F.col("fetched_at").desc()])
    ok = F.col("id").isNotNull()
    return latest.select(
        "lookup_id",
        "id",
        F.when(ok, F.col("name")).alias("name"),
        F.when(ok, F.col("list.id")).alias("list_id"),
        F.when(ok, F.col("list.name")).alias("list_name"),
        F.when(ok, F.col("folder.id")).alias("folder_id"),
        F.when(ok, F.col("space.id")).alias("space_id"),
        "fetched_at",
        (~ok).alias("failed"),
        "err",
    )


def task_redirects(docs: DataFrame) -> DataFrame:
    """Follow moved-task ids (lookup_id -> id) to the id that finally answers.

    Edges come from successful lookups whose document id differs from the
    requested id; each requested id has at most one edge. Chains are resolved by
    pointer jumping: every round replaces each unresolved pointer with its
    target's pointer, doubling the distance covered, so a chain of length L
    takes about log2(L) rounds, each one join over the edge table. A pointer
    still unresolved once the distance covered exceeds the number of edges can
    only be on or lead into a cycle; such walks give null. Each round's state is
    checkpointed to keep the plan small.
    """
    edges = docs.where(~F.col("failed") & (F.col("id") != F.col("lookup_id"))).select(
        F.col("lookup_id").alias("src"), F.col("id").alias("dst")
    )
    edges = reliable_checkpoint(edges)
    n_edges = edges.count()
    sources = edges.select(F.col("src").alias("_s"))
    state = edges.join(sources, F.col("dst") == F.col("_s"), "left").select(
        "src", "dst", F.lit(1).alias("hops"), F.col("_s").isNull().alias("done")
    )
    state = reliable_checkpoint(state)
    covered = 1
    rounds = 0
    while covered <= n_edges:
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        nxt = state.select(
            F.col("src").alias("_src"), F.col("dst").alias("_dst"), F.col("hops").alias("_hops"),
            F.col("done").alias("_done"),
        )
        joined = state.join(nxt, (~F.col("done")) & (F.col("dst") == F.col("_src")), "left")
        jump = ~F.col("done") & F.col("_src").isNotNull()
        state = joined.select(
            "src",
            F.when(jump, F.col("_dst")).otherwise(F.col("dst")).alias("dst"),
            F.when(jump, F.col("hops") + F.col("_hops")).otherwise(F.col("hops")).alias("hops"),
            F.when(jump, F.col("_done")).otherwise(F.col("done")).alias("done"),
        )
        state = reliable_checkpoint(state)
        covered *= 2
        rounds += 1
    return state.select(
        F.col("src").alias("lookup_id"),
        F.when(F.col("done"), F.col("dst")).alias("final_id"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
    )


def document_validity(tasks: DataFrame) -> DataFrame:
    """Each successful task document with the fetch-time interval in which it was the latest.

    Documents of one id are ordered by fetched_at, ties broken towards the
    smaller lookup_id (which then wins); a document is valid from its fetch
    until the next document's fetch. Exact repeats collapse to one.
    """
    docs = tasks.where(F.col("id").isNotNull()).select(
        "id", "lookup_id", "fetched_at", F.col("list.id").alias("list_id"), F.col("list.name").alias("list_name")
    ).dropDuplicates(["id", "lookup_id", "fetched_at"])
    w = Window.partitionBy("id").orderBy(F.col("fetched_at"), F.col("lookup_id").desc())
    return docs.select("*", F.lead("fetched_at").over(w).alias("valid_until"))


def task_project_history(tasks: DataFrame) -> DataFrame:
    """Each task's name and project as periods of validity, from one fetch to the next change.

    Successful documents only; of several saved at the same time, the one with
    the smallest lookup_id counts. Neighbouring versions with equal values form
    one period, so the periods of a task have no gaps and no overlaps, and the
    last one is open (``valid_to`` is null). An event at time t belongs to the
    period with valid_from <= t < valid_to.
    """
    doc = F.struct("lookup_id", F.col("name").alias("task_name"), F.col("list.id").alias("list_id"), F.col("list.name").alias("list_name"))
    versions = tasks.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("task_id"), F.col("fetched_at").alias("valid_from")).agg(F.min(doc).alias("d"))
    in_time = Window.partitionBy("task_id").orderBy("valid_from")
    values = versions.select("task_id", "valid_from", F.struct("d.task_name", "d.list_id", "d.list_name").alias("v"))
    changed = values.withColumn("before", F.lag("v").over(in_time)).where(~F.col("v").eqNullSafe(F.col("before")))
    return changed.select("task_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "v.*")


def entries_asof_task_list(current: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each entry with the project its task had when the entry was fetched.

    An as-of join expressed as an equi-join on the task id with a range
    condition on the documents' validity intervals, which are disjoint per id,
    so each entry matches at most one document.
    """
    with_task = current.where(is_task_object("task")).select(
        F.col("id").alias("time_id"), task_doc("task").getField("id").alias("task_id"), "fetched_at"
    )
    valid = document_validity(tasks).select(
        F.col("id").alias("_doc_id"), F.col("fetched_at").alias("doc_fetched_at"), "valid_until", "list_id", "list_name"
    )
    within = (F.col("doc_fetched_at") <= F.col("fetched_at")) & (
        F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until"))
    )
    joined = skew_safe_join(with_task, valid, "task_id", "_doc_id", "left", extra=within)
    return joined.select("time_id", "task_id", "fetched_at", "doc_fetched_at", "list_id", "list_name")
