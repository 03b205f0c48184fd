"""Team rosters: the first team, member numbering and selection, assignee lists.

Rosters are small and do not grow with the time entries; sets derived from them
are broadcast when joined to entries, behind a row-count check.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeledger.operators.joins import bounded_broadcast

MEMBER_COLUMNS = ["member_no", "user_id", "username", "email"]


def roster_members(teams: DataFrame) -> DataFrame:
    """One row per roster listing of every team, numbered from 1 in document order."""
    listed = teams.select("team_id", "team_pos", F.posexplode("members").alias("_pos", "_m"))
    return listed.select(
        "team_id",
        "team_pos",
        (F.col("_pos") + 1).cast("int").alias("member_no"),
        F.col("_m.user.id").alias("user_id"),
        F.col("_m.user.username").alias("username"),
        F.col("_m.user.email").alias("email"),
    )


def first_team(teams: DataFrame, team_pos: int = 0) -> DataFrame:
    """The roster response's team at ``team_pos`` (the first team by default)."""
    return teams.where(F.col("team_pos") == team_pos).select(
        "team_id", "team_name", F.size("members").cast("int").alias("n_members")
    )


def team_members(teams: DataFrame, team_pos: int = 0) -> DataFrame:
    """The listed members of one team, numbered from 1, copied exactly."""
    return roster_members(teams.where(F.col("team_pos") == team_pos)).select(*MEMBER_COLUMNS)


def number_members(teams: DataFrame) -> DataFrame:
    """Every team's roster numbered from 1 in document order, as the member menu shows it."""
    return roster_members(teams).select("team_id", *MEMBER_COLUMNS)


def select_member(teams: DataFrame, member_no: int | None = None, team_pos: int = 0) -> DataFrame:
    """One member of a team by roster number, or everyone when no number is given.

    A number below 1 is an invalid argument: it selects nobody, never wrapping
    around to the end of the roster. A number past the end selects nobody.
    """
    members = team_members(teams, team_pos)
    if member_no is None:
        return members
    if member_no < 1:
        warnings.warn(f"member number {member_no} is below 1; nobody selected", stacklevel=2)
        return members.where(F.lit(False))
    return members.where(F.col("member_no") == member_no)


def member_ids(teams: DataFrame, team_pos: int = 0, member_no: int | None = None) -> DataFrame:
    """Distinct non-null user ids selected from one team (all members or one)."""
    return (
        select_member(teams, member_no, team_pos)
        .where(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )


def assignee_list(teams: DataFrame) -> DataFrame:
    """Each team's member ids joined with ',' in roster order, as the entry request sends them."""
    ids = F.transform("members", lambda m: m["user"]["id"])
    return teams.select("team_id", F.array_join(ids, ",").alias("assignees"))


def filter_assignees(entries: DataFrame, teams: DataFrame, team_pos: int = 0, member_no: int | None = None) -> DataFrame:
    """Entries whose user.id is a selected member of the team, compared as exact text."""
    ids = bounded_broadcast(member_ids(teams, team_pos, member_no))
    return entries.join(ids, entries["user.id"] == ids["user_id"], "left_semi")


def username_collisions(teams: DataFrame) -> DataFrame:
    """Usernames held by two or more distinct user ids across all rosters."""
    members = roster_members(teams).where(F.col("username").isNotNull() & F.col("user_id").isNotNull())
    grouped = members.groupBy("username").agg(F.array_sort(F.collect_set("user_id")).alias("user_ids"))
    return grouped.select(
        "username", F.size("user_ids").cast("bigint").alias("n_ids"), "user_ids"
    ).where(F.col("n_ids") >= 2)


def user_directory(teams: DataFrame) -> DataFrame:
    """One row per user id across all rosters, with the first listing's name and a normalised email."""
    members = roster_members(teams).where(F.col("user_id").isNotNull())
    first = F.min(F.struct("team_pos", "member_no", "username", "email"))
    grouped = members.groupBy("user_id").agg(
        first.alias("_first"), F.array_sort(F.collect_set("team_id")).alias("team_ids")
    )
    email = F.col("_first.email")
    return grouped.select(
        "user_id",
        F.col("_first.username").alias("username"),
        F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", "")).alias("email_norm"),
        "team_ids",
        F.size("team_ids").cast("int").alias("n_teams"),
    )


def first_listing(teams: DataFrame, team_pos: int = 0) -> DataFrame:
    """Distinct non-null user ids of one team with the username of their first listing."""
    members = team_members(teams, team_pos).where(F.col("user_id").isNotNull())
    w = Window.partitionBy("user_id").orderBy("member_no")
    return (
        members.withColumn("_n", F.row_number().over(w))
        .where("_n = 1")
        .select("user_id", "username")
    )
