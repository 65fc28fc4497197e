"""Feed validation: rows that cannot be typed are set aside with a reason.

A malformed height, a non-integer weight, a missing first name, a start
time in the wrong form and a foul whose type cannot be read are common in
landed feeds.  Rather than failing a load (or silently storing NULLs), each
such row is reported as ``(table_name, row_key, reason)``; loaders exclude
the reported rows and keep the report as a side table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.functions.text import present
from courtflow.operators.tables import FEED_TIME_PATTERN, INTEGER_TEXT

HEIGHT_TEXT = r"^\d+-\d+$"
HOME_TIME_FROM = 2004


def _report(df: DataFrame, table: str, key: str, reason: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("string").alias("row_key"),
        F.lit(reason).alias("reason"),
    )


def bad_player_rows(players: DataFrame) -> DataFrame:
    h, w = F.col("height"), F.col("weight")
    return (
        _report(players.where(present(h) & ~h.rlike(HEIGHT_TEXT)), "feed_players", "person_id", "bad_height")
        .unionByName(_report(players.where(present(w) & ~w.rlike(INTEGER_TEXT)), "feed_players", "person_id", "bad_weight"))
        .unionByName(_report(players.where(F.col("player_first_name").isNull()), "feed_players", "person_id", "null_name"))
    )


def has_bad_time() -> F.Column:
    """A schedule row whose start time cannot be read."""
    utc_bad = ~F.coalesce(F.col("game_date_time_utc").rlike(FEED_TIME_PATTERN), F.lit(False))
    home_missing = (F.col("season") >= HOME_TIME_FROM) & ~present(F.col("home_team_time"))
    return F.coalesce(utc_bad | home_missing, F.lit(False))


def bad_schedule_rows(schedule: DataFrame) -> DataFrame:
    return _report(schedule.where(has_bad_time()), "feed_schedule", "game_id", "bad_time")


def is_unknown_foul() -> F.Column:
    """A built play named ``Foul`` whose type could not be read."""
    return F.coalesce((F.col("event_name") == "Foul") & F.col("event_detail").isNull(), F.lit(False))


def unknown_foul_plays(plays: DataFrame) -> DataFrame:
    """Built plays named ``Foul`` whose type could not be read."""
    return _report(plays.where(is_unknown_foul()), "feed_plays", "play_id", "unknown_foul")


def quarantine_rows(players: DataFrame, schedule: DataFrame, plays: DataFrame) -> DataFrame:
    """All findings, one row per (table_name, row_key, reason)."""
    return (
        bad_player_rows(players)
        .unionByName(bad_schedule_rows(schedule))
        .unionByName(unknown_foul_plays(plays))
        .distinct()
    )
