"""Players on court at every play, worked out from the substitutions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def play_position() -> Column:
    """The place of a play in its game, from 0."""
    return F.substring(F.col("play_id"), F.length(F.col("game_id")) + 1, 10).cast("int")


def court_spans(plays: DataFrame) -> DataFrame:
    """``game_id, period`` and its ``spans``: who was on court for which team, from one play up to another.

    A player whom a period first names in any way but as coming in has ``started``
    it.  A play names its player for its team; a substitution also names, in
    ``event_detail``, the player who comes in.  Technical fouls, ejections and
    taunting name nobody, as players on the bench get them too.
    """
    comes = F.col("event_name") == "Substitution"
    player, other = F.col("player_id"), F.when(comes, F.col("event_detail"))
    technical = (F.col("event_name") == "Foul") & F.col("event_detail").eqNullSafe("Technical")
    bench = F.coalesce(technical | F.col("event_name").isin("Ejection", "Taunting"), F.lit(False))
    leaves = F.when(~player.eqNullSafe(other), F.struct(player.alias("player"), F.when(comes, "out").alias("move")))
    enters = F.struct(other.alias("player"), F.lit("in").alias("move"))
    named = (
        plays.where(player.isNotNull() & F.col("team_id").isNotNull() & ~bench)
        .select("game_id", "period", "team_id", play_position().alias("pos"), F.explode(F.array(leaves, enters)).alias("who"))
        .select("game_id", "period", "team_id", "pos", "who.*")
        .where("player is not null and player != '0'")
    )
    own = Window.partitionBy("game_id", "period", "team_id", "player").orderBy("pos")
    later = own.rowsBetween(1, Window.unboundedFollowing)
    moves = named.select(
        "*",
        F.row_number().over(own).alias("nth"),
        F.min(F.when(F.col("move").isNotNull(), F.col("pos"))).over(later).alias("next_move"),
    )
    came = F.coalesce(F.col("move") == "in", F.lit(False))
    span = F.struct(
        F.col("team_id").alias("team"),
        "player",
        F.when(came, F.col("pos")).otherwise(0).alias("start"),
        F.when(F.col("move") == "out", F.col("pos")).otherwise(F.col("next_move")).alias("stop"),
        (~came).alias("started"),
    )
    return moves.where(came | (F.col("nth") == 1)).groupBy("game_id", "period").agg(F.collect_list(span).alias("spans"))


def players_on_court(plays: DataFrame) -> DataFrame:
    """``play_id, game_id, players, opp_players``: ids on court for the play's team and for the other.

    Ids ascend as text and are joined by commas; NULL stands for nobody known, and
    for both sides of a play without a team.  Periods stand alone, since changes
    between them are not recorded, so players whom a period never names are
    missing.  A period's spans are few and travel as one row to its plays.
    """
    pos = play_position()

    def listed(side: Column) -> Column:
        ids = F.array_join(F.array_sort(F.array_distinct(F.transform(side, lambda s: s["player"]))), ",")
        return F.when(ids != "", ids)

    here = F.filter("spans", lambda s: (s["start"] <= pos) & (s["stop"].isNull() | (pos < s["stop"])))
    return plays.join(court_spans(plays), ["game_id", "period"], "left").select(
        "play_id",
        "game_id",
        listed(F.filter(here, lambda s: s["team"] == F.col("team_id"))).alias("players"),
        listed(F.filter(here, lambda s: s["team"] != F.col("team_id"))).alias("opp_players"),
    )


def player_plus_minus(plays: DataFrame) -> DataFrame:
    """Points that a player's team scores and concedes per game while the player is on court.

    One row per game, team and player on court at one play or more.  Made shots of
    a play without a team do not count.  Shots and spans meet by period, each as
    one row.
    """
    make = F.col("event_name").isin("FG Make", "FT Make") & F.col("team_id").isNotNull()
    shot = F.struct(play_position().alias("pos"), F.col("team_id").alias("team"), F.col("event_value").cast("long").alias("points"))
    periods = plays.groupBy("game_id", "period").agg(
        F.min(play_position()).alias("opening"), F.collect_list(F.when(make, shot)).alias("shots")
    )
    stints = (
        periods.join(court_spans(plays), ["game_id", "period"])
        .select("game_id", "opening", "shots", F.explode("spans").alias("span"))
        .where("span.stop is null or span.stop > greatest(span.start, opening)")
    )
    seen = F.filter(
        "shots",
        lambda s: (s["pos"] >= F.col("span.start")) & (F.col("span.stop").isNull() | (s["pos"] < F.col("span.stop"))),
    )

    def points(own: bool) -> Column:
        side = F.filter(seen, lambda s: (s["team"] == F.col("span.team")) == F.lit(own))
        return F.aggregate(side, F.lit(0).cast("long"), lambda total, s: total + F.coalesce(s["points"], F.lit(0)))

    return (
        stints.select("game_id", "span.team", "span.player", points(True).alias("scored"), points(False).alias("conceded"))
        .groupBy("game_id", F.col("team").alias("team_id"), F.col("player").alias("player_id"))
        .agg(F.sum("scored").alias("points_for"), F.sum("conceded").alias("points_against"))
        .withColumn("plus_minus", F.col("points_for") - F.col("points_against"))
    )
