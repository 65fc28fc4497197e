"""What shots players take and how well they make them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions.text import first_present, text_or_null
from courtflow.operators.plays import attributed_player, classified

#: Feed message type of a made shot.
MADE_SHOT = 1


def next_shot_rates(plays: DataFrame) -> DataFrame:
    """How likely each player is to take and to make the next shot after a make or a miss.

    Shots are field goals with a player and a team, in the order of the game and
    across its periods.  ``took_next`` counts the shots after which the same player
    takes the team's next one, out of ``team_next`` that have a next one;
    ``made_next`` those after which the player's own next shot goes in, out of
    ``own_next``.  A rate without such shots is NULL.  Windows hold one game at
    most, and the counts are merged before they move.
    """
    pos = F.substring(F.col("play_id"), F.length(F.col("game_id")) + 1, 10).cast("int")
    shots = plays.where(
        F.col("event_name").isin("FG Make", "FG Miss") & F.col("player_id").isNotNull() & F.col("team_id").isNotNull()
    ).select("game_id", "team_id", "player_id", (F.col("event_name") == "FG Make").alias("made"), pos.alias("pos"))
    followed = shots.select(
        "player_id",
        F.when(F.col("made"), "make").otherwise("miss").alias("result"),
        F.lead("player_id").over(Window.partitionBy("game_id", "team_id").orderBy("pos")).alias("next_shooter"),
        F.lead("made").over(Window.partitionBy("game_id", "player_id").orderBy("pos")).alias("next_made"),
    )
    counts = followed.groupBy("player_id", "result").agg(
        F.count(F.lit(1)).alias("shots"),
        F.count("next_shooter").alias("team_next"),
        F.count_if(F.col("next_shooter") == F.col("player_id")).alias("took_next"),
        F.count("next_made").alias("own_next"),
        F.count_if("next_made").alias("made_next"),
    )
    return counts.select(
        "*",
        F.try_divide("took_next", "team_next").alias("take_rate"),
        F.try_divide("made_next", "own_next").alias("make_rate"),
    )


def shot_name(text: Column) -> Column:
    """What a shot's text calls it: the words between its distance and the next bracket, without ``3PT``."""
    named = F.trim(F.regexp_extract(text, r"\d'([^(]*)", 1))
    return text_or_null(F.trim(F.regexp_replace(named, "^3PT", "")))


def shot_action_names(raw_plays: DataFrame) -> DataFrame:
    """For each action code of made shots, the name that the play texts use most for it.

    Of equally frequent names the smallest by code points.  Texts are reduced to one
    count for each code and name before they move.
    """
    shots = raw_plays.where(F.col("eventmsgtype") == MADE_SHOT).dropDuplicates()
    text = first_present(F.col("homedescription"), F.col("visitordescription"), F.col("neutraldescription"))
    names = shots.groupBy("eventmsgactiontype", shot_name(text).alias("name")).count()
    ranked = F.struct((-F.col("count")).alias("fewer"), "name")
    best = F.min(F.when(F.col("name").isNotNull(), ranked))
    return (
        names.groupBy("eventmsgactiontype")
        .agg(best.alias("best"), F.sum("count").alias("shots"))
        .select(
            "eventmsgactiontype",
            F.col("best.name").alias("shot_name"),
            "shots",
            F.coalesce(-F.col("best.fewer"), F.lit(0)).alias("name_shots"),
        )
    )


def shot_making(events: DataFrame) -> DataFrame:
    """Each player's points from field goals beside what all players make of the same kinds of shots.

    A kind is a shot's value, distance and name; its expected points are the mean over all
    games and players.  Takes split events.  Shots are first added up per player
    and kind, so a player or kind with a great share of them moves as few rows.
    """
    distance = text_or_null(F.regexp_extract("text", r"0*(\d+)'", 1))
    shots = classified(events).select(
        attributed_player(F.col("player1_id"), F.col("player1_team_id")).alias("player_id"),
        F.col("event_value").alias("worth"),
        distance.alias("distance"),
        shot_name(F.col("text")).alias("name"),
        F.when(F.col("event_name") == "FG Make", F.col("event_value")).otherwise(0).alias("points"),
        "event_name",
    )
    kind = ["worth", "distance", "name"]
    taken = (
        shots.where(F.col("event_name").isin("FG Make", "FG Miss") & F.col("player_id").isNotNull())
        .groupBy("player_id", *kind)
        .agg(F.count(F.lit(1)).alias("shots"), F.sum("points").alias("points"))
    )
    means = taken.groupBy(*kind).agg((F.sum("points") / F.sum("shots")).alias("mean"))
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"m.{c}")) for c in kind]
    return (
        taken.alias("t")
        .join(means.alias("m"), same)
        .groupBy("player_id")
        .agg(
            F.sum("shots").alias("shots"),
            F.sum("points").alias("points"),
            F.sum(F.col("shots") * F.col("mean")).alias("expected_points"),
        )
    )
