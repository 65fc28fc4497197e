"""Games as sequences of possessions, and how they moved the chance of winning."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtflow.operators.on_court import play_position


def possession_log(plays: DataFrame) -> DataFrame:
    """Who had the ball in each period, from when to when, how it ended and what it brought.

    A possession is an unbroken run of one team's shots, free throws and turnovers;
    other plays do not break it.  So a shot after an offensive rebound continues it,
    and another team's technical free throw splits it.  It starts where the one
    before ended, the first one at the period's first play.
    """
    period = ["game_id", "period"]
    order = Window.partitionBy(*period).orderBy("pos")
    free_throw = F.col("event_name").isin("FT Make", "FT Miss")
    ball = (
        plays.select("*", play_position().alias("pos"))
        .select("*", F.first("game_clock").over(order).alias("opening"))
        .where(F.col("team_id").isNotNull() & ((F.col("possession") == 1) | free_throw))
    )
    turns = ball.withColumn("turn", (~F.col("team_id").eqNullSafe(F.lag("team_id").over(order))).cast("int"))
    runs = turns.withColumn("possession_no", F.sum("turn").over(order).cast("int"))
    made = F.when(F.col("event_name").isin("FG Make", "FT Make"), F.col("event_value"))
    merged = runs.groupBy(*period, "possession_no", "team_id").agg(
        F.max_by(F.struct("game_clock", "event_name"), "pos").alias("end"),
        F.first("opening").alias("opening"),
        F.coalesce(F.sum(made), F.lit(0)).alias("points"),
    )
    numbered = Window.partitionBy(*period).orderBy("possession_no")
    start = F.when(F.col("possession_no") == 1, F.col("opening")).otherwise(F.lag("end.game_clock").over(numbered))
    return merged.select(
        *period,
        "possession_no",
        "team_id",
        start.alias("start_clock"),
        F.col("end.game_clock").alias("end_clock"),
        F.col("end.event_name").alias("end_event"),
        "points",
    )


def rising_chances(cell: pd.DataFrame) -> pd.DataFrame:
    """The share of home wins by lead, pooled where it would fall as the lead grows."""
    cell = cell.sort_values("lead")
    pools: list[list[float]] = []  # wins, plays, leads
    for wins, plays in zip(cell["wins"], cell["plays"], strict=True):
        pools.append([wins, plays, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    chances = [wins / plays for wins, plays, leads in pools for _ in range(leads)]
    return cell[["period", "minute", "lead"]].assign(chance=chances)


def play_chances(plays: DataFrame) -> DataFrame:
    """The home team's chance of winning after every play, and its ``swing`` since the play before.

    The chance depends on period, minute and lead, never falls as the lead grows,
    and is otherwise as near as possible to how all games with such a play ended.
    Plays without a readable score and games that end level are left out.  Plays
    are merged by period, minute and lead before a task sees them, so it holds
    one row for each lead that ever occurred in a minute.
    """
    form = r"^(\d+) - (\d+)$"
    score = [F.regexp_extract("score", form, k).try_cast("int") for k in (1, 2)]
    game = Window.partitionBy("game_id").orderBy("pos")
    whole = game.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    led = (
        plays.where(F.col("score").rlike(form))
        .select(
            "play_id",
            "game_id",
            "period",
            F.substring_index("game_clock", ":", 1).alias("minute"),
            play_position().alias("pos"),
            (score[1] - score[0]).alias("lead"),
        )
        .withColumn("final", F.last("lead").over(whole))
        .where("final != 0")
        .withColumn("home_won", F.col("final") > 0)
    )
    cells = led.groupBy("period", "minute", "lead").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if("home_won").alias("wins")
    )
    chances = cells.groupBy("period", "minute").applyInPandas(
        rising_chances, "period string, minute string, lead int, chance double"
    )
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("period", "minute", "lead")]
    valued = led.alias("l").join(chances.alias("c"), same).select("l.*", "chance")
    swing = F.abs(F.col("chance") - F.lag("chance").over(game))
    return valued.select(
        "play_id", "game_id", "home_won", "lead", "chance", F.coalesce(swing, F.lit(0.0)).alias("swing")
    )


def game_importance(chances: DataFrame) -> DataFrame:
    """How far each game's chances moved from play to play, in total and at most."""
    return chances.groupBy("game_id", "home_won").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("swing").alias("importance"), F.max("swing").alias("largest_swing")
    )
