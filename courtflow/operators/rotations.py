"""Who plays together, and in what role."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.operators.on_court import court_spans, play_position, player_plus_minus
from courtflow.session import stored

SUMS = ("possessions", "points", "opp_possessions", "opp_points")


def lineup_totals(plays: DataFrame) -> DataFrame:
    """Possessions and points of each team and its opponents by the team's ``players`` on court."""
    pos = play_position()
    here = F.filter("spans", lambda s: (s["start"] <= pos) & (s["stop"].isNull() | (pos < s["stop"])))
    teams = F.array_distinct(F.transform("here", lambda s: s["team"]))

    def members(team):
        return F.array_sort(F.array_distinct(F.transform(F.filter("here", lambda s: s["team"] == team), lambda s: s["player"])))

    made = F.when(F.col("event_name").isin("FG Make", "FT Make"), F.col("event_value"))
    counted = plays.where(F.col("team_id").isNotNull()).join(court_spans(plays), ["game_id", "period"])
    sides = counted.select(
        F.col("team_id").alias("of_team"), "possession", F.coalesce(made, F.lit(0)).alias("made"), here.alias("here")
    ).select(
        "of_team", "possession", "made", F.inline(F.transform(teams, lambda t: F.struct(t.alias("team_id"), members(t).alias("players"))))
    )
    own = F.col("of_team") == F.col("team_id")
    sums = [
        F.sum(F.when(own == F.lit(mine), F.col(c)).otherwise(0)).alias(name)
        for name, mine, c in zip(SUMS, (True, True, False, False), ("possession", "made") * 2, strict=True)
    ]
    return sides.groupBy("team_id", "players").agg(*sums)


def lineup_combinations(plays: DataFrame, least: int = 20, most_players: int = 5) -> DataFrame:
    """Groups of two and more teammates on court for ``least`` possessions or more, and what they brought.

    No group has more possessions than a smaller one within it.  So groups grow by one
    player at a time from those that are frequent enough, and rare ones are never
    extended.  Plays are first added up by the players on court.
    """
    grown = stored(lineup_totals(plays)).select(
        "team_id", "players", *SUMS, F.posexplode("players").alias("at", "one")
    ).select("team_id", "players", *SUMS, "at", F.array("one").alias("group"))
    found = []
    for _ in range(2, most_players + 1):
        after = F.slice("players", F.col("at") + 2, F.greatest(F.size("players"), F.lit(1)))
        longer = grown.select("team_id", "players", *SUMS, F.col("at").alias("last"), "group", F.posexplode(after).alias("next", "one"))
        grown = stored(
            longer.select(
                "team_id", "players", *SUMS, (F.col("last") + 1 + F.col("next")).alias("at"), F.array_append("group", F.col("one")).alias("group")
            )
        )
        totals = grown.groupBy("team_id", "group").agg(*[F.sum(c).alias(c) for c in SUMS])
        frequent = stored(totals.where(F.col("possessions") >= least))
        found.append(frequent)
        grown = grown.join(frequent.select("team_id", "group"), ["team_id", "group"], "left_semi")
    return reduce(DataFrame.union, found).select(
        "team_id", F.array_join("group", ",").alias("players"), F.size("group").alias("size"), *SUMS
    )


def lineup_roles(lineups: DataFrame, plays: DataFrame, games_with_plays: DataFrame) -> DataFrame:
    """Whether each player started a game, came from the bench or did not play.

    Logged minutes (``lineups``, with teams as in the plays) and the players whom the
    plays show on court are joined in full.  Where they disagree, being seen on
    court outweighs the minutes.  ``games_with_plays`` has the ids of the games
    for which plays can say anything; elsewhere only those without minutes
    have a role.
    """
    key = ["game_id", "team_id", "player_id"]
    logged = lineups.groupBy(*key).agg(F.max("seconds").alias("seconds"))
    seen = player_plus_minus(plays).select(*key, F.lit(True).alias("seen"))
    elsewhere = seen.groupBy("game_id", "player_id").agg(F.lit(True).alias("elsewhere"))
    starters = (
        court_spans(plays.where("period = '1'"))
        .select("game_id", F.inline("spans"))
        .where("started")
        .select("game_id", F.col("team").alias("team_id"), F.col("player").alias("player_id"), F.lit(True).alias("starts"))
        .distinct()
    )
    known = games_with_plays.select("game_id", F.lit(True).alias("known")).distinct()
    rows = logged.join(seen, key, "full").join(starters, key, "left").join(known, "game_id", "left")
    on_court = F.when(F.col("known"), F.coalesce("seen", F.lit(False)))
    role = (
        F.when(F.col("starts"), "Starter")
        .when(F.col("on_court"), "Bench")
        .when(F.coalesce("seconds", F.lit(0)) == 0, "DNP")
        .when(F.col("on_court").isNull(), None)
        .when(F.col("elsewhere"), "DNP")
        .otherwise("Bench")
    )
    return (
        rows.join(elsewhere, ["game_id", "player_id"], "left")
        .withColumn("on_court", on_court)
        .select(*key, "seconds", "on_court", role.alias("role"))
    )


def draft_outcomes(picks: DataFrame, lineups: DataFrame, box_scores: DataFrame) -> DataFrame:
    """What the players taken at each draft position went on to do.

    ``picks`` holds each player's latest draft season; a player counts once for each
    position.  Games and points are added up per player before they meet the picks.
    """
    on = F.col("seconds") > 0
    games = lineups.groupBy("player_id", "game_id").agg(
        F.coalesce(F.max(on), F.lit(False)).alias("on"), F.coalesce(F.sum("seconds"), F.lit(0)).alias("seconds")
    )
    minutes = games.groupBy("player_id").agg(F.count_if("on").alias("games"), F.sum("seconds").alias("seconds"))
    points = box_scores.groupBy("player_id").agg(F.sum("pts").alias("points"))
    rows = picks.select("overall_pick", "player_id").distinct().join(minutes, "player_id", "left").join(points, "player_id", "left")
    return rows.groupBy("overall_pick").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("games") > 0).alias("played"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("games", "seconds", "points")],
    )
