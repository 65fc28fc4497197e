"""Audits and statistics over the warehouse tables.

Every audit reduces its largest input before joining: plays are aggregated
per game (or per game and team) first, so a join only ever sees one row per
game, and the partial (map-side) aggregation keeps a hot player or team from
overloading a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.operators.relational import distinct_keys, filter_in

STAT_COLUMNS = (
    "fgm",
    "fga",
    "tpm",
    "tpa",
    "ftm",
    "fta",
    "oreb",
    "dreb",
    "reb",
    "ast",
    "stl",
    "blk",
    "tov",
    "pf",
)


def _stat_aggregates() -> list[Column]:
    name = F.col("event_name")
    three = F.col("event_value") == 3
    fg = name.startswith("FG")
    counts = {
        "fgm": name == "FG Make",
        "fga": fg,
        "tpm": (name == "FG Make") & three,
        "tpa": fg & three,
        "ftm": name == "FT Make",
        "fta": name.startswith("FT"),
        "oreb": name == "Offensive Rebound",
        "dreb": name == "Defensive Rebound",
        "reb": name.endswith("Rebound"),
        "ast": name == "Assist",
        "stl": name == "Steal",
        "blk": name == "Block",
        "tov": name == "Turnover",
        "pf": name.endswith("Foul"),
    }
    aggs = [F.count_if(F.coalesce(counts[c], F.lit(False))).alias(c) for c in STAT_COLUMNS]
    # NULL, not 0, when there are no makes.
    aggs.append(F.sum(F.when(name.endswith("Make"), F.col("event_value"))).cast("bigint").alias("pts"))
    return aggs


def box_score(plays: DataFrame, game_ids=None) -> DataFrame:
    """Fifteen counting statistics per player and game.

    Plays without a player (team rebounds, team fouls) are left out.
    ``game_ids`` optionally restricts the games (a list or a DataFrame).
    """
    src = filter_in(plays, "game_id", game_ids) if game_ids is not None else plays
    return (
        src.where(F.col("player_id").isNotNull())
        .groupBy("game_id", "team_id", "player_id")
        .agg(*_stat_aggregates())
    )


def team_box_score(plays: DataFrame) -> DataFrame:
    """Team totals per game over all of a team's plays, team events included."""
    return plays.where(F.col("team_id").isNotNull()).groupBy("game_id", "team_id").agg(*_stat_aggregates())


def season_player_totals(box: DataFrame, games: DataFrame) -> DataFrame:
    """Season totals and games played per player and game type.

    Box rows are first merged per game and player (a player listed under
    both teams of a game played one game); box scores come partitioned by
    game, so this needs no shuffle, and afterwards each row is one game, so
    games played is a plain count rather than a distinct count.  The season
    grouping is then a single exchange with map-side combining.
    """
    summed = [c for c in STAT_COLUMNS if c not in ("oreb", "dreb")]
    per_game = box.groupBy("game_id", "player_id").agg(
        *[F.sum(c).alias(c) for c in summed],
        F.sum(F.coalesce(F.col("pts"), F.lit(0))).alias("pts"),
    )
    g = games.select("game_id", "season", "game_type")
    return (
        per_game.join(g, "game_id", "inner")
        .groupBy("season", "game_type", "player_id")
        .agg(
            F.count(F.lit(1)).alias("games"),
            *[F.sum(c).cast("bigint").alias(c) for c in summed],
            F.sum("pts").cast("bigint").alias("pts"),
        )
    )


def player_season_minutes(lineups: DataFrame, games: DataFrame) -> DataFrame:
    """Games, seconds played and rows without seconds per player, season and game type.

    ``lineups`` holds one row per player and game (as stored).  Lineup rows
    of games not in ``games`` are left out.  The season grouping is combined
    map-side, so a player in a large share of the games costs no more than
    any other.
    """
    g = games.select("game_id", "season", "game_type")
    return (
        lineups.join(g, "game_id", "inner")
        .groupBy("season", "game_type", "player_id")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum("seconds").cast("bigint").alias("seconds"),
            F.count_if(F.col("seconds").isNull()).alias("null_seconds"),
        )
    )


def team_possessions(plays: DataFrame) -> DataFrame:
    """Possessions ended and plays per team and game."""
    return (
        plays.where(F.col("team_id").isNotNull())
        .groupBy("game_id", "team_id")
        .agg(
            F.coalesce(F.sum("possession"), F.lit(0)).cast("bigint").alias("possessions"),
            F.count(F.lit(1)).alias("plays"),
        )
    )


def score_mismatches(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Team-games whose summed made shots differ from the official score.

    Teams that are neither home nor away, and teams with no makes, are not
    reported.
    """
    made = (
        plays.where(F.col("event_name").contains("Make"))
        .groupBy("game_id", "team_id")
        .agg(F.sum("event_value").cast("bigint").alias("plays_score"))
    )
    g = games.select("game_id", "home_team_id", "home_score", "away_team_id", "away_score")
    official = (
        F.when(F.col("team_id") == F.col("home_team_id"), F.col("home_score"))
        .when(F.col("team_id") == F.col("away_team_id"), F.col("away_score"))
        .cast("smallint")
    )
    return (
        made.join(g, "game_id", "inner")
        .select("game_id", "team_id", official.alias("games_score"), "plays_score")
        .where(F.col("games_score") != F.col("plays_score"))
    )


def unclassified_events(plays: DataFrame, games: DataFrame, season: int = 2005) -> DataFrame:
    """A season's plays with a team and a player but no event name."""
    season_games = games.where(F.col("season") == season).select("game_id")
    return (
        plays.where((F.col("event_name") == "") & F.col("team_id").isNotNull() & F.col("player_id").isNotNull())
        .join(season_games, "game_id", "left_semi")
        .select("play_id", "game_id", "team_id", "player_id")
    )


def _count_games(games: DataFrame) -> DataFrame:
    return (
        games.groupBy("season", "game_type")
        .agg(F.count_distinct("game_id").alias("games"))
        .orderBy("season", "game_type")
    )


def game_counts(games: DataFrame) -> DataFrame:
    """Distinct games per season and game type, sorted."""
    return _count_games(games)


def lineup_coverage(games: DataFrame, lineups: DataFrame) -> DataFrame:
    """Distinct games per season and type that have lineups."""
    return _count_games(games.join(lineups.select("game_id").distinct(), "game_id", "left_semi"))


def playoff_coverage(games: DataFrame, playoffs: DataFrame) -> DataFrame:
    """Distinct games per season and type whose series is in the playoffs table."""
    return _count_games(games.join(playoffs.select("series_id"), "series_id", "left_semi"))


def play_coverage(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Per season and type: all games and games with plays."""
    played = plays.select("game_id").distinct().withColumn("has_plays", F.lit(True))
    return (
        games.join(played, "game_id", "left")
        .groupBy("season", "game_type")
        .agg(
            F.count_distinct("game_id").alias("games_games"),
            F.count_distinct(F.when(F.col("has_plays"), F.col("game_id"))).alias("plays_games"),
        )
        .orderBy("season", "game_type")
    )


def distinct_game_seasons(games: DataFrame, game_types=None) -> DataFrame:
    """Distinct seasons that have a game of one of ``game_types`` (all when None)."""
    return distinct_keys(games, "season", "game_type" if game_types is not None else None, game_types)


def winners(games: DataFrame) -> DataFrame:
    """Each game's winning and losing team (NULL for a tie)."""
    home_won = F.col("home_score") > F.col("away_score")
    away_won = F.col("away_score") > F.col("home_score")
    return games.withColumn(
        "winner_id", F.when(home_won, F.col("home_team_id")).when(away_won, F.col("away_team_id"))
    ).withColumn("loser_id", F.when(home_won, F.col("away_team_id")).when(away_won, F.col("home_team_id")))


def standings_record_mismatches(games: DataFrame, standings: DataFrame) -> DataFrame:
    """Team-seasons whose regular-season record in games differs from standings.

    ``games`` must hold final regular-season games only.  Each game gives a
    win row and a loss row; equal scores give neither.
    """
    w = winners(games)
    results = w.select(
        "season",
        F.explode(
            F.array(
                F.struct(F.col("winner_id").alias("team_id"), F.lit(1).alias("win"), F.lit(0).alias("loss")),
                F.struct(F.col("loser_id").alias("team_id"), F.lit(0).alias("win"), F.lit(1).alias("loss")),
            )
        ).alias("r"),
    ).where(F.col("r.team_id").isNotNull())
    record = results.groupBy(F.col("season").cast("smallint").alias("season"), F.col("r.team_id").alias("team_id")).agg(
        F.sum("r.win").cast("bigint").alias("game_wins"), F.sum("r.loss").cast("bigint").alias("game_losses")
    )
    joined = standings.join(record, ["season", "team_id"], "left").select(
        "team_season_id",
        "wins",
        "losses",
        F.coalesce(F.col("game_wins"), F.lit(0)).cast("bigint").alias("game_wins"),
        F.coalesce(F.col("game_losses"), F.lit(0)).cast("bigint").alias("game_losses"),
    )
    differs = ~F.col("wins").eqNullSafe(F.col("game_wins")) | ~F.col("losses").eqNullSafe(F.col("game_losses"))
    return joined.where(differs)


def team_season_records(games: DataFrame) -> DataFrame:
    """Games, wins and losses per team, season and game type, split home and away.

    ``games`` should hold final games.  Each game gives one row for the home
    team and one for the away team; a tie counts as a game for both and a
    win or loss for neither.  The grouping is combined map-side, so a team
    that plays a large share of the games costs no more than any other.
    """
    home_won = F.col("home_score") > F.col("away_score")
    away_won = F.col("away_score") > F.col("home_score")

    def side(team: str, at_home: bool, won: Column, lost: Column) -> Column:
        return F.struct(
            F.col(team).alias("team_id"),
            F.lit(at_home).alias("at_home"),
            F.coalesce(won, F.lit(False)).alias("won"),
            F.coalesce(lost, F.lit(False)).alias("lost"),
        )

    sides = games.select(
        "season",
        "game_type",
        F.inline(F.array(side("home_team_id", True, home_won, away_won), side("away_team_id", False, away_won, home_won))),
    ).where(F.col("team_id").isNotNull())
    h, a = F.col("at_home"), ~F.col("at_home")
    return sides.groupBy("season", "game_type", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("won")).alias("wins"),
        F.count_if(F.col("lost")).alias("losses"),
        F.count_if(h & F.col("won")).alias("home_wins"),
        F.count_if(h & F.col("lost")).alias("home_losses"),
        F.count_if(a & F.col("won")).alias("away_wins"),
        F.count_if(a & F.col("lost")).alias("away_losses"),
    )


def series_results(playoffs: DataFrame, games: DataFrame) -> DataFrame:
    """Games played and won by each side of every playoff series."""
    g = winners(games.where(F.col("series_id").isNotNull())).select("series_id", "game_id", "winner_id")
    per_series = g.groupBy("series_id", "winner_id").agg(F.count(F.lit(1)).alias("n"))
    sides = ["series_id", "higher_seed_team_id", "lower_seed_team_id"]
    joined = playoffs.select(*sides).join(per_series, "series_id", "left")

    return (
        joined.groupBy(*sides)
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("games"),
            F.sum(F.when(F.col("winner_id") == F.col("higher_seed_team_id"), F.col("n")).otherwise(0)).alias("hw"),
            F.sum(F.when(F.col("winner_id") == F.col("lower_seed_team_id"), F.col("n")).otherwise(0)).alias("lw"),
        )
        .select(
            "series_id",
            "games",
            F.when(F.col("higher_seed_team_id").isNotNull(), F.col("hw")).cast("bigint").alias("higher_wins"),
            F.when(F.col("lower_seed_team_id").isNotNull(), F.col("lw")).cast("bigint").alias("lower_wins"),
        )
    )


def team_minutes_audit(lineups: DataFrame) -> DataFrame:
    """Players, seconds and missing-seconds rows per team and game."""
    return lineups.groupBy("game_id", "team_id").agg(
        F.count_distinct("player_id").alias("players"),
        F.sum("seconds").cast("bigint").alias("seconds"),
        F.count_if(F.col("seconds").isNull()).alias("null_seconds"),
    )


def orphan_play_games(raw_plays: DataFrame, games: DataFrame) -> DataFrame:
    """Games with play-by-play rows but no row in games, with their raw row count."""
    counts = raw_plays.groupBy("game_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    return counts.join(games.select("game_id"), "game_id", "left_anti")


def lineup_play_gaps(plays: DataFrame, lineups: DataFrame) -> DataFrame:
    """(game, player) pairs with plays but no lineup row, with the play count."""
    counts = (
        plays.where(F.col("player_id").isNotNull())
        .groupBy("game_id", "player_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return counts.join(lineups.select("game_id", "player_id"), ["game_id", "player_id"], "left_anti")


REPLAY_COMPARED = (
    "period",
    "pctimestring",
    "score",
    "eventmsgactiontype",
    "homedescription",
    "visitordescription",
    "neutraldescription",
    "player1_id",
    "player1_team_id",
    "player2_id",
    "player2_team_id",
    "player3_id",
    "player3_team_id",
)


def repeated_play_rows(raw_plays: DataFrame) -> DataFrame:
    """Raw play rows landed again, or replayed at the next position.

    ``landed_again``: a (game, position) that occurs more than once, with its
    number of copies.  ``replayed``: a row whose fields all equal (NULL equal
    to NULL) those of a row at the previous position of the same game.

    Raw rows are counted per distinct field variant, combined map-side, so copies
    of a game landed over and over collapse inside each task.  After the exchange
    by ``game_id`` one window over each game ordered by
    position gives every variant the copies at its position (a
    ``rangeBetween(0, 0)`` frame) and the variants one position back (a
    ``rangeBetween(-1, -1)`` frame, so only the few variants of a single
    position are held).  Both findings come out of that single pass.
    """
    keys = ["game_id", "row_pos", *REPLAY_COMPARED]
    counted = raw_plays.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).repartition("game_id")
    fields = F.struct(*REPLAY_COMPARED)
    by_pos = Window.partitionBy("game_id").orderBy("row_pos")
    windowed = counted.select(
        "game_id",
        "row_pos",
        F.sum("_n").over(by_pos.rangeBetween(0, 0)).alias("_copies"),
        F.array_contains(F.collect_set(fields).over(by_pos.rangeBetween(-1, -1)), fields).alias("_replayed"),
    )
    found = F.array(
        F.when(
            F.col("_copies") > 1,
            F.struct(F.lit("landed_again").alias("kind"), F.col("_copies").cast("bigint").alias("copies")),
        ),
        F.when(F.col("_replayed"), F.struct(F.lit("replayed").alias("kind"), F.lit(2).cast("bigint").alias("copies"))),
    )
    return (
        windowed.select("game_id", "row_pos", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("f"))
        .select("game_id", "row_pos", "f.kind", "f.copies")
        .distinct()
    )


def final_score_mismatches(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Games whose last carried play-by-play score differs from the official score.

    The carried score reads ``away - home``.  Unlike ``score_mismatches`` this
    also catches a team with no makes and scores that were typed into the
    feed rather than summed.  Only games present in both tables are checked.
    """
    last = plays.groupBy("game_id").agg(F.max_by("score", "play_id").alias("final_score"))
    parts = F.split(F.col("final_score"), " - ")
    parsed = last.select(
        "game_id",
        F.get(parts, 1).try_cast("int").alias("plays_home"),
        F.get(parts, 0).try_cast("int").alias("plays_away"),
    )
    g = games.select("game_id", "home_score", "away_score")
    differs = ~F.col("home_score").eqNullSafe(F.col("plays_home")) | ~F.col("away_score").eqNullSafe(F.col("plays_away"))
    return parsed.join(g, "game_id", "inner").where(differs).select(
        "game_id", "home_score", "away_score", "plays_home", "plays_away"
    )


def event_counts(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Events and games per season and event name: a coverage check of the classifier.

    A rising share of empty names in a season points at feed wording the text
    rules do not know yet.  Plays are first reduced to one row per game and
    event name, so the join with games sees a few dozen rows per game.
    """
    per_game = plays.groupBy("game_id", "event_name").agg(F.count(F.lit(1)).alias("n"))
    g = games.select("game_id", "season")
    return (
        per_game.join(g, "game_id", "inner")
        .groupBy("season", "event_name")
        .agg(F.sum("n").cast("bigint").alias("events"), F.count_distinct("game_id").alias("games"))
        .orderBy("season", "event_name")
    )


def player_lineup_minutes(plays: DataFrame, lineups: DataFrame) -> DataFrame:
    """Lineup rows with zero or NULL seconds for players who have plays in that game.

    The counterpart of ``lineup_play_gaps``: there the lineup row is missing,
    here it exists but says the player did not play.  Plays are counted per
    game and player before the join, and a lineup key logged twice (the same
    player under both teams) is reported once per lineup row.
    """
    counts = (
        plays.where(F.col("player_id").isNotNull())
        .groupBy("game_id", "player_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    idle = lineups.where(F.col("seconds").isNull() | (F.col("seconds") == 0)).select(
        "lineup_id", "game_id", "player_id", "team_id", "seconds"
    )
    return idle.join(counts, ["game_id", "player_id"], "inner").select(
        "lineup_id", "game_id", "player_id", "team_id", "seconds", "plays"
    )


def series_game_order(games: DataFrame) -> DataFrame:
    """Playoff games whose number within the series disagrees with their date order.

    Games are ordered within a series by start time (unknown times last),
    then by game id; ``date_order`` counts from 1.  A game with no number is
    reported too.  Games without a series are left out before the window, so
    every window partition is one series of a few games.
    """
    in_series = games.where(F.col("series_id").isNotNull()).select(
        "series_id", "game_id", "game_time", "series_game"
    )
    order = Window.partitionBy("series_id").orderBy(F.col("game_time").asc_nulls_last(), "game_id")
    ranked = in_series.withColumn("date_order", F.row_number().over(order).cast("smallint"))
    return ranked.where(~F.col("series_game").eqNullSafe(F.col("date_order"))).select(
        "series_id", "game_id", "game_time", "series_game", "date_order"
    )


def clock_seconds(clock: Column) -> Column:
    """Seconds left on an ``M:SS`` game clock; NULL when the text is not in that form."""
    parts = F.split(clock, ":")
    well_formed = clock.rlike(r"^\d{1,2}:\d{2}$")
    return F.when(well_formed, F.get(parts, 0).cast("int") * 60 + F.get(parts, 1).cast("int"))


def play_clock_regressions(plays: DataFrame) -> DataFrame:
    """Plays whose game clock is later than the previous play's within the same period.

    The clock counts down, so within a period it never goes up from one play
    to the next; where it does, events are out of order or a clock was typed
    wrong.  Plays are ordered by their position in the game (the digits after
    the game id in ``play_id``), and a clock that is not ``M:SS`` is not
    compared.  The window is one game, so no task holds more than a game's
    plays.
    """
    pos = F.substring(F.col("play_id"), F.length(F.col("game_id")) + 1, 10).cast("int")
    order = Window.partitionBy("game_id").orderBy(pos)
    prev = F.lag(F.struct(F.col("period").alias("period"), F.col("game_clock").alias("clock"))).over(order)
    steps = plays.select("play_id", "game_id", "period", "game_clock", prev.alias("_prev"))
    later = clock_seconds(F.col("game_clock")) > clock_seconds(F.col("_prev.clock"))
    return steps.where((F.col("_prev.period") == F.col("period")) & later).select(
        "play_id", "game_id", "period", "game_clock", F.col("_prev.clock").alias("previous_clock")
    )

