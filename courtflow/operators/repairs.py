"""Repairs of loaded tables: seed corrections, series inference and backfills.

The repairs are update-joins: they join a table with small dimensions
(standings and teams hold one row per team and season) and rewrite a few
columns where a match exists.  They return whole tables; the loaders write
the result back with a staged rewrite.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Known wrong playoff seeds: (season, team name, stored seed, correct seed).
DEFAULT_SEED_CORRECTIONS = ((2001, "Dallas Mavericks", 4, 5),)

CORRECTION_SCHEMA = "season smallint, team_name string, old_seed smallint, new_seed smallint"


def corrections_frame(spark: SparkSession, corrections: Iterable[tuple] = DEFAULT_SEED_CORRECTIONS) -> DataFrame:
    """The corrections as a DataFrame, one row per (season, team name, old seed)."""
    rows = [tuple(r) for r in corrections]
    df = spark.createDataFrame(rows, CORRECTION_SCHEMA)
    return df.groupBy("season", "team_name", "old_seed").agg(F.max("new_seed").alias("new_seed"))


def correct_seeds(standings: DataFrame, teams: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace a playoff seed where season, team name and old seed all match.

    ``corrections`` is a short hand-made list; it is broadcast, so the
    standings rows are never shuffled for it.
    """
    names = teams.select("team_season_id", "team_name")
    fix = F.broadcast(corrections)
    joined = standings.alias("s").join(names.alias("t"), "team_season_id", "left").join(
        fix.alias("c"),
        (F.col("s.season") == F.col("c.season"))
        & (F.col("t.team_name") == F.col("c.team_name"))
        & (F.col("s.playoff_seed") == F.col("c.old_seed")),
        "left",
    )
    seed = F.when(F.col("c.new_seed").isNotNull(), F.col("c.new_seed")).otherwise(F.col("s.playoff_seed"))
    return joined.select(
        *[F.col(f"s.{c}") for c in standings.columns if c != "playoff_seed"],
        seed.cast("smallint").alias("playoff_seed"),
    ).select(*standings.columns)


def _side_seeds(standings: DataFrame, teams: DataFrame, side: str) -> DataFrame:
    """Seed and conference of a team-season, named for the home or away side."""
    conf = teams.select("team_season_id", "conference")
    return standings.join(conf, "team_season_id", "inner").select(
        F.col("team_id").alias(f"{side}_team_id"),
        F.col("season").cast("smallint").alias("season"),
        F.col("playoff_seed").alias(f"{side}_seed"),
        F.col("conference").alias(f"{side}_conference"),
    )


def infer_series(games: DataFrame, standings: DataFrame, teams: DataFrame) -> DataFrame:
    """Round, bracket slot and series id for playoff games without a series.

    Only games whose two teams have standings and teams rows for the season
    are repaired.  Conferences differ: finals (round 4).  Seeds summing to 9:
    first round.  Seed pairs {1,8}-{4,5} and {2,7}-{3,6}: second round.
    Anything else: conference finals (round 3).
    """
    todo = games.where((F.col("game_type") == 2) & F.col("series_id").isNull()).select(
        "game_id", "season", "home_team_id", "away_team_id"
    )
    seeds = todo.join(_side_seeds(standings, teams, "home"), ["home_team_id", "season"], "inner").join(
        _side_seeds(standings, teams, "away"), ["away_team_id", "season"], "inner"
    )
    hs, as_ = F.col("home_seed"), F.col("away_seed")
    west = (F.col("home_conference") == "West").cast("int")

    def pair(a: tuple, b: tuple):
        return (hs.isin(*a) & as_.isin(*b)) | (hs.isin(*b) & as_.isin(*a))

    rnd = (
        F.when(F.col("home_conference") != F.col("away_conference"), 4)
        .when(hs + as_ == 9, 1)
        .when(pair((1, 8), (4, 5)) | pair((2, 7), (3, 6)), 2)
        .otherwise(3)
    )
    slot = (
        F.when(F.col("playoff_round") == 1, F.least(hs, as_) - 1 + west * 4)
        .when((F.col("playoff_round") == 2) & (hs.isin(1, 8) | as_.isin(1, 8)), west * 2)
        .when((F.col("playoff_round") == 2) & (hs.isin(2, 7) | as_.isin(2, 7)), 1 + west * 2)
        .when(F.col("playoff_round") == 3, west)
        .otherwise(0)
    )
    year = F.format_string("%02d", F.pmod(F.col("season") - 1, F.lit(100)))
    return (
        seeds.withColumn("playoff_round", rnd)
        .withColumn(
            "series_id",
            F.concat(F.lit("004"), year, F.lit("00"), F.col("playoff_round").cast("string"), slot.cast("string")),
        )
        .select(
            "game_id",
            F.col("season").cast("smallint").alias("season"),
            F.col("playoff_round").cast("smallint").alias("playoff_round"),
            "series_id",
        )
    )


def backfill_series_games(games: DataFrame, inferred: DataFrame) -> DataFrame:
    """Write inferred series ids back to games, numbering games within each series.

    Only repaired games are numbered, from 1, in ``game_id`` order.
    """
    numbered = inferred.select(
        "game_id",
        F.col("series_id").alias("new_series_id"),
        F.row_number().over(Window.partitionBy("series_id").orderBy("game_id")).alias("new_series_game"),
    )
    joined = games.join(numbered, "game_id", "left")
    hit = F.col("new_series_id").isNotNull()
    return joined.withColumn("series_id", F.when(hit, F.col("new_series_id")).otherwise(F.col("series_id"))).withColumn(
        "series_game",
        F.when(hit, F.col("new_series_game")).otherwise(F.col("series_game")).cast("smallint"),
    ).select(*games.columns)


def repair_games(games: DataFrame, standings: DataFrame, teams: DataFrame) -> DataFrame:
    """Games with missing playoff series inferred and numbered."""
    return backfill_series_games(games, infer_series(games, standings, teams))


def backfill_series_teams(playoffs: DataFrame, games: DataFrame, standings: DataFrame) -> DataFrame:
    """Fill a series' unknown teams and seeds from the home and away teams of its game 1.

    All four columns are replaced together, only where ``higher_seed_team_id``
    is NULL and a first game with standings for both teams exists.  When a
    series has several first games, the lowest ``game_id`` is used.
    """
    seed = standings.select(
        F.col("team_id"), F.col("season").cast("smallint").alias("season"), F.col("playoff_seed")
    )
    firsts = (
        games.where((F.col("game_type") == 2) & (F.col("series_game") == 1))
        .select("game_id", "series_id", "season", "home_team_id", "away_team_id")
        .join(seed.withColumnRenamed("team_id", "home_team_id").withColumnRenamed("playoff_seed", "home_seed"),
              ["home_team_id", "season"], "inner")
        .join(seed.withColumnRenamed("team_id", "away_team_id").withColumnRenamed("playoff_seed", "away_seed"),
              ["away_team_id", "season"], "inner")
    )
    first = firsts.groupBy("series_id").agg(
        F.min_by(F.struct("home_team_id", "home_seed", "away_team_id", "away_seed"), F.col("game_id")).alias("g")
    )
    joined = playoffs.join(first, "series_id", "left")
    fill = F.col("higher_seed_team_id").isNull() & F.col("g").isNotNull()

    def pick(new: str, old: str, t: str):
        return F.when(fill, F.col(f"g.{new}")).otherwise(F.col(old)).cast(t).alias(old)

    replaced = {
        "higher_seed_team_id": pick("home_team_id", "higher_seed_team_id", "int"),
        "higher_seed": pick("home_seed", "higher_seed", "smallint"),
        "lower_seed_team_id": pick("away_team_id", "lower_seed_team_id", "int"),
        "lower_seed": pick("away_seed", "lower_seed", "smallint"),
    }
    return joined.select(*[replaced.get(c, F.col(c)) for c in playoffs.columns])


def keep_latest_pick(draft: DataFrame) -> DataFrame:
    """Keep each player's picks from their latest draft season (ties all stay).

    The latest season is a per-player maximum (combined map-side, so a
    player with a great many rows costs no more than any other), joined back
    with NULL-safe equality: a NULL season is kept only when all of the
    player's seasons are NULL.
    """
    latest = draft.groupBy("player_id").agg(F.max("season").alias("_latest")).withColumnRenamed("player_id", "_player")
    joined = draft.join(latest, draft["player_id"].eqNullSafe(latest["_player"]), "inner")
    return joined.where(F.col("season").eqNullSafe(F.col("_latest"))).select(*draft.columns)
