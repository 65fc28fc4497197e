"""Predicting games: what was known before each one, and a model of home wins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.operators.tables import build_lineups, game_type, is_competitive, latest_landing
from courtflow.session import stored

FEATURES = ("record", "rest", "missing")


def build_game_logs(schedule: DataFrame, game_logs: DataFrame) -> DataFrame:
    """Two rows per final game, home and away: the result, and what was known before it.

    Wins, losses and rest come from the team's games of the season on earlier
    dates only, so a later result never changes them.  ``missing_players`` counts
    those who played on the team's last date but not in this game.  A team's
    games are first merged by date; windows then hold one team's season.
    """
    finals = latest_landing(schedule.where(is_competitive(F.col("game_id"), F.col("game_status")))).where("game_status = 3")

    def side(own: str, other: str) -> Column:
        return F.struct(
            F.lit(own == "home_team").alias("is_home"),
            F.col(own)["team_id"].cast("int").alias("team_id"),
            F.col(other)["team_id"].cast("int").alias("opponent_id"),
            F.col(own)["score"].cast("smallint").alias("points"),
            F.col(other)["score"].cast("smallint").alias("opp_points"),
        )

    sides = finals.select(
        "game_id",
        F.to_date("game_date").alias("date"),
        F.col("season").cast("smallint").alias("season"),
        game_type(F.col("game_id")).alias("game_type"),
        F.inline(F.array(side("home_team", "away_team"), side("away_team", "home_team"))),
    ).withColumn("won", F.when(F.col("points") != F.col("opp_points"), F.col("points") > F.col("opp_points")))
    lineups = build_lineups(game_logs, team_id_offset=0, dedupe=False).where("seconds > 0")
    played = lineups.groupBy("game_id", "team_id").agg(F.collect_set("player_id").alias("players"))
    rows = sides.join(played, ["game_id", "team_id"], "left")

    team = ["season", "team_id"]
    dates = rows.where(F.col("team_id").isNotNull()).groupBy(*team, "date").agg(
        F.count_if("won").alias("wins"),
        F.count_if(~F.col("won")).alias("losses"),
        F.array_distinct(F.flatten(F.collect_list("players"))).alias("on_date"),
    )
    season = Window.partitionBy(*team).orderBy("date")
    earlier = season.rowsBetween(Window.unboundedPreceding, -1)
    history = dates.select(
        *team,
        "date",
        F.sum("wins").over(earlier).alias("wins_before"),
        F.sum("losses").over(earlier).alias("losses_before"),
        F.datediff("date", F.lag("date").over(season)).alias("rest_days"),
        F.lag("on_date").over(season).alias("last_players"),
    )
    known = F.col("players").isNotNull() & (F.size("last_players") > 0)
    return rows.join(history, [*team, "date"], "left").select(
        "game_id",
        "is_home",
        "season",
        "game_type",
        "team_id",
        "opponent_id",
        "points",
        "opp_points",
        "won",
        F.coalesce("wins_before", F.lit(0)).alias("wins_before"),
        F.coalesce("losses_before", F.lit(0)).alias("losses_before"),
        "rest_days",
        F.when(known, F.size(F.array_except("last_players", "players"))).cast("long").alias("missing_players"),
    )


def game_features(game_logs: DataFrame) -> DataFrame:
    """One row per game: its season, ``home_won``, and the home team's features less the away team's."""
    games = F.col("wins_before") + F.col("losses_before")
    of_team = {
        "record": F.when(games > 0, F.col("wins_before") / games).otherwise(0.5),
        "rest": F.least(F.coalesce("rest_days", F.lit(7)), F.lit(7)).cast("double"),
        "missing": F.coalesce("missing_players", F.lit(0)).cast("double"),
    }
    sign = F.when(F.col("is_home"), 1.0).otherwise(-1.0)
    return game_logs.groupBy("game_id", "season").agg(
        F.max(F.when(F.col("is_home"), F.col("won"))).alias("home_won"),
        *[F.sum(sign * of_team[name]).alias(name) for name in FEATURES],
    )


def scored(weights: np.ndarray, features: tuple[str, ...]) -> Column:
    """Intercept and weighted features."""
    return sum((F.col(f) * float(w) for f, w in zip(features, weights[1:], strict=True)), F.lit(float(weights[0])))


def fit_logistic(
    rows: DataFrame, label: str, features: tuple[str, ...], penalty: float, precision: float = 1e-12, rounds: int = 100
) -> np.ndarray:
    """Intercept and weights with the least mean log loss plus ``penalty`` times the squared weights.

    Newton's method.  A round is one aggregation of the slopes and curvatures, a
    handful of sums however many rows there are.  A step that does not lower
    the loss is halved.  Without rows all weights are 0; if all labels are alike,
    the intercept is infinite.
    """
    columns = [F.lit(1.0), *map(F.col, features)]
    size = len(columns)
    n, hits = rows.agg(F.count(label), F.count_if(label)).first()
    weights = np.zeros(size)
    if hits in (0, n):
        weights[0] = 0.0 if not n else np.inf if hits else -np.inf
        return weights
    fined = np.array([0.0] + [penalty] * (size - 1))
    hit, best, step = F.col(label).cast("double"), np.inf, np.zeros(size)
    for _ in range(rounds):
        at = scored(weights + step, features)
        chance = 1 / (1 + F.exp(-at))
        loss = F.log1p(F.exp(-F.abs(at))) + F.greatest(at, F.lit(0.0)) - hit * at
        slopes = [F.avg((chance - hit) * c) for c in columns]
        curves = [F.avg(chance * (1 - chance) * a * b) for a in columns for b in columns]
        mean, *sums = rows.agg(F.avg(loss), *slopes, *curves).first()
        total = mean + fined @ (weights + step) ** 2
        if total > best + 1e-15:
            step /= 2
            continue
        weights, best = weights + step, total
        slope = np.array(sums[:size]) + 2 * fined * weights
        if abs(slope).max() < precision:
            break
        step = -np.linalg.solve(np.array(sums[size:]).reshape(size, size) + np.diag(2 * fined), slope)
    return weights


def predict_games(game_logs: DataFrame, penalty: float = 0.005) -> DataFrame:
    """The chance of a home win for every game, learned on all seasons but the latest.

    ``held_out`` marks the latest season, whose results the model never sees.
    """
    rows = stored(game_features(game_logs))
    latest = F.lit(rows.agg(F.max("season")).first()[0])
    held_out = F.coalesce(F.col("season") == latest, F.lit(False))
    weights = fit_logistic(rows.where(~held_out & F.col("home_won").isNotNull()), "home_won", FEATURES, penalty)
    if np.isinf(weights[0]):
        chance = F.lit(float(weights[0] > 0))
    else:
        chance = 1 / (1 + F.exp(-scored(weights, FEATURES)))
    return rows.select("game_id", "season", held_out.alias("held_out"), "home_won", chance.alias("home_win_chance"))


def held_out_loss(predictions: DataFrame) -> float | None:
    """The mean log loss over the held-out games with a winner; None without any."""
    given = F.when(F.col("home_won"), F.col("home_win_chance")).otherwise(1 - F.col("home_win_chance"))
    judged = predictions.where(F.col("held_out") & F.col("home_won").isNotNull())
    return judged.agg(F.avg(-F.log(F.greatest(given, F.lit(1e-300))))).first()[0]
