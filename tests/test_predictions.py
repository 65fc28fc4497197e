"""What was known before each game, and the model of home wins."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtflow.operators.predictions import FEATURES, fit_logistic, game_features, held_out_loss, predict_games
from courtflow.plans import jobs
from courtflow.sources.feeds import Feeds

LOGS = """game_id string, is_home boolean, season smallint, won boolean,
    wins_before bigint, losses_before bigint, rest_days int, missing_players bigint"""


def plain_game_logs(schedule, game_logs):
    """The rows of every final game, worked out game by game."""
    latest = {}
    for r in schedule:
        if r.game_id[:3] in ("002", "004", "005") and r.game_status in (2, 3):
            if r.game_id not in latest or r.landed_at > latest[r.game_id].landed_at:
                latest[r.game_id] = r
    played = {}
    for r in game_logs:
        if r.min is not None and int(r.min * 60) > 0 and int(r.season_year[:4]) >= 2000:
            played.setdefault((r.game_id, r.team_id), set()).add(r.player_id)
    sides = []
    for r in latest.values():
        if r.game_status == 3:
            for own, other in ((r.home_team, r.away_team), (r.away_team, r.home_team)):
                won = None if own.score == other.score else own.score > other.score
                sides.append((r, own, other, won, date.fromisoformat(r.game_date)))
    for r, own, other, won, day in sides:
        before = [s for s in sides if s[0].season == r.season and s[1].team_id == own.team_id and s[4] < day]
        last = max((s[4] for s in before), default=None)
        then = set().union(*[played.get((s[0].game_id, own.team_id), set()) for s in before if s[4] == last])
        now = played.get((r.game_id, own.team_id), set())
        yield (
            r.game_id, own is r.home_team, own.team_id, other.team_id, own.score, other.score, won,
            sum(s[3] is True for s in before), sum(s[3] is False for s in before),
            (day - last).days if last else None, len(then - now) if then and now else None,
        )


COLUMNS = ["game_id", "is_home", "team_id", "opponent_id", "points", "opp_points", "won",
           "wins_before", "losses_before", "rest_days", "missing_players"]


def test_game_logs_against_a_plain_replay(spark, sf01):
    f = Feeds(spark, sf01)
    expected = sorted(plain_game_logs(f.schedule.collect(), f.game_logs.collect()))
    got = jobs.run_build_game_logs(spark, sf01)
    assert sorted(tuple(r) for r in got.select(*COLUMNS).collect()) == expected


def test_later_results_change_no_earlier_row(spark, sf01):
    f = Feeds(spark, sf01)
    history = ["game_id", "is_home", "wins_before", "losses_before", "rest_days"]
    split = "2012-06-30"
    upset = F.when(F.col("game_date") > split, F.struct(F.col("home_team.team_id"), F.lit(999).alias("score")))
    changed = f.schedule.withColumn("home_team", F.coalesce(upset, "home_team"))
    before = [f.schedule.where(F.col("game_date") <= split).select("game_id").distinct()]
    rows = [
        sorted(jobs.predictions.build_game_logs(s, f.game_logs).join(before[0], "game_id", "left_semi").select(*history).collect(), key=str)
        for s in (f.schedule, changed)
    ]
    assert rows[0] == rows[1] and rows[0]


def test_slopes_vanish_at_the_weights(spark, sf01):
    rows = game_features(jobs.run_build_game_logs(spark, sf01)).where("home_won is not null").cache()
    weights = fit_logistic(rows, "home_won", FEATURES, 0.005)
    table = rows.toPandas()
    x = np.column_stack([np.ones(len(table)), table[list(FEATURES)]]).astype(float)
    chance = 1 / (1 + np.exp(-x @ weights))
    slope = x.T @ (chance - table["home_won"].astype(float)) / len(table) + 0.01 * np.array([0, *weights[1:]])
    assert abs(slope).max() < 1e-9 and abs(weights).max() > 0.01


def games(outcomes):
    """Games made up for this test: (season, home side won), the home team the stronger one."""
    for n, (season, won) in enumerate(outcomes):
        lost = None if won is None else not won
        yield (f"g{n}", True, season, won, 3 + n % 3, 1, 2, None)
        yield (f"g{n}", False, season, lost, n % 2, 4, None, 1)


def test_held_out_results_are_not_learned(spark):
    outcomes = [(2001, True), (2001, False), (2002, True), (2002, True), (2002, None), (2003, True), (2003, False)]
    turned = outcomes[:5] + [(2003, False), (2003, True)]
    first, second = (
        {r.game_id: r for r in predict_games(spark.createDataFrame(list(games(o)), LOGS)).collect()} for o in (outcomes, turned)
    )
    assert {g: r.home_win_chance for g, r in first.items()} == {g: r.home_win_chance for g, r in second.items()}
    assert [g for g, r in sorted(first.items()) if r.held_out] == ["g5", "g6"]
    loss = -(math.log(first["g5"].home_win_chance) + math.log(1 - first["g6"].home_win_chance)) / 2
    assert held_out_loss(spark.createDataFrame(list(first.values()))) == pytest.approx(loss)


@pytest.mark.parametrize(
    ("outcomes", "chance"), [([(2001, True), (2002, False)], 1.0), ([(2001, False), (2002, True)], 0.0), ([(2002, True)], 0.5)]
)
def test_one_sided_and_missing_training_games(spark, outcomes, chance):
    found = predict_games(spark.createDataFrame(list(games(outcomes)), LOGS)).collect()
    assert {r.home_win_chance for r in found} == {chance}
    assert predict_games(spark.createDataFrame([], LOGS)).collect() == []
