"""Possessions and the chance of winning, against plain replays of the plays."""

from __future__ import annotations

from itertools import groupby

import pytest

from courtflow.operators.possessions import game_importance, play_chances, possession_log
from courtflow.plans import jobs
from courtflow.session import stored

SHOTS = ("FG Make", "FT Make")


@pytest.fixture(scope="module")
def plays(spark, sf01):
    return stored(jobs.plays.build_plays(jobs.Feeds(spark, sf01).rotation_plays))


@pytest.fixture(scope="module")
def games(plays):
    rows = sorted(plays.collect(), key=lambda r: (r.game_id, int(r.play_id[len(r.game_id) :])))
    return {game: list(own) for game, own in groupby(rows, key=lambda r: r.game_id)}


def test_possessions(plays, games):
    expected = []
    for game, rows in games.items():
        for period in {r.period for r in rows}:
            own = [r for r in rows if r.period == period]
            ball = [r for r in own if r.team_id and (r.possession == 1 or r.event_name in ("FT Make", "FT Miss"))]
            start = own[0].game_clock
            for n, (team, run) in enumerate(groupby(ball, key=lambda r: r.team_id), 1):
                run = list(run)
                points = sum(r.event_value for r in run if r.event_name in SHOTS)
                expected.append((game, period, n, team, start, run[-1].game_clock, run[-1].event_name, points))
                start = run[-1].game_clock
    assert sorted(map(tuple, possession_log(plays).collect())) == sorted(expected)


def least_squares(cell):
    """The rising chances of (lead, wins, plays) by the greatest of the least means around each lead."""
    def mean(a, b):
        return sum(c[1] for c in cell[a : b + 1]) / sum(c[2] for c in cell[a : b + 1])

    n = len(cell)
    return {cell[k][0]: max(min(mean(a, b) for b in range(k, n)) for a in range(k + 1)) for k in range(n)}


def test_chances_and_importance(plays, games):
    cells, ended = {}, {}
    for game, rows in games.items():
        leads = [int(r.score.split(" - ")[1]) - int(r.score.split(" - ")[0]) for r in rows]
        if leads[-1]:
            ended[game] = leads[-1] > 0, list(zip(rows, leads, strict=True))
            for r, lead in ended[game][1]:
                sums = cells.setdefault((r.period, r.game_clock.split(":")[0]), {}).setdefault(lead, [0, 0])
                sums[0] += leads[-1] > 0
                sums[1] += 1
    chances = {key: least_squares(sorted((lead, *s) for lead, s in cell.items())) for key, cell in cells.items()}
    got = {r.game_id: r for r in game_importance(play_chances(plays)).collect()}
    assert got.keys() == ended.keys() and got
    for game, (won, rows) in ended.items():
        own = [chances[r.period, r.game_clock.split(":")[0]][lead] for r, lead in rows]
        swings = [0.0, *(abs(b - a) for a, b in zip(own, own[1:], strict=False))]
        row = got[game]
        assert (row.home_won, row.plays) == (won, len(rows))
        assert (row.importance, row.largest_swing) == (pytest.approx(sum(swings)), pytest.approx(max(swings)))


def test_unreadable_scores_and_level_games(spark):
    # Plays made up for this test: the first game ends level, the second has scores that say nothing.
    rows = [("a0000", "a", "1", "12:00", "2 - 0"), ("a0001", "a", "1", "0:01", "2 - 2"), ("b0000", "b", "1", "11:59", "0 - 0"),
            ("b0001", "b", "1", "11:30", "TIE"), ("b0002", "b", "1", "11:10", "0 - 3"), ("b0003", "b", "1", None, None)]
    plays = spark.createDataFrame(rows, "play_id string, game_id string, period string, game_clock string, score string")
    assert [tuple(r) for r in game_importance(play_chances(plays)).collect()] == [("b", True, 2, 0.0, 0.0)]
    assert game_importance(play_chances(plays.limit(0))).collect() == []
