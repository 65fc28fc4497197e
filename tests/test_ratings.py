"""Ratings of players against a direct solution."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from courtflow.operators.on_court import players_on_court
from courtflow.operators.ratings import adjusted_plus_minus
from courtflow.plans import jobs
from courtflow.session import stored

PLAYS = """play_id string, game_id string, period string, team_id int, player_id string,
    event_name string, event_value smallint, event_detail string, possession smallint"""


def direct(plays, courts, penalty):
    """The least squares solution over the rows of all pairings at once."""
    pairings = defaultdict(lambda: [0, 0])
    for p in plays:
        own, others = courts[p.play_id]
        if own and others:
            sums = pairings[p.game_id, p.team_id, own, others]
            sums[0] += p.possession or 0
            sums[1] += (p.event_value or 0) if p.event_name in ("FG Make", "FT Make") else 0
    pairings = {key: sums for key, sums in pairings.items() if sums[0]}
    players = sorted({q for _, _, own, others in pairings for q in f"{own},{others}".split(",")})
    rows, targets, seen = [], [], defaultdict(int)
    for (_, _, own, others), (n, points) in pairings.items():
        row = np.zeros(len(players) + 1)
        row[-1] = 1
        for side, sign in ((own, 1), (others, -1)):
            for q in side.split(","):
                row[players.index(q)] += sign
        for q in {*own.split(","), *others.split(",")}:
            seen[q] += n
        rows.append(row * n**0.5)
        targets.append(points / n * n**0.5)
    a, y = np.array(rows), np.array(targets)
    values = np.linalg.solve(a.T @ a + np.diag([penalty] * len(players) + [0]), a.T @ y)
    return {q: (seen[q], 100 * value) for q, value in zip(players, values, strict=False)}


def check(spark, plays, penalty):
    courts = {r.play_id: (r.players, r.opp_players) for r in players_on_court(plays).collect()}
    expected = direct(plays.collect(), courts, penalty)
    got = {r.player_id: (r.possessions, r.rating) for r in adjusted_plus_minus(plays, penalty).collect()}
    assert got.keys() == expected.keys() and got
    for player, (possessions, rating) in expected.items():
        assert got[player] == (possessions, pytest.approx(rating, rel=1e-6, abs=1e-6))


def test_small_league(spark):
    # Plays made up for this test.  "b" also appears for the other team, as faulty feeds do.
    events = [(1, "a", "FG Make", 2, None, 1), (2, "x", "FG Make", 3, None, 1), (1, "b", "FG Miss", 2, None, 1),
              (2, "y", "Turnover", 1, None, 1), (1, "a", "Substitution", 1, "c", 0), (1, "c", "FT Make", 1, None, 0),
              (1, "c", "FG Make", 2, None, 1), (2, "b", "FG Miss", 2, None, 1), (2, None, "Timeout", 1, None, 0)]
    rows = [(f"g{g}{n:04}", f"g{g}", "1", *e) for g in range(2) for n, e in enumerate(events)]
    check(spark, spark.createDataFrame(rows, PLAYS), penalty=3.0)


def test_feed_plays(spark, sf001):
    plays = stored(jobs.plays.build_plays(jobs.Feeds(spark, sf001).rotation_plays))
    check(spark, plays, penalty=1000.0)


def test_no_plays(spark):
    assert adjusted_plus_minus(spark.createDataFrame([], PLAYS)).collect() == []
