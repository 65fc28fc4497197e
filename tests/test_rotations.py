"""Groups of teammates, roles and draft outcomes against plain replays."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from courtflow.operators.on_court import court_spans, play_position, player_plus_minus
from courtflow.operators.rotations import lineup_combinations, lineup_roles
from courtflow.plans import jobs
from courtflow.session import stored


@pytest.fixture(scope="module")
def plays(spark, sf01):
    return stored(jobs.plays.build_plays(jobs.Feeds(spark, sf01).rotation_plays))


@pytest.fixture(scope="module")
def spans(plays):
    return {(r.game_id, r.period): r.spans for r in court_spans(plays).collect()}


def test_frequent_groups(plays, spans):
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for r in plays.select("*", play_position().alias("pos")).where("team_id is not null").collect():
        court = defaultdict(set)
        for s in spans.get((r.game_id, r.period), []):
            if s.start <= r.pos and (s.stop is None or r.pos < s.stop):
                court[s.team].add(s.player)
        points = (r.event_value or 0) if r.event_name in ("FG Make", "FT Make") else 0
        for team, players in court.items():
            side = 0 if team == r.team_id else 2
            for size in range(2, 6):
                for group in combinations(sorted(players), size):
                    sums[team, ",".join(group), size][side] += r.possession
                    sums[team, ",".join(group), size][side + 1] += points
    expected = sorted((*key, *totals) for key, totals in sums.items() if totals[0] >= 30)
    assert sorted(map(tuple, lineup_combinations(plays, least=30).collect())) == expected and expected


def test_roles(spark):
    # Minutes and plays made up for this test: "d" has minutes for the wrong team, "e" sat, "f" is seen without minutes.
    names = [(0, None, None, "Period Start", None), (1, 1, "a", "FG Make", None), (2, 1, "a", "Substitution", "b"),
             (3, 2, "d", "FG Miss", None), (4, 2, "d", "Substitution", "f")]
    schema = """play_id string, game_id string, period string, team_id int, player_id string, event_name string,
        event_detail string, event_value smallint"""
    plays = spark.createDataFrame([(f"g1{n:04}", "g1", "1", *e, 2) for n, *e in names], schema)
    minutes = [("g1", 1, "a", 60), ("g1", 1, "a", 90), ("g1", 1, "b", 0), ("g1", 1, "d", 30), ("g1", 1, "e", None),
               ("g1", 1, "c", 10), ("g2", 1, "a", 60), ("g2", 1, "b", 0)]
    lineups = spark.createDataFrame(minutes, "game_id string, team_id int, player_id string, seconds smallint")
    got = lineup_roles(lineups, plays, spark.createDataFrame([("g1",), ("g1",)], "game_id string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("g1", 1, "a", 90, True, "Starter"), ("g1", 1, "b", 0, True, "Bench"), ("g1", 1, "c", 10, False, "Bench"),
        ("g1", 1, "d", 30, False, "DNP"), ("g1", 1, "e", None, False, "DNP"), ("g1", 2, "d", None, True, "Starter"),
        ("g1", 2, "f", None, True, "Bench"), ("g2", 1, "a", 60, None, None), ("g2", 1, "b", 0, None, "DNP"),
    ], key=str)


def test_roles_of_the_feeds(spark, sf01, plays):
    f = jobs.Feeds(spark, sf01)
    rows = {tuple(r)[:3]: r for r in jobs.run_lineup_roles(spark, sf01).collect()}
    seen = {tuple(r)[:3] for r in player_plus_minus(plays).collect()}
    logged = {tuple(r) for r in jobs.tables.build_lineups(f.game_logs, 2001, 0).select("game_id", "team_id", "player_id").collect()}
    assert rows.keys() == seen | logged
    assert {key for key, r in rows.items() if r.on_court} == seen
    known = {r.game_id for r in f.rotation_plays.select("game_id").distinct().collect()}
    assert all((r.on_court is None) == (key[0] not in known) for key, r in rows.items())


def test_draft_outcomes(spark, sf01):
    picks = {(r.overall_pick, r.player_id) for r in jobs.repairs.keep_latest_pick(jobs.run_build_draft(spark, sf01)).collect()}
    played, seconds, points = defaultdict(set), defaultdict(int), defaultdict(int)
    for r in jobs.tables.build_lineups(jobs.Feeds(spark, sf01).game_logs).collect():
        seconds[r.player_id] += r.seconds or 0
        if r.seconds:
            played[r.player_id].add(r.game_id)
    for r in jobs.run_box_score(spark, sf01).where(F.col("pts").isNotNull()).collect():
        points[r.player_id] += r.pts
    expected = defaultdict(lambda: [0] * 5)
    for pick, player in picks:
        own = (1, player in played, len(played[player]) if player in played else 0, seconds[player], points[player])
        expected[pick] = [a + b for a, b in zip(expected[pick], own, strict=True)]
    got = {r.overall_pick: list(r)[1:] for r in jobs.run_draft_outcomes(spark, sf01).collect()}
    assert got == expected and got
