"""Shots that follow a make or a miss."""

from __future__ import annotations

import os

import re
from collections import Counter, defaultdict

import pytest

from courtflow.operators.shooting import next_shot_rates, shot_action_names
from courtflow.plans import jobs


def test_next_shot_rates(spark):
    # Plays made up for this test; position 10000 follows 9999.
    events = [
        (0, 1, "a", "FG Make"),
        (1, 2, "x", "FG Miss"),
        (2, 1, "a", "FT Make"),  # free throws do not count
        (3, 1, "a", "FG Miss"),
        (4, 1, None, "FG Make"),  # nobody's shot
        (9999, 1, "b", "FG Make"),
        (10000, 1, "a", "FG Make"),
    ]
    rows = [(f"g1{n:04}", "g1", team, player, name) for n, team, player, name in events]
    rows.append(("g20000", "g2", 1, "a", "FG Make"))  # another game: follows nothing
    plays = spark.createDataFrame(rows, "play_id string, game_id string, team_id int, player_id string, event_name string")
    got = {(r.player_id, r.result): tuple(r)[2:] for r in next_shot_rates(plays).collect()}
    assert got == {
        ("a", "make"): (3, 1, 1, 1, 0, 1.0, 0.0),
        ("a", "miss"): (1, 1, 0, 1, 1, 0.0, 1.0),
        ("b", "make"): (1, 1, 0, 0, 0, 0.0, None),
        ("x", "miss"): (1, 0, 0, 0, 0, None, None),
    }


def test_next_shot_rates_against_a_plain_loop(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plays = jobs.plays.build_plays(jobs.Feeds(spark, folder).rotation_plays)
    games: dict[str, list] = {}
    for r in plays.where("event_name in ('FG Make', 'FG Miss')").collect():
        if r.player_id is not None and r.team_id is not None:
            games.setdefault(r.game_id, []).append((int(r.play_id[len(r.game_id):]), r.team_id, r.player_id, r.event_name == "FG Make"))
    expected: dict[tuple, list[int]] = {}
    for shots in games.values():
        shots.sort()
        for i, (_, team, player, made) in enumerate(shots):
            team_next = next((s for s in shots[i + 1 :] if s[1] == team), None)
            own_next = next((s for s in shots[i + 1 :] if s[2] == player), None)
            took = team_next is not None and team_next[2] == player
            counts = 1, team_next is not None, took, own_next is not None, own_next is not None and own_next[3]
            total = expected.setdefault((player, "make" if made else "miss"), [0] * 5)
            total[:] = [a + b for a, b in zip(total, counts, strict=True)]
    got = {(r.player_id, r.result): list(r)[2:7] for r in jobs.run_next_shot_rates(spark, folder).collect()}
    assert got == expected and got


def plain_name(text):
    """Distance and name in the text of a shot."""
    at = re.search(r"(\d+)'([^(]*)", text, re.ASCII)
    if not at:
        return None, None
    return int(at[1]), at[2].strip(" ").removeprefix("3PT").strip(" ") or None


def test_action_names(spark):
    # Texts made up for this test.
    texts = ["Lonka 26' 3PT Jump Shot (3 PTS)", "Lonka 26' 3PT Jump Shot (6 PTS)", "Venri 4' Tip Shot", "Venri 5'  (2 PTS)", "Dunk"]
    rows = [(7, 1, t, "") for t in texts] + [(7, 1, texts[2], "")]  # an exact repeat
    rows += [(8, 1, "", "b 1' B"), (8, 1, None, "a 1' A"), (9, 1, "x", None), (9, 2, "x 1' Y", None)]
    schema = "eventmsgactiontype int, eventmsgtype int, homedescription string, visitordescription string"
    table = spark.createDataFrame(rows, schema).selectExpr("*", "cast(null as string) as neutraldescription")
    assert sorted(map(tuple, shot_action_names(table).collect())) == [(7, "Jump Shot", 5, 2), (8, "A", 2, 1), (9, None, 1, 0)]


def test_action_names_of_the_feed(spark, sf01):
    raw = {tuple(r): r for r in jobs.Feeds(spark, sf01).plays.where("eventmsgtype = 1").collect()}
    names, shots = defaultdict(Counter), Counter()
    for r in raw.values():
        shots[r.eventmsgactiontype] += 1
        names[r.eventmsgactiontype][plain_name(r.homedescription or r.visitordescription or r.neutraldescription or "")[1]] += 1
    expected = []
    for code, counts in names.items():
        counts.pop(None, None)
        best = min(((-n, name) for name, n in counts.items()), default=(0, None))
        expected.append((code, best[1], shots[code], -best[0]))
    assert sorted(map(tuple, jobs.run_shot_action_names(spark, sf01).collect())) == sorted(expected)


def test_shot_making(spark, sf01):
    events = jobs.plays.split_events(jobs.Feeds(spark, sf01).rotation_plays)
    texts = {(r.game_id, r.row_pos, r.sub_pos): r for r in events.collect()}
    owners = {tuple(r)[:3]: r.player_id for r in jobs.plays.attribute_events(events).collect()}
    taken, kinds = defaultdict(list), defaultdict(list)
    for r in jobs.plays.classify_shots(events).collect():
        key = tuple(r)[:3]
        if r.event_name.startswith("FG") and owners[key]:
            kind = (r.event_value, *plain_name(texts[key].text))
            points = r.event_value if r.event_name == "FG Make" else 0
            kinds[kind].append(points)
            taken[owners[key]].append((points, kind))
    got = {r.player_id: r for r in jobs.run_shot_making(spark, sf01).collect()}
    assert got.keys() == taken.keys() and got
    for player, shots in taken.items():
        expected = sum(sum(kinds[kind]) / len(kinds[kind]) for _, kind in shots)
        assert (got[player].shots, got[player].points) == (len(shots), sum(points for points, _ in shots))
        assert got[player].expected_points == pytest.approx(expected)
