"""Players on court from substitutions."""

from __future__ import annotations

import os

from courtflow.operators.on_court import players_on_court
from courtflow.plans import jobs


def test_players_on_court(spark):
    # Plays made up for this test.
    events = [
        ("1", None, None, "Period Start", None),
        ("1", 1, "a", "FG Make", None),
        ("1", 1, "a", "Substitution", "b"),
        ("1", 2, "x", "FG Miss", None),
        ("1", 1, "c", "Foul", "Technical"),  # on the bench
        ("1", 1, "b", "Substitution", "a"),
        ("2", 1, "b", "FG Miss", None),  # a new period stands alone
        ("2", 1, None, "Timeout", None),
    ]
    rows = [(f"g1{n:04}", "g1", *e) for n, e in enumerate(events)]
    schema = "play_id string, game_id string, period string, team_id int, player_id string, event_name string, event_detail string"
    got = [tuple(r)[2:] for r in players_on_court(spark.createDataFrame(rows, schema)).orderBy("play_id").collect()]
    assert got == [
        (None, None), ("a", "x"), ("b", "x"), ("x", "b"), ("b", "x"), ("a", "x"), ("b", None), ("b", None),
    ]


def _names(play):
    """Who a play names, with whether they come in."""
    bench = play.event_name in ("Ejection", "Taunting") or (play.event_name, play.event_detail) == ("Foul", "Technical")
    if play.player_id is None or play.team_id is None or bench:
        return []
    named = [(play.player_id, False)]
    if play.event_name == "Substitution":
        named.append((play.event_detail, True))
    return [((play.team_id, who), enters) for who, enters in named if who not in (None, "0")]


def test_against_a_plain_replay(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plays = jobs.plays.build_plays(jobs.Feeds(spark, folder).rotation_plays).collect()
    periods: dict[tuple, list] = {}
    for play in sorted(plays, key=lambda r: (r.game_id, int(r.play_id[len(r.game_id):]))):
        periods.setdefault((play.game_id, play.period), []).append(play)
    expected, points = {}, {}
    for period in periods.values():
        first: dict[tuple, bool] = {}
        for play in period:
            for who, enters in _names(play):
                first.setdefault(who, enters)
        court = {who for who, enters in first.items() if not enters}
        for play in period:
            if play.event_name == "Substitution":
                for who, enters in _names(play):
                    (court.add if enters else court.discard)(who)
            makes = play.event_name in ("FG Make", "FT Make") and play.team_id is not None
            for team, player in court:
                totals = points.setdefault((play.game_id, team, player), [0, 0])
                totals[team != play.team_id] += (play.event_value or 0) if makes else 0
            own = ",".join(sorted({p for t, p in court if t == play.team_id})) or None
            others = ",".join(sorted({p for t, p in court if t != play.team_id})) or None
            expected[play.play_id] = (own, others) if play.team_id is not None else (None, None)
    got = {r.play_id: (r.players, r.opp_players) for r in jobs.run_load_plays_players(spark, folder).collect()}
    assert got == expected and got
    sums = {(r.game_id, r.team_id, r.player_id): list(r)[3:] for r in jobs.run_player_plus_minus(spark, folder).collect()}
    assert sums == {key: [a, b, a - b] for key, (a, b) in points.items()}
