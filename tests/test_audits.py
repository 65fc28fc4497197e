"""Audits on small hand-written inputs, checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from courtflow.operators import audits

GAMES_SCHEMA = "series_id string, game_id string, game_time timestamp_ntz, series_game smallint"


def _t(day: int, hour: int = 20) -> dt.datetime:
    return dt.datetime(2019, 4, day, hour)


def _series_order_by_hand(rows):
    """Number each series' games by (time, unknown last; then id) and keep disagreements."""
    by_series: dict[str, list] = {}
    for r in rows:
        if r[0] is not None:
            by_series.setdefault(r[0], []).append(r)
    out = []
    for games in by_series.values():
        games.sort(key=lambda r: (r[2] is None, r[2] or dt.datetime.min, r[1]))
        for i, (sid, gid, t, num) in enumerate(games, start=1):
            if num != i:
                out.append((sid, gid, t, num, i))
    return sorted(out, key=repr)


def test_series_game_order(spark):
    rows = [
        # In order: nothing to report.
        ("004190010", "0041900101", _t(1), 1),
        ("004190010", "0041900102", _t(3), 2),
        # Numbers swapped against the dates.
        ("004190011", "0041900111", _t(2), 2),
        ("004190011", "0041900112", _t(4), 1),
        # Same start time: the game id decides; an unknown time comes last.
        ("004190012", "0041900122", _t(5), 1),
        ("004190012", "0041900121", _t(5), 2),
        ("004190012", "0041900120", None, 3),
        # No number at all, and a game with no series.
        ("004190013", "0041900131", _t(6), None),
        (None, "0041900141", _t(7), 9),
    ]
    games = spark.createDataFrame(rows, GAMES_SCHEMA)
    got = sorted((tuple(r) for r in audits.series_game_order(games).collect()), key=repr)
    assert got == _series_order_by_hand(rows)
    assert {r[1] for r in got} == {"0041900111", "0041900112", "0041900122", "0041900121", "0041900131"}


def test_player_lineup_minutes(spark):
    plays = spark.createDataFrame(
        [
            ("g1", "1"), ("g1", "1"), ("g1", "2"), ("g1", "3"), ("g1", None),
            ("g2", "1"), ("g2", "4"),
        ],
        "game_id string, player_id string",
    )
    lineups = spark.createDataFrame(
        [
            ("l11", "g1", "1", 11, 0),      # played but logged as zero seconds
            ("l12", "g1", "2", 11, None),   # played, seconds unknown
            ("l13", "g1", "3", 11, 600),    # fine
            ("l15", "g1", "5", 12, 0),      # zero seconds and no plays: not a finding
            ("l21", "g2", "1", 11, 0),      # the same key logged under both teams
            ("l21", "g2", "1", 12, 0),
        ],
        "lineup_id string, game_id string, player_id string, team_id int, seconds smallint",
    )
    play_counts = Counter((g, p) for g, p in plays.collect() if p is not None)
    expected = sorted(
        (lid, g, p, t, s, play_counts[(g, p)])
        for lid, g, p, t, s in lineups.collect()
        if (s is None or s == 0) and play_counts[(g, p)] > 0
    )
    got = sorted(tuple(r) for r in audits.player_lineup_minutes(plays, lineups).collect())
    assert got == expected
    assert len(got) == 4


def test_event_counts_reduce_per_game_first(spark):
    plays = spark.createDataFrame(
        [("g1", "FG Make"), ("g1", "FG Make"), ("g1", ""), ("g2", "FG Make"), ("g3", "Foul")],
        "game_id string, event_name string",
    )
    games = spark.createDataFrame([("g1", 2019), ("g2", 2019), ("g3", 2020)], "game_id string, season smallint")
    got = [tuple(r) for r in audits.event_counts(plays, games).collect()]
    assert got == [(2019, "", 1, 1), (2019, "FG Make", 3, 2), (2020, "Foul", 1, 1)]


def _repeats_by_hand(rows):
    """Copies per position, and rows equal (NULL equal NULL) to some row one position back."""
    out = set()
    copies = Counter((g, p) for g, p, *_ in rows)
    for (g, p), n in copies.items():
        if n > 1:
            out.add((g, p, "landed_again", n))
    for g, p, *fields in rows:
        if any(g2 == g and p2 == p - 1 and f2 == fields for g2, p2, *f2 in rows):
            out.add((g, p, "replayed", 2))
    return sorted(out)


def test_repeated_play_rows(spark):
    from courtflow.operators.audits import REPLAY_COMPARED

    def row(game, pos, home, period=1, clock="11:00"):
        values = {c: None for c in REPLAY_COMPARED}
        values.update(period=period, pctimestring=clock, homedescription=home, eventmsgactiontype=0,
                      player1_id=0, player2_id=0, player3_id=0)
        return (game, pos, *[values[c] for c in REPLAY_COMPARED])

    # Play texts, names and ids below are made up for this test.
    rows = [
        row("g1", 0, "Jump Ball"),
        row("g1", 1, "Smith 2' Layup (2 PTS)"),
        row("g1", 2, "Smith 2' Layup (2 PTS)"),     # replayed at the next position
        row("g1", 2, "Smith 2' Layup (2 PTS)"),     # and that position landed twice
        row("g1", 3, None),                         # blank rows: NULL equals NULL
        row("g1", 4, None),
        row("g1", 5, "Jones Foul", clock="10:00"),
        row("g1", 5, "Jones Foul", clock="9:59"),   # two variants at one position
        row("g1", 6, "Jones Foul", clock="9:59"),   # equals the second variant
        row("g2", 1, "Jump Ball"),                  # other game: not compared with g1
        row("g2", 3, "Jump Ball"),                  # a gap of two positions is not a replay
    ]
    schema = "game_id string, row_pos int, period int, pctimestring string, score string, " \
             "eventmsgactiontype int, homedescription string, visitordescription string, " \
             "neutraldescription string, player1_id bigint, player1_team_id bigint, player2_id bigint, " \
             "player2_team_id bigint, player3_id bigint, player3_team_id bigint"
    df = spark.createDataFrame(rows, schema)
    got = sorted(tuple(r) for r in audits.repeated_play_rows(df).collect())
    assert got == _repeats_by_hand(rows)
    assert ("g1", 6, "replayed", 2) in got and ("g1", 4, "replayed", 2) in got


def test_season_totals_count_a_game_once_per_player(spark):
    from courtflow.operators.audits import STAT_COLUMNS

    def box(game, team, player, fgm, pts):
        stats = {c: 0 for c in STAT_COLUMNS}
        stats.update(fgm=fgm, fga=fgm)
        return (game, team, player, *[stats[c] for c in STAT_COLUMNS], pts)

    schema = "game_id string, team_id int, player_id string, " + ", ".join(f"{c} bigint" for c in STAT_COLUMNS) + ", pts bigint"
    rows = [
        box("g1", 1, "7", 2, 4),
        box("g1", 2, "7", 1, None),   # the same player logged for the other team too
        box("g2", 1, "7", 3, 6),
        box("g3", 1, "7", 0, None),   # a game in another season
        box("g9", 1, "7", 5, 10),     # not in games: left out
        box("g1", 1, "8", 1, 2),
    ]
    games = spark.createDataFrame(
        [("g1", 2019, 0), ("g2", 2019, 0), ("g3", 2020, 2)], "game_id string, season smallint, game_type smallint"
    )
    got = {
        (r.season, r.game_type, r.player_id): (r.games, r.fgm, r.pts)
        for r in audits.season_player_totals(spark.createDataFrame(rows, schema), games).collect()
    }
    assert got == {(2019, 0, "7"): (2, 6, 10), (2020, 2, "7"): (1, 0, 0), (2019, 0, "8"): (1, 1, 2)}


def _clock_regressions_by_hand(rows):
    def secs(c):
        m = re.fullmatch(r"(\d{1,2}):(\d{2})", c or "")
        return int(m.group(1)) * 60 + int(m.group(2)) if m else None

    out = []
    games: dict[str, list] = {}
    for r in rows:
        games.setdefault(r[1], []).append(r)
    for plays in games.values():
        plays.sort(key=lambda r: int(r[0][len(r[1]):]))
        for prev, cur in zip(plays, plays[1:]):
            a, b = secs(prev[3]), secs(cur[3])
            if prev[2] == cur[2] and a is not None and b is not None and b > a:
                out.append((*cur, prev[3]))
    return sorted(out)


def test_play_clock_regressions(spark):
    # Game ids and clocks below are made up for this test.
    g = "0021900001"
    rows = [
        (g + "0000", g, "1", "12:00"),
        (g + "0001", g, "1", "11:40"),
        (g + "0002", g, "1", "11:45"),    # goes up: reported
        (g + "0003", g, "1", "11:45"),    # same clock: fine
        (g + "0004", g, "1", "bad"),      # not M:SS: not compared
        (g + "0005", g, "1", "11:50"),    # previous clock unreadable: not compared
        (g + "0006", g, "2", "12:00"),    # new period: clock resets
        (g + "9999", g, "2", "1:00"),
        (g + "10000", g, "2", "2:00"),    # position 10000 follows 9999
        ("g2" + "0000", "g2", "1", "5:00"),
        ("g2" + "0001", "g2", "1", "5:01"),
    ]
    plays = spark.createDataFrame(rows, "play_id string, game_id string, period string, game_clock string")
    got = sorted(tuple(r) for r in audits.play_clock_regressions(plays).collect())
    assert got == _clock_regressions_by_hand(rows)
    assert {r[0] for r in got} == {g + "0002", g + "10000", "g20001"}


def test_player_season_minutes(spark):
    # Lineup rows and games made up for this test.
    lineups = spark.createDataFrame(
        [("g1", "7", 600), ("g2", "7", None), ("g3", "7", 300), ("g9", "7", 100), ("g1", "8", 0)],
        "game_id string, player_id string, seconds smallint",
    )
    games = spark.createDataFrame(
        [("g1", 2019, 0), ("g2", 2019, 0), ("g3", 2019, 2)], "game_id string, season smallint, game_type smallint"
    )
    got = {(r.season, r.game_type, r.player_id): (r.games, r.seconds, r.null_seconds)
           for r in audits.player_season_minutes(lineups, games).collect()}
    assert got == {(2019, 0, "7"): (2, 600, 1), (2019, 2, "7"): (1, 300, 0), (2019, 0, "8"): (1, 0, 0)}


def test_playoff_coverage_counts_games_of_known_series_once(spark):
    games = spark.createDataFrame(
        [(2001, 2, "a", "s1"), (2001, 2, "a", "s1"), (2001, 2, "b", "s1"), (2001, 2, "c", "s9"), (2001, 0, "d", None), (2002, 2, "e", "s2")],
        "season int, game_type int, game_id string, series_id string",
    )
    playoffs = spark.createDataFrame([("s1",), ("s1",), ("s2",), (None,)], "series_id string")
    assert [tuple(r) for r in audits.playoff_coverage(games, playoffs).collect()] == [(2001, 2, 2), (2002, 2, 1)]
