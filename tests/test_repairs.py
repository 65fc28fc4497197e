"""Repairs and series audits on small hand-written tables, against plain-Python versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtflow.operators import audits, repairs

STANDINGS = (
    "team_season_id bigint, season smallint, team_id int, wins smallint, losses smallint, "
    "playoff_seed smallint, league_rank smallint"
)
TEAMS = (
    "team_season_id bigint, team_id int, team_name string, abbreviation string, conference string, "
    "division string, season int"
)
GAMES = (
    "game_id string, home_team_id int, home_score smallint, away_team_id int, away_score smallint, "
    "season smallint, game_type smallint, series_id string, series_game smallint"
)
PLAYOFFS = (
    "series_id string, conference string, playoff_round smallint, higher_seed_team_id int, "
    "higher_seed smallint, lower_seed_team_id int, lower_seed smallint"
)


def _standing(season, team, seed, wins=41, losses=41):
    return (season * 10**10 + team, season, team, wins, losses, seed, 1)


def _team(season, team, name, conference="East"):
    return (season * 10**10 + team, team, name, "ABC", conference, "Atlantic", season)


def test_correct_seeds_needs_season_name_and_old_seed(spark):
    # Standings and team rows are made up for this test.
    standings = spark.createDataFrame(
        [_standing(2001, 1, 4), _standing(2001, 2, 4), _standing(2002, 1, 4), _standing(2001, 3, None)], STANDINGS
    )
    teams = spark.createDataFrame(
        [_team(2001, 1, "Dallas Mavericks"), _team(2001, 2, "dallas mavericks"), _team(2002, 1, "Dallas Mavericks"),
         _team(2001, 3, "Dallas Mavericks")],
        TEAMS,
    )
    fixes = repairs.corrections_frame(spark, [(2001, "Dallas Mavericks", 4, 5)])
    got = {r.team_season_id: r.playoff_seed for r in repairs.correct_seeds(standings, teams, fixes).collect()}
    # Only the exact name, in that season, with that old seed changes.
    assert got == {20010000000001: 5, 20010000000002: 4, 20020000000001: 4, 20010000000003: None}


def test_backfill_series_teams_from_first_game(spark):
    standings = spark.createDataFrame(
        [_standing(2019, 10, 1), _standing(2019, 11, 8), _standing(2019, 12, None), _standing(2019, 13, 2)], STANDINGS
    )
    games = spark.createDataFrame(
        [
            ("g1", 10, 100, 11, 90, 2019, 2, "s1", 1),   # fills s1
            ("g2", 11, 100, 10, 90, 2019, 2, "s1", 2),   # not a first game
            ("g3", 12, 100, 13, 90, 2019, 2, "s2", 1),   # a NULL seed is copied too
            ("g4", 10, 100, 99, 90, 2019, 2, "s3", 1),   # away team has no standings: no fill
            ("g5", 13, 100, 12, 90, 2019, 2, "s4", 1),   # s4 already known: unchanged
        ],
        GAMES,
    )
    playoffs = spark.createDataFrame(
        [
            ("s1", "East", 1, None, None, None, None),
            ("s2", "East", 1, None, 3, None, 6),
            ("s3", "East", 1, None, None, None, None),
            ("s4", "East", 1, 5, 1, 6, 8),
        ],
        PLAYOFFS,
    )
    got = {r.series_id: tuple(r)[3:] for r in repairs.backfill_series_teams(playoffs, games, standings).collect()}
    assert got == {
        "s1": (10, 1, 11, 8),
        "s2": (12, None, 13, 2),
        "s3": (None, None, None, None),
        "s4": (5, 1, 6, 8),
    }


def test_backfill_series_games_numbers_repaired_games_by_id(spark):
    games = spark.createDataFrame(
        [
            ("0040100003", 1, 90, 2, 80, 2002, 2, None, None),
            ("0040100001", 2, 90, 1, 80, 2002, 2, None, None),
            ("0040100002", 1, 90, 2, 80, 2002, 2, None, None),
            ("0040100009", 3, 90, 4, 80, 2002, 2, "004010011", 4),
        ],
        GAMES,
    )
    inferred = spark.createDataFrame(
        [("0040100003", 2002, 1, "004010010"), ("0040100001", 2002, 1, "004010010"), ("0040100002", 2002, 1, "004010010")],
        "game_id string, season smallint, playoff_round smallint, series_id string",
    )
    got = {r.game_id: (r.series_id, r.series_game) for r in repairs.backfill_series_games(games, inferred).collect()}
    assert got == {
        "0040100001": ("004010010", 1),
        "0040100002": ("004010010", 2),
        "0040100003": ("004010010", 3),
        "0040100009": ("004010011", 4),
    }


def _series_results_by_hand(playoffs, games):
    out = {}
    for sid, _, _, high, _, low, _ in playoffs:
        mine = [g for g in games if g[7] == sid]
        won = []
        for g in mine:
            if g[2] > g[4]:
                won.append(g[1])
            elif g[4] > g[2]:
                won.append(g[3])
        out[sid] = (
            len(mine),
            None if high is None else sum(w == high for w in won),
            None if low is None else sum(w == low for w in won),
        )
    return out


def test_series_results(spark):
    playoffs_rows = [
        ("s1", "East", 1, 10, 1, 11, 8),
        ("s2", "East", 1, None, None, 13, 6),
        ("s3", "West", 1, 14, 2, 15, 7),
    ]
    games_rows = [
        ("g1", 10, 100, 11, 90, 2019, 2, "s1", 1),
        ("g2", 11, 100, 10, 90, 2019, 2, "s1", 2),
        ("g3", 10, 95, 11, 90, 2019, 2, "s1", 3),
        ("g4", 13, 80, 12, 80, 2019, 2, "s2", 1),   # a tie wins for nobody
        ("g5", 12, 70, 13, 80, 2019, 2, "s2", 2),
        ("g6", 10, 70, 11, 80, 2019, 2, None, None),
    ]
    playoffs = spark.createDataFrame(playoffs_rows, PLAYOFFS)
    games = spark.createDataFrame(games_rows, GAMES)
    got = {r.series_id: (r.games, r.higher_wins, r.lower_wins) for r in audits.series_results(playoffs, games).collect()}
    assert got == _series_results_by_hand(playoffs_rows, games_rows)
    assert got["s3"] == (0, 0, 0)


def test_standings_record_mismatches(spark):
    standings = spark.createDataFrame(
        [_standing(2019, 1, 1, wins=2, losses=0), _standing(2019, 2, 2, wins=0, losses=1), _standing(2019, 3, 3, 0, 0),
         _standing(2019, 4, 4, wins=1, losses=0)],
        STANDINGS,
    )
    games = spark.createDataFrame(
        [
            ("g1", 1, 100, 2, 90, 2019, 0, None, None),
            ("g2", 2, 80, 1, 90, 2019, 0, None, None),
            ("g3", 3, 80, 4, 80, 2019, 0, None, None),   # a tie counts for neither team
        ],
        GAMES,
    )
    got = sorted(tuple(r) for r in audits.standings_record_mismatches(games, standings).collect())
    # Team 2 lost twice (feed says once); team 4 has no counted games (feed says one win).
    assert got == [(20190000000002, 0, 1, 0, 2), (20190000000004, 1, 0, 0, 0)]
    assert audits.standings_record_mismatches(games.where(F.lit(False)), standings).count() == 3


def test_keep_latest_pick_equals_a_rank_per_player(spark):
    from pyspark.sql import Window

    rows = [("a", 2001, 1), ("a", 2003, 2), ("a", 2003, 3), ("a", None, 4), ("b", None, 5), ("b", None, 6),
            (None, 2000, 7), (None, 2002, 8), ("c", 1999, 9)]
    draft = spark.createDataFrame(rows, "player_id string, season int, pick int")
    ranked = draft.withColumn("_r", F.rank().over(Window.partitionBy("player_id").orderBy(F.desc("season"))))
    expected = sorted((tuple(r) for r in ranked.where("_r = 1").drop("_r").collect()), key=repr)
    got = sorted((tuple(r) for r in repairs.keep_latest_pick(draft).collect()), key=repr)
    assert got == expected
    assert ("b", None, 5) in got and ("a", None, 4) not in got
    # A per-player maximum, not a window holding each player's rows in one task.
    assert "Window" not in repairs.keep_latest_pick(draft)._jdf.queryExecution().executedPlan().toString()


def test_team_season_records(spark):
    # Games made up for this test.
    games = spark.createDataFrame(
        [
            ("g1", 1, 100, 2, 90, 2019, 0, None, None),
            ("g2", 2, 95, 1, 90, 2019, 0, None, None),
            ("g3", 1, 80, 2, 80, 2019, 0, None, None),     # a tie: a game for both, no result
            ("g4", 1, 70, 3, 90, 2019, 2, None, None),     # playoffs count apart
            ("g5", None, 70, 3, 60, 2019, 0, None, None),  # unknown home team: only the away side counts
        ],
        GAMES,
    )
    got = {(r.season, r.game_type, r.team_id): tuple(r)[3:] for r in audits.team_season_records(games).collect()}
    assert got == {
        (2019, 0, 1): (3, 1, 1, 1, 0, 0, 1),
        (2019, 0, 2): (3, 1, 1, 1, 0, 0, 1),
        (2019, 0, 3): (1, 0, 1, 0, 0, 0, 1),
        (2019, 2, 1): (1, 0, 1, 0, 1, 0, 0),
        (2019, 2, 3): (1, 1, 0, 0, 0, 1, 0),
    }
