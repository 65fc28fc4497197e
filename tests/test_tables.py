"""Table builders and repairs on small hand-written inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courtflow.operators import repairs, tables


def test_expand_team_seasons(spark):
    spans = spark.createDataFrame(
        [(1610612737, "1949", "2001"), (1610612701, "1946", "1949")], "team_id bigint, min_year string, max_year string"
    )
    got = sorted(r.team_season_id for r in tables.expand_team_seasons(spans, 2001, 2020).collect())
    assert got == [20011610612737, 20021610612737]


def test_competitive_games_filter(spark):
    rows = [("0010000001", 3), ("0020000001", 1), ("0020000002", 2), ("0040000003", 3), ("0050000004", 3)]
    df = spark.createDataFrame(rows, "game_id string, game_status int").withColumn(
        "landed_at", F.current_timestamp()
    ).withColumn("season", F.lit(2001))
    got = {r.game_id: r.game_type for r in tables.competitive_games(df).collect()}
    assert got == {"0020000002": 0, "0040000003": 2, "0050000004": 1}


def test_local_game_time(spark):
    rows = [
        (2001, "2001-04-01T07:30:00Z", "NY", None),
        (2001, "2001-04-01T07:30:00Z", "IL", None),
        (2001, "2001-04-01T07:30:00Z", "ZZ", None),
        (2005, "2005-01-01T00:00:00Z", "NY", "2005-01-01T19:00:00Z"),
        (2005, "2005-01-01T00:00:00Z", "NY", ""),
    ]
    df = spark.createDataFrame(rows, "season int, u string, s string, h string")
    got = [r.t for r in df.select(tables.local_game_time(F.col("season"), F.col("u"), F.col("s"), F.col("h")).alias("t")).collect()]
    assert got == [
        dt.datetime(2001, 4, 1, 3, 30),
        dt.datetime(2001, 4, 1, 1, 30),
        dt.datetime(2001, 4, 1, 7, 30),
        dt.datetime(2005, 1, 1, 19, 0),
        None,
    ]


def test_overtime_label(spark):
    df = spark.createDataFrame([("Final",), ("Final/OT2",), ("8:00 pm ET",)], "s string")
    assert [r.o for r in df.select(tables.overtime_label(F.col("s")).alias("o")).collect()] == [None, "OT2", None]


def test_normalize_series_id(spark):
    df = spark.createDataFrame(
        [(2020, "004201910", 0, 0), (2005, "004_2004_13_1610612807_1610612813", 1610612807, 1610612813),
         (2005, "00420042016106128190000000000", 1610612819, 0)],
        "season int, series_id string, high_seed_id bigint, low_seed_id bigint",
    )
    got = [r.series_id for r in tables.normalize_series_ids(df).collect()]
    assert got == ["004190010", "004040013", "004040020"]


def test_players_height_weight(spark):
    df = spark.createDataFrame(
        [(1, "A", "B", "6-9", "250"), (2, None, "B", None, ""), (3, " A", "B", "7", "215.5")],
        "person_id bigint, player_first_name string, player_last_name string, height string, weight string",
    )
    for c in ("country", "college", "position"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("team_id", F.lit(0).cast("bigint"))
    got = [(r.player_name, r.height, r.weight) for r in tables.build_players(df).orderBy("player_id").collect()]
    assert got == [("A B", 205, 113), (None, None, None), (" A B", None, None)]


def test_transaction_hash_and_lineup_key(spark):
    m = spark.createDataFrame(
        [("a", "bc", "2019-07-06T00:00:00", "Signing", 1.0, None)],
        "transaction_description string, groupsort string, transaction_date string, transaction_type string, "
        "team_id double, player_id double",
    )
    r = tables.build_transactions(m).first()
    assert (r.transaction_id, r.transaction_date, r.team_id, r.player_id) == ("ba7816bf8f01cfea", dt.date(2019, 7, 6), 1, None)
    g = spark.createDataFrame(
        [("Regular Season", "2000-01", "0020000001", 1000, 1234, 4.1), ("Playoffs", "1999-00", "0049900001", 1, 2, 1.0)],
        "season_type string, season_year string, game_id string, team_id bigint, player_id bigint, min double",
    )
    rows = tables.build_lineups(g).collect()
    assert [(r.lineup_id, r.team_id, r.seconds) for r in rows] == [("200000010001234", 1001, 245)]


def test_draft_reference_vector(spark):
    d = spark.createDataFrame(
        [(1234, 2000, 2, 10, 40, 1000, "test", "Draft"), (1234, 2000, 2, 10, 40, 1000, "test", "Draft"),
         (5, 2000, 1, 1, 0, 1, "x", "Draft"), (6, 2000, 1, 1, None, 1, "x", "draft")],
        "person_id bigint, season int, round_number int, round_pick int, overall_pick int, team_id bigint, "
        "organization string, draft_type string",
    )
    rows = tables.build_draft(d).collect()
    assert [(r.draft_id, r.player_id, r.season, r.previous_team) for r in rows] == [("20010001234", "1234", 2001, "test")]


def test_keep_latest_pick(spark):
    d = spark.createDataFrame([("a", "1", 2001), ("b", "1", 2003), ("c", "2", 2003), ("d", "2", 2003)],
                              "draft_id string, player_id string, season smallint")
    assert sorted(r.draft_id for r in repairs.keep_latest_pick(d).collect()) == ["b", "c", "d"]


def test_infer_series_examples(spark):
    teams = spark.createDataFrame(
        [(20011610612700 + i, 1610612700 + i, "East" if i < 10 else "West") for i in range(20)],
        "team_season_id bigint, team_id int, conference string",
    )
    # East teams 0..9 have seeds 1..10; West teams 10..19 have seeds 1..10.
    standings = spark.createDataFrame(
        [(20011610612700 + i, 2001, 1610612700 + i, (i % 10) + 1) for i in range(20)],
        "team_season_id bigint, season smallint, team_id int, playoff_seed smallint",
    )
    def e(seed):
        return 1610612700 + seed - 1

    def w(seed):
        return 1610612710 + seed - 1

    games = spark.createDataFrame(
        [("g1", e(1), e(8)), ("g2", w(4), w(5)), ("g3", e(1), e(4)), ("g4", w(3), w(2)), ("g5", w(1), w(2)),
         ("g6", w(2), e(1))],
        "game_id string, home_team_id int, away_team_id int",
    ).withColumn("season", F.lit(2001).cast("smallint")).withColumn("game_type", F.lit(2).cast("smallint")).withColumn(
        "series_id", F.lit(None).cast("string")
    ).withColumn("series_game", F.lit(None).cast("smallint"))
    got = {r.game_id: (r.playoff_round, r.series_id) for r in repairs.infer_series(games, standings, teams).collect()}
    assert got == {
        "g1": (1, "004000010"), "g2": (1, "004000017"), "g3": (2, "004000020"),
        "g4": (2, "004000023"), "g5": (3, "004000031"), "g6": (4, "004000040"),
    }
    numbered = repairs.repair_games(games.unionByName(games.withColumn("game_id", F.concat("game_id", F.lit("b")))),
                                   standings, teams)
    g1 = sorted((r.game_id, r.series_game) for r in numbered.where(F.col("series_id") == "004000010").collect())
    assert g1 == [("g1", 1), ("g1b", 2)]


def test_build_teams_takes_first_detail_row(spark):
    seasons = tables.expand_team_seasons(
        spark.createDataFrame([(11, "2000", "2001"), (12, "2000", "2000")], "team_id bigint, min_year string, max_year string"),
        2001,
        2020,
    )
    columns = "team_id, season, row_pos, team_city, team_name, team_abbreviation, team_conference, team_division"
    details = spark.createDataFrame(
        [
            (11, 2001, 0, "Oak", "Owls", "OAK", "East", "North"),
            (11, 2001, 1, "Elm", "Elks", "ELM", "West", "South"),
            (11, 2002, 0, "Oak", "Hawks", "OAK", "East", None),
            (12, 2001, 1, "Fir", "Foxes", "FIR", "West", "South"),
        ],
        columns.split(", "),
    )
    got = sorted(tuple(r) for r in tables.build_teams(seasons, details).collect())
    assert got == [
        (20010000000011, 11, "Oak Owls", "OAK", "East", "North", 2001),
        (20020000000011, 11, "Oak Hawks", "OAK", "East", None, 2002),
    ]


def test_flatten_schedule_pulls_out_teams_and_broadcasters(spark):
    side = "struct<team_id: bigint, score: int>"
    schema = (
        "season int, game_id string, game_status int, game_status_text string, game_date_time_utc string, "
        "home_team_time string, arena_name string, arena_state string, "
        f"home_team {side}, away_team {side}, broadcasters array<struct<broadcaster_display: string>>, landed_at string"
    )
    head = (2001, "0020000001", 3, "Final", "2001-04-01T07:30:00Z", None, "Hall", "NY")
    rows = [
        (*head, (1, 90), (2, 80), [("One",), ("Two",)], "a"),
        (*head, (1, None), None, [], "b"),
        (*head, None, (2, 80), None, "c"),
    ]
    got = tables.flatten_schedule(spark.createDataFrame(rows, schema))
    assert {tuple(r)[8:] for r in got.collect()} == {
        (1, 90, 2, 80, "One", 2, "a"),
        (1, None, None, None, None, 0, "b"),
        (None, None, 2, 80, None, 0, "c"),
    }
    assert {tuple(r)[:8] for r in got.collect()} == {head}
