"""Key filters and lookups on small hand-written inputs."""

from __future__ import annotations

import pytest

from courtflow.operators import relational, tables


@pytest.fixture()
def games(spark):
    rows = [("g1", 2001), ("g2", 2005), ("g3", 2019), ("g4", None)]
    return spark.createDataFrame(rows, "game_id string, season int")


def _ids(df):
    return sorted(r.game_id for r in df.collect())


def test_short_list_filter_ignores_repeats_and_null(spark, games):
    got = relational.filter_in(games, "season", [2005, 2019, 2005, None])
    assert _ids(got) == ["g2", "g3"]


def test_long_list_and_frame_filter_alike(spark, games):
    long_list = list(range(1000, 3001))
    assert _ids(relational.filter_in(games, "season", long_list)) == ["g1", "g2", "g3"]
    values = spark.createDataFrame([(2001,), (2001,), (None,)], "season int")
    assert _ids(relational.filter_in(games, "season", values)) == ["g1"]
    assert _ids(relational.filter_in(games, "season", [])) == []
    assert _ids(relational.filter_in(games, "season", None)) == ["g1", "g2", "g3", "g4"]


def test_attach_series_last_row_wins_and_early_seasons_have_none(spark):
    games = spark.createDataFrame(
        [("0040100001", 2001), ("0040200001", 2002), ("0040200002", 2002), ("0040200003", 2002)],
        "game_id string, season int",
    )
    series = spark.createDataFrame(
        [
            (2001, 0, "0040100001", "004000010", 1),
            (2002, 0, "0040200001", "004010010", 1),
            (2002, 5, "0040200001", "004010011", 2),   # a later row for the same game wins
            (2003, 1, "0040200002", "004020010", 1),   # another season's row does not match
        ],
        "season int, row_pos int, game_id string, series_id string, game_num int",
    )
    got = {r.game_id: (r.series_id, r.series_game) for r in tables.attach_series(games, series).collect()}
    assert got == {
        "0040100001": (None, None),
        "0040200001": ("004010011", 2),
        "0040200002": (None, None),
        "0040200003": (None, None),
    }


def test_join_on_game_renames_clashing_columns(spark):
    plays = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("c", 3, "z")], "game_id string, season int, name string")
    games = spark.createDataFrame([("a", 7, 0), ("b", 8, 1)], "game_id string, season int, kind int")
    joined = relational.join_on_game(plays, games, "season", [1, 3])
    assert joined.columns == ["game_id", "season", "name", "games_season", "kind"]
    assert [tuple(r) for r in joined.collect()] == [("a", 1, "x", 7, 0)]
