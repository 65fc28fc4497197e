"""Games and plays from JSON response files."""

from __future__ import annotations

import json

import pytest

from courtflow.sources.landed_json import PLAYS, JsonFeeds

# Responses made up for this test.
ROW = {"PERIOD": 1, "PCTIMESTRING": "12:00", "HOMEDESCRIPTION": " Élan  Jump Shot (2 PTS)", "VISITORDESCRIPTION": "",
       "PLAYER1_ID": 1610612737, "PLAYER2_ID": None}


@pytest.fixture
def landing(tmp_path):
    names = [column.split()[0].upper() for column in PLAYS.split(",")]

    def response(game, positions, headers, rows):
        return {"game_id": game, "positions": positions, "resultSets": [{"headers": headers, "rowSet": rows}]}

    cells = [ROW.get(n) for n in names]
    files = {
        "plays/one.json": [response("0020000001", [0, 7], names, [cells, cells]), response("0020000002", [], names, [])],
        "plays/two.json": [response("0020000001", [3], names[::-1], [cells[::-1]])],
        "series_games/one.json": [
            {"season": 2004, "positions": [5], "resultSets": [{"headers": ["GAME_NUM", "GAME_ID", "SERIES_ID"], "rowSet": [[3, "0040300001", "004030011"]]}]}
        ],
        "schedule/one.json": [
            {"season": 2004, "landed_at": "2004-01-02T03:04:05.000006Z", "leagueSchedule": {"gameDates": [
                {"gameDate": "2004-01-01", "games": [
                    {"gameId": "0020300001", "gameStatus": 3, "arenaName": "", "homeTeam": {"teamId": 1, "score": 90},
                     "broadcasters": {"nationalBroadcasters": [{"broadcasterDisplay": "X"}]}},
                    {"gameId": "0020300002", "gameStatus": 1, "arenaName": None, "broadcasters": {"nationalBroadcasters": []}}]},
                {"gameDate": "2004-01-02", "games": None}]}},
            {"season": 2004, "landed_at": "2004-01-02T03:04:05Z", "leagueSchedule": {"gameDates": []}},
        ],
    }
    for name, responses in files.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("".join(json.dumps(r, ensure_ascii=False) + "\n" for r in responses), encoding="utf-8")
    return str(tmp_path)


def test_plays_keep_text_and_positions(spark, landing):
    rows = JsonFeeds(spark, landing).plays.orderBy("row_pos").collect()
    assert [r.row_pos for r in rows] == [0, 3, 7]
    for r in rows:
        assert (r.game_id, r.period, r.homedescription, r.visitordescription) == ("0020000001", 1, ROW["HOMEDESCRIPTION"], "")
        assert (r.player1_id, r.player2_id, r.score) == (1610612737, None, None)


def test_series_and_nested_schedule(spark, landing):
    feeds = JsonFeeds(spark, landing)
    assert [r.asDict() for r in feeds.series_games.collect()] == [
        {"season": 2004, "row_pos": 5, "game_id": "0040300001", "series_id": "004030011", "game_num": 3}
    ]
    first, second = feeds.schedule.orderBy("game_id").collect()
    assert (first.game_date, first.arena_name, first.home_team.score, first.away_team) == ("2004-01-01", "", 90, None)
    assert first.broadcasters[0].broadcaster_display == "X" and first.landed_at.microsecond == 6
    assert (second.game_id, second.arena_name, second.broadcasters) == ("0020300002", None, [])
