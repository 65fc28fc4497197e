"""A hand-written game used by several tests (all names are made up).

Game 0020000001, period 1; H is team 1610612737 and V is team 1610612738.
"""

from __future__ import annotations

from pyspark.sql import types as T

H = 1610612737
V = 1610612738
GAME = "0020000001"

RAW_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("pctimestring", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("eventmsgactiontype", T.IntegerType()),
        T.StructField("homedescription", T.StringType()),
        T.StructField("visitordescription", T.StringType()),
        T.StructField("neutraldescription", T.StringType()),
        T.StructField("player1_id", T.LongType()),
        T.StructField("player1_team_id", T.LongType()),
        T.StructField("player2_id", T.LongType()),
        T.StructField("player2_team_id", T.LongType()),
        T.StructField("player3_id", T.LongType()),
        T.StructField("player3_team_id", T.LongType()),
    ]
)


def _row(pos, home=None, visitor=None, neutral=None, score=None, action=0, p1=(0, None), p2=(0, None), p3=(0, None)):
    return (GAME, pos, 1, "12:00", score, action, home, visitor, neutral, p1[0], p1[1], p2[0], p2[1], p3[0], p3[1])


WORKED_GAME = [
    _row(0, neutral="Start of 1st Period"),
    _row(1, home="Ames 3PT Jump Shot (3 PTS) (Bell 1 AST)", score="0 - 3", action=1, p1=(101, H), p2=(102, H)),
    _row(2, home="Bell BLOCK (1 BLK)", visitor="MISS Cole Layup", action=5, p1=(201, V), p3=(102, H)),
    _row(3, visitor="Dunn REBOUND (Off:1 Def:0)", p1=(202, V)),
    _row(4, home="Ames STEAL (1 STL)", visitor="Dunn Bad Pass Turnover (P1.T1)", action=1, p1=(202, V), p2=(101, H)),
    _row(5),
    _row(6, visitor="Cole S.FOUL (P1.T1)", p1=(201, V), p2=(101, H)),
    _row(7, home="Ames Free Throw 1 of 2 (4 PTS)", score="0 - 4", p1=(101, H)),
    _row(8, home="MISS Ames Free Throw 2 of 2", p1=(101, H)),
    _row(9, visitor="Visitors Rebound", p1=(V, None)),
    _row(10, neutral="Double Technical - Ames, Cole", p1=(101, H), p2=(201, V)),
    _row(11, home="Hosts Timeout: Regular (Full 1 Short 0)", p1=(H, None)),
    _row(12, home="SUB: Eads FOR Bell", p1=(102, H), p2=(103, H)),
    _row(13, visitor="Dunn Violation: Kicked Ball", p1=(202, V)),
    _row(14, home="Ames", p1=(101, H)),
    _row(15, neutral="End of 1st Period"),
]

# (suffix, score, team, player, name, value, detail, possession)
WORKED_PLAYS = [
    ("0000", "0 - 0", None, None, "Period Start", None, None, 0),
    ("0001", "0 - 3", H, "101", "FG Make", 3, "1", 1),
    ("0002", "0 - 3", H, "102", "Assist", 1, "101", 0),
    ("0003", "0 - 3", V, "201", "FG Miss", 2, "5", 1),
    ("0004", "0 - 3", H, "102", "Block", 1, "201", 0),
    ("0005", "0 - 3", V, "202", "Offensive Rebound", 1, "201", 0),
    ("0006", "0 - 3", V, "202", "Turnover", 1, "1", 1),
    ("0007", "0 - 3", H, "101", "Steal", 1, "202", 0),
    ("0008", "0 - 3", V, "201", "Foul", 1, "Shooting", 0),
    ("0009", "0 - 4", H, "101", "FT Make", 1, "1", 0),
    ("0010", "0 - 4", H, "101", "FT Miss", 1, "2", 1),
    ("0011", "0 - 4", V, None, "Defensive Rebound", 1, "101", 0),
    ("0012", "0 - 4", H, "101", "Foul", 1, "Technical", 0),
    ("0013", "0 - 4", V, "201", "Foul", 1, "Technical", 0),
    ("0014", "0 - 4", H, None, "Timeout", 1, "Regular", 0),
    ("0015", "0 - 4", H, "102", "Substitution", 1, "103", 0),
    ("0016", "0 - 4", V, "202", "Violation", 1, "Kicked Ball", 0),
    ("0017", "0 - 4", H, "101", "", 0, "", 0),
    ("0018", "0 - 4", None, None, "Period End", None, None, 0),
]
