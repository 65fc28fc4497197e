"""Constraint checks on hand-written batches, against a plain-Python checker."""

from __future__ import annotations

from courtflow.operators.constraints import check_constraints
from courtflow.schemas import TABLES

LINEUPS = "lineup_id string, game_id string, team_id int, player_id string, seconds smallint"


def _by_hand(rows, table, parent_keys):
    """The same rules, row by row: copies per key, NOT NULL, width, foreign keys."""
    spec = TABLES[table]
    names = spec.column_names
    out = set()
    copies: dict = {}
    for r in rows:
        rec = dict(zip(names, r))
        key = rec[spec.key]
        copies[key] = copies.get(key, 0) + 1
        for c in spec.columns:
            v = rec[c.name]
            if c.not_null and v is None:
                out.add((table, key, "not_null", c.name))
            if c.width is not None and v is not None and len(str(v)) > c.width:
                out.add((table, key, "width", c.name))
        for fk in spec.foreign_keys:
            v = rec[fk.column]
            if fk.parent in parent_keys and v is not None and v not in parent_keys[fk.parent]:
                out.add((table, key, "foreign_key", fk.column))
    for key, n in copies.items():
        if n > 1:
            out.add((table, key, "duplicate_key", spec.key))
    return sorted(out, key=repr)


def test_lineup_rules_match_a_row_by_row_check(spark):
    # Lineup rows made up for this test, with deliberately broken keys and references.
    rows = [
        ("1", "0021900001", 1, "7", 60),
        ("1", "0021900001", 2, "7", 30),            # key repeated
        ("2", None, 1, "8", 10),                    # game id missing
        ("3", "0021900099", 1, "9", 0),             # unknown game
        ("4", "0021900001", 1, "1234567890", 5),    # player id too wide, unknown player
        ("5", "0021900001", 1, None, None),         # NULL reference is no break
        ("6", "0021900001", 1, "7", 100),           # clean
        ("7", "0021900001", 1, "7", 1),             # repeated three times, once with an unknown player
        ("7", "0021900001", 1, "7", 2),
        ("7", "0021900001", 1, "99", 3),
    ]
    games = spark.createDataFrame([("0021900001",)], "game_id string")
    players = spark.createDataFrame([("7",), ("8",), ("9",)], "player_id string")
    batch = spark.createDataFrame(rows, LINEUPS)
    got = sorted((tuple(r) for r in check_constraints({"lineups": batch}, {"games": games, "players": players}).collect()), key=repr)
    parent_keys = {"games": {"0021900001"}, "players": {"7", "8", "9"}}
    assert got == _by_hand(rows, "lineups", parent_keys)
    assert ("lineups", "7", "foreign_key", "player_id") in got
    assert ("lineups", "7", "duplicate_key", "lineup_id") in got


def test_clean_batch_has_no_findings(spark):
    batch = spark.createDataFrame([("1", "0021900001", 1, "7", 60)], LINEUPS)
    games = spark.createDataFrame([("0021900001",)], "game_id string")
    assert check_constraints({"lineups": batch}, {"games": games}).count() == 0
