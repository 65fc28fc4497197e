"""Declared layouts of the ten warehouse tables.

Each table lists its columns in stored order with their Spark types, the
declared text widths, the primary key, NOT NULL columns and foreign keys.
Every stored table also carries ``utc_written_at``, the time its row was
written.  Large tables are partitioned in storage by the season digits of the
game id (``game_season``), so incremental loads and replacements rewrite
only the seasons they touch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

WRITE_TIME = "utc_written_at"
GAME_SEASON = "game_season"

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "smallint": T.ShortType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    width: int | None = None
    not_null: bool = False


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: str
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    # Column whose values partition the stored files (derived from game_id).
    partitioned_by_game: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def schema(self, with_write_time: bool = True) -> T.StructType:
        fields = [T.StructField(c.name, _TYPES[c.type], not (c.not_null or c.name == self.key)) for c in self.columns]
        if with_write_time:
            fields.append(T.StructField(WRITE_TIME, T.TimestampType(), True))
        return T.StructType(fields)


def _c(name, type_, width=None, not_null=False) -> Column:
    return Column(name, type_, width, not_null)


TEAM_FK = "teams"

TABLES: dict[str, TableSpec] = {
    "teams": TableSpec(
        "teams",
        (
            _c("team_season_id", "bigint"),
            _c("team_id", "int"),
            _c("team_name", "string", 33),
            _c("abbreviation", "string", 3),
            _c("conference", "string", 4),
            _c("division", "string", 10),
            _c("season", "int"),
        ),
        key="team_season_id",
    ),
    "standings": TableSpec(
        "standings",
        (
            _c("team_season_id", "bigint"),
            _c("season", "smallint"),
            _c("team_id", "int"),
            _c("wins", "smallint"),
            _c("losses", "smallint"),
            _c("playoff_seed", "smallint"),
            _c("league_rank", "smallint"),
        ),
        key="team_season_id",
        foreign_keys=(ForeignKey("team_season_id", "teams", "team_season_id"),),
    ),
    "games": TableSpec(
        "games",
        (
            _c("game_id", "string", 12),
            _c("game_time", "timestamp_ntz"),
            _c("arena", "string", 64),
            _c("national_broadcast", "string", 32),
            _c("home_team_id", "int"),
            _c("home_score", "smallint"),
            _c("away_team_id", "int"),
            _c("away_score", "smallint"),
            _c("overtime", "string", 3),
            _c("season", "smallint"),
            _c("game_type", "smallint"),
            _c("series_id", "string", 9),
            _c("series_game", "smallint"),
        ),
        key="game_id",
        foreign_keys=(
            ForeignKey("home_team_id", "teams", "team_id"),
            ForeignKey("away_team_id", "teams", "team_id"),
        ),
    ),
    "playoffs": TableSpec(
        "playoffs",
        (
            _c("series_id", "string", 9),
            _c("conference", "string", 16),
            _c("playoff_round", "smallint"),
            _c("higher_seed_team_id", "int"),
            _c("higher_seed", "smallint"),
            _c("lower_seed_team_id", "int"),
            _c("lower_seed", "smallint"),
        ),
        key="series_id",
        foreign_keys=(
            ForeignKey("higher_seed_team_id", "teams", "team_id"),
            ForeignKey("lower_seed_team_id", "teams", "team_id"),
        ),
    ),
    "players": TableSpec(
        "players",
        (
            _c("player_id", "string", 9),
            _c("player_name", "string", 64),
            _c("height", "smallint"),
            _c("weight", "smallint"),
            _c("country", "string", 32),
            _c("college", "string", 64),
            _c("position", "string", 16),
            _c("latest_team_id", "int"),
        ),
        key="player_id",
    ),
    "draft": TableSpec(
        "draft",
        (
            _c("draft_id", "string", 11),
            _c("player_id", "string", 9),
            _c("season", "smallint"),
            _c("round_number", "smallint"),
            _c("round_pick", "smallint"),
            _c("overall_pick", "smallint"),
            _c("team_id", "int"),
            _c("previous_team", "string", 64),
        ),
        key="draft_id",
    ),
    "transactions": TableSpec(
        "transactions",
        (
            _c("transaction_id", "string", 16),
            _c("transaction_date", "date"),
            _c("transaction_type", "string", 32),
            _c("team_id", "int"),
            _c("player_id", "int"),
        ),
        key="transaction_id",
        foreign_keys=(ForeignKey("team_id", "teams", "team_id"),),
    ),
    "lineups": TableSpec(
        "lineups",
        (
            _c("lineup_id", "string", 17),
            _c("game_id", "string", 12, not_null=True),
            _c("team_id", "int"),
            _c("player_id", "string", 9),
            _c("seconds", "smallint"),
        ),
        key="lineup_id",
        foreign_keys=(
            ForeignKey("game_id", "games", "game_id"),
            ForeignKey("player_id", "players", "player_id"),
        ),
        partitioned_by_game=True,
    ),
    "plays": TableSpec(
        "plays",
        (
            _c("play_id", "string", 16),
            _c("game_id", "string", 12),
            _c("period", "string", 3),
            _c("game_clock", "string"),
            _c("score", "string", 9),
            _c("team_id", "int"),
            _c("player_id", "string", 9),
            _c("event_name", "string", 50),
            _c("event_value", "smallint"),
            _c("event_detail", "string", 32),
            _c("possession", "smallint"),
        ),
        key="play_id",
        foreign_keys=(
            ForeignKey("game_id", "games", "game_id"),
            ForeignKey("player_id", "players", "player_id"),
        ),
        partitioned_by_game=True,
    ),
    "plays_players": TableSpec(
        "plays_players",
        (
            _c("play_id", "string", 16),
            _c("game_id", "string", 12),
            _c("players", "string", 49),
            _c("opp_players", "string", 49),
        ),
        key="play_id",
    ),
}

# Load order: parents before children.
LOAD_ORDER = (
    "teams",
    "standings",
    "games",
    "playoffs",
    "players",
    "draft",
    "transactions",
    "lineups",
    "plays",
)
