"""Feeds as they land: JSON responses in files.

A line of a file is one response with what the landing adds to it.  Schedules
are nested (dates, each with its games); the other feeds are result sets, which
name their columns once and then send cells by position.  How responses are
spread over files, and the order of a response's columns, make no difference.

``<folder>/schedule``
    ``season``, ``landed_at`` (ISO time with offset), ``leagueSchedule``
``<folder>/series_games``
    ``season``, ``positions`` (each row's ``row_pos``), ``resultSets``
``<folder>/plays``
    ``game_id``, ``positions``, ``resultSets``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtflow.sources.nested import flatten_schedule_payloads
from courtflow.sources.result_sets import PAYLOAD_SCHEMA, decode_result_sets

TEAM = "struct<teamId: long, score: int>"
SCHEDULE = f"""season int, landed_at string, leagueSchedule struct<gameDates: array<struct<gameDate: string,
    games: array<struct<gameId: string, gameStatus: int, gameStatusText: string, gameDateTimeUTC: string,
        homeTeamTime: string, arenaName: string, arenaState: string, homeTeam: {TEAM}, awayTeam: {TEAM},
        broadcasters: struct<nationalBroadcasters: array<struct<broadcasterDisplay: string>>>>>>>>"""
SERIES_GAMES = "game_id string, series_id string, game_num int"
PLAYS = """period int, pctimestring string, score string, eventmsgactiontype int,
    homedescription string, visitordescription string, neutraldescription string,
    player1_id long, player1_team_id long, player2_id long, player2_team_id long, player3_id long, player3_team_id long,
    eventnum int, eventmsgtype int, wctimestring string, scoremargin string,
    player1_name string, player2_name string, player3_name string, player1_team_abbreviation string,
    player2_team_abbreviation string, player3_team_abbreviation string"""


class JsonFeeds:
    """The games and plays feeds from response files, in the form of ``courtflow.sources.feeds.Feeds``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _result_sets(self, name: str, key: str, columns: str) -> DataFrame:
        envelope = T.StructType.fromDDL(f"{key}, positions array<int>")
        responses = self.spark.read.schema(T.StructType(envelope.fields + PAYLOAD_SCHEMA.fields)).json(f"{self.folder}/{name}")
        return decode_result_sets(responses, T.StructType.fromDDL(columns), keep=[envelope.fields[0].name], positions="positions")

    @property
    def series_games(self) -> DataFrame:
        return self._result_sets("series_games", "season int", SERIES_GAMES)

    @property
    def plays(self) -> DataFrame:
        return self._result_sets("plays", "game_id string", PLAYS)

    @property
    def schedule(self) -> DataFrame:
        responses = self.spark.read.schema(SCHEDULE).json(f"{self.folder}/schedule")
        games = flatten_schedule_payloads(responses, keep=["season", "landed_at"])

        def team(name: str) -> F.Column:
            given = F.col(name)
            return F.when(given.isNotNull(), F.struct(given["teamId"].alias("team_id"), given["score"].alias("score")))

        shown = F.transform(
            "broadcasters.nationalBroadcasters", lambda b: F.struct(b["broadcasterDisplay"].alias("broadcaster_display"))
        )
        return games.select(
            "season",
            F.col("gameDate").alias("game_date"),
            F.col("gameId").alias("game_id"),
            F.col("gameStatus").alias("game_status"),
            F.col("gameStatusText").alias("game_status_text"),
            F.col("gameDateTimeUTC").alias("game_date_time_utc"),
            F.col("homeTeamTime").alias("home_team_time"),
            F.col("arenaName").alias("arena_name"),
            F.col("arenaState").alias("arena_state"),
            team("homeTeam").alias("home_team"),
            team("awayTeam").alias("away_team"),
            shown.alias("broadcasters"),
            F.col("landed_at").cast("timestamp").alias("landed_at"),
        )
