"""Reading landed feed tables.

Each feed lands as a Parquet table named ``feed_<name>`` under one folder.
Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
into the Parquet scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = (
    "feed_team_spans",
    "feed_team_details",
    "feed_standings",
    "feed_bracket",
    "feed_schedule",
    "feed_series_games",
    "feed_players",
    "feed_draft",
    "feed_movements",
    "feed_game_logs",
    "feed_plays",
    "feed_rotation_plays",
)


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """The landed feed table ``name`` under ``feed_dir``."""
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}")
    return spark.read.parquet(f"{feed_dir.rstrip('/')}/{name}.parquet")


class Feeds:
    """Lazy access to every feed under one folder: ``Feeds(spark, d).plays``."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.spark = spark
        self.feed_dir = feed_dir

    def __getattr__(self, item: str) -> DataFrame:
        name = f"feed_{item}"
        if name not in FEEDS:
            raise AttributeError(item)
        return read_feed(self.spark, self.feed_dir, name)
