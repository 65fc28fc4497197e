"""Streaming loads: play-by-play and player game logs as they land.

Both jobs read landed Parquet files as a file stream and write each
micro-batch into the warehouse with ``foreachBatch``.  Progress (which files
were processed) lives in the stream's checkpoint folder in shared storage, so
a restarted stream continues where it stopped, and each batch write is
idempotent, so a batch replayed after a failure changes nothing.

- plays: each landed file is one game response; a batch's games are parsed
  and replace the stored plays of those games (a game arriving again, exactly
  repeated or extended, replaces its earlier plays);
- lineups: log rows arrive in any order and batch size; each batch is built,
  merged per key and appended where the key is not stored yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtflow.operators import tables
from courtflow.operators.relational import one_row_per_key
from courtflow.plans.loads import plays_for_games
from courtflow.sources.warehouse import Warehouse


def stream_plays(
    spark: SparkSession,
    landing_dir: str,
    raw_schema: T.StructType,
    wh: Warehouse,
    checkpoint_dir: str,
    files_per_batch: int = 64,
):
    """Start the plays stream; returns the running query.

    Only games stored in the ``games`` table are loaded.  Games new to the
    plays table are appended (range-clustered by game, no rewrite); only
    games that land again replace their stored plays, which rewrites the
    season partitions they fall in.  A batch replayed after a failure finds
    its games stored and replaces them with the same plays.  Use
    ``query.awaitTermination()`` (the default trigger processes what has
    landed and stops) or another trigger for a continuous run.
    """
    wh.create("games")
    wh.create("plays")

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch_games = batch.select("game_id").distinct()
        known = batch_games.join(wh.read("games").select("game_id"), "game_id", "left_semi").checkpoint(eager=True)
        again = wh.stored_games("plays", known).checkpoint(eager=True)
        if not again.isEmpty():
            parsed = plays_for_games(batch, again)
            wh.upsert(parsed, "plays", replace_by="game_id", check_unique=False, replaced=again, clustered_by_game=True)
        fresh = known.join(again, "game_id", "left_anti")
        wh.append_disjoint(plays_for_games(batch, fresh.checkpoint(eager=True)), "plays", clustered_by_game=True)

    source = (
        spark.readStream.schema(raw_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    return (
        source.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stream_lineups(
    spark: SparkSession,
    landing_dir: str,
    raw_schema: T.StructType,
    wh: Warehouse,
    checkpoint_dir: str,
    start: int = 2001,
    team_id_offset: int = 1,
    files_per_batch: int = 16,
):
    """Start the lineups stream; returns the running query.

    Like the batch load, the table keeps the smallest row of each key,
    whatever order and batches the log rows arrive in: each batch keeps its
    smallest row per key, replaces a stored row only where the arriving row
    is smaller (rare: a player logged under two teams of one game), and
    appends keys not stored yet.  A replayed batch changes nothing.
    """
    wh.create("lineups")
    row = ["game_id", "team_id", "player_id", "seconds"]

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        built = one_row_per_key(tables.build_lineups(batch, start, team_id_offset, dedupe=False), "lineup_id")
        built = built.checkpoint(eager=True)
        stored = wh.read("lineups").select("lineup_id", F.struct(*row).alias("_stored"))
        smaller = (
            built.join(stored, "lineup_id", "inner")
            .where(F.struct(*row) < F.col("_stored"))
            .select("lineup_id", *row)
        )
        if not smaller.isEmpty():
            wh.upsert(smaller, "lineups", check_unique=False)
        wh.append_new(built, "lineups", check_unique=False)

    source = (
        spark.readStream.schema(raw_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    return (
        source.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def drain(query) -> None:
    """Wait for an ``availableNow`` stream to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def game_responses(stored_plays: DataFrame) -> DataFrame:
    """Per game: stored play count and greatest play id."""
    return stored_plays.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("play_count"), F.max("play_id").alias("max_play_id")
    )
