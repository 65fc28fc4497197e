"""Generic relational helpers: key filters, anti joins and game-id joins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_in(df: DataFrame, column: str, values: Iterable | DataFrame | None) -> DataFrame:
    """Rows whose ``column`` is in ``values``; ``None`` means no filter.

    A Python list becomes an ``IN`` predicate that reaches the Parquet scan; a
    DataFrame of values becomes a left-semi join.
    NULL never matches, and repeated values change nothing.
    """
    if values is None:
        return df
    if isinstance(values, DataFrame):
        keys = values.select(F.col(values.columns[0]).alias("_key")).distinct()
        return df.join(keys, F.col(column) == F.col("_key"), "left_semi")
    vals = list(dict.fromkeys(values))
    return df.where(F.col(column).isin(vals)) if vals else df.where(F.lit(False))


def skip_existing(batch: DataFrame, stored: DataFrame, batch_key: str, key: str) -> DataFrame:
    """Batch rows whose key, cast to the stored key type, is not stored yet.

    Rows with a NULL key are kept.  Only the stored key column is read.
    """
    key_type = stored.schema[key].dataType
    stored_keys = stored.select(F.col(key).alias("_stored_key")).where(F.col("_stored_key").isNotNull())
    return batch.join(
        stored_keys, F.col(batch_key).cast(key_type) == F.col("_stored_key"), "left_anti"
    )


def pending_games(games: DataFrame, plays: DataFrame, start: int = 2001, end: int = 2020) -> DataFrame:
    """Games in the season range that have no stored plays yet."""
    stored = plays.select("game_id").distinct()
    return (
        games.where(F.col("season").between(start, end))
        .join(stored, "game_id", "left_anti")
        .select("game_id", "season")
    )


def join_on_game(
    left: DataFrame,
    right: DataFrame,
    column: str | None = None,
    values: Iterable | None = None,
    prefix: str = "games_",
) -> DataFrame:
    """Inner join on ``game_id`` with an optional IN filter on the left side.

    Right-side columns whose names clash with the left side are renamed with
    ``prefix``, so the left values keep their names.
    """
    if column is not None:
        left = filter_in(left, column, values)
    clash = (set(left.columns) & set(right.columns)) - {"game_id"}
    for c in clash:
        right = right.withColumnRenamed(c, prefix + c)
    return left.join(right, "game_id", "inner")


def distinct_keys(df: DataFrame, column: str, filter_column: str | None = None, values: Iterable | None = None) -> DataFrame:
    """Distinct non-null values of ``column``, optionally filtered by ``filter_column IN values``."""
    if filter_column is not None:
        df = filter_in(df, filter_column, values)
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def one_row_per_key(batch: DataFrame, key: str) -> DataFrame:
    """Merge rows that share a key, keeping the smallest of the differing rows.

    The choice is deterministic, so loading the same feed again keeps the
    same row.  ``min`` is a partial aggregate: a key repeated many times is
    reduced inside each task before the shuffle.
    """
    others = [c for c in batch.columns if c != key]
    return (
        batch.groupBy(key)
        .agg(F.min(F.struct(*others)).alias("_r"))
        .select(key, *[F.col(f"_r.{c}").alias(c) for c in others])
    )
