"""Nested feed responses: arrays of records inside a document.

The schedule nests games inside game dates; the bracket and the player
movements hold arrays of records.  ``flatten_records`` turns such an array
into one row per record with its 0-based position, without ever collecting a
document to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_records(
    payloads: DataFrame, path: str, keep: list[str] | None = None, offset: str | None = None
) -> DataFrame:
    """One row per element of the record array at ``path`` (``record_pos`` from 0).

    A long response may arrive as pages; ``offset`` names the payload column
    that holds a page's first position, so ``record_pos`` counts from the
    start of the whole response rather than of the page.
    """
    keep = list(keep or [])
    exploded = payloads.select(
        *keep,
        (F.col(offset) if offset else F.lit(0)).alias("_offset"),
        F.posexplode(F.col(path)).alias("_pos", "_r"),
    )
    return exploded.select(*keep, (F.col("_offset") + F.col("_pos")).cast("int").alias("record_pos"), "_r.*")


def flatten_schedule_payloads(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Schedule documents to one row per game with its ``gameDate``: dates first, then games.

    Exploding one level at a time keeps a date with a NULL game list from
    dropping the whole schedule (``flatten`` would return NULL).
    """
    keep = list(keep or [])
    dates = payloads.select(*keep, F.explode(F.col("leagueSchedule.gameDates")).alias("_d"))
    return dates.select(*keep, "_d.gameDate", F.inline(F.col("_d.games")))


def coerce_float_ids(df: DataFrame, columns: list[str], to: str = "int") -> DataFrame:
    """Ids sent as floats (``1610612737.0``) as integers; NULL stays NULL."""
    return df.select(*[F.col(c).try_cast(to).alias(c) if c in columns else F.col(c) for c in df.columns])


def flatten_movements(responses: DataFrame) -> DataFrame:
    """Player-movement responses to typed rows (one per record, ids as integers).

    ``responses`` has a ``year`` and a ``records`` array of movement structs.
    When a year's response is sent in pages, each page also has a
    ``first_pos`` column (its first record's position within the year).
    """
    offset = "first_pos" if "first_pos" in responses.columns else None
    flat = flatten_records(responses, "records", keep=["year"], offset=offset)
    return coerce_float_ids(flat, ["team_id", "player_id"]).select(
        F.col("year").cast("int"),
        "record_pos",
        "transaction_type",
        "transaction_date",
        "transaction_description",
        "groupsort",
        "team_id",
        "player_id",
    )
