"""Training examples from conversations, once from every participant's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """``text`` with a backslash in each marker that it holds, so that it cannot end its own turn."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|im_", r"<$1\\|im_")


def rotate_perspectives(turns: DataFrame, turns_per_part: int = 512) -> DataFrame:
    """Render every conversation once for each of its participants, with that one as the assistant.

    Takes ``conv_id, turn, role, text``; a role is a speaker's name, and
    ``system`` marks instructions, which are no participant's.  The other speakers
    become users whose names stand in the turn's header.  ``loss_spans`` are the
    character ranges ``[start, stop)`` of the assistant's own words with their end
    marker: what a model should learn to write.

    Returns ``conv_id, speaker, part, n_turns, text, loss_spans``.  A conversation
    of over ``turns_per_part`` turns comes in parts, cut where the turn number
    reaches a multiple of it; its parts in order are the whole dialogue, and no
    task holds more than a part.  Exact repeats of a turn are rendered once; turns
    with the same number follow by role and text; turns without a number come
    first, in part -1.  A turn without a role is a user without a name, a null text
    is empty, and a conversation without participants gives no row.
    """
    rows = turns.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(-1)).cast("long").alias("part"),
        F.col("turn").cast("long").alias("turn"),
        "role",
        _plain(F.col("text")).alias("said"),
    ).distinct()
    parts = rows.groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "said"))).alias("turns")
    )
    speakers = (
        turns.where("role != 'system'").select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    )
    sides = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))

    def header(turn: Column) -> Column:
        kind = (
            F.when(turn["role"] == F.col("speaker"), "assistant")
            .when(turn["role"] == "system", "system")
            .when(turn["role"].isNull(), "user")
            .otherwise(F.concat(F.lit("user name="), _plain(F.regexp_replace(turn["role"], r"\s", "_"))))
        )
        return F.concat(F.lit(OPEN), kind, F.lit("\n"))

    heads = sides.withColumn("heads", F.transform("turns", header))
    pieces = F.zip_with("heads", "turns", lambda h, t: F.concat(h, t["said"], F.lit(CLOSE + "\n")))
    rendered = heads.withColumn("pieces", pieces)
    nothing = F.expr("struct(0L as at, cast(array() as array<struct<start: bigint, stop: bigint>>) as spans)")
    steps = F.zip_with(
        "turns",
        F.arrays_zip("heads", "pieces"),
        lambda t, p: F.struct(
            F.coalesce(t["role"] == F.col("speaker"), F.lit(False)).alias("own"),
            F.length(p["heads"]).cast("long").alias("head"),
            F.length(p["pieces"]).cast("long").alias("all"),
        ),
    )
    spans = F.aggregate(
        steps,
        nothing,
        lambda done, s: F.struct(
            (done["at"] + s["all"]).alias("at"),
            F.when(
                s["own"],
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            (done["at"] + s["head"]).alias("start"), (done["at"] + s["all"] - 1).alias("stop")
                        )
                    ),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return rendered.select(
        "conv_id",
        "speaker",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join("pieces", "").alias("text"),
        spans.alias("loss_spans"),
    )
