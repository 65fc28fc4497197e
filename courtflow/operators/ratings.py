"""What a player is worth, with the other players on court taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from courtflow.operators.on_court import players_on_court
from courtflow.session import stored

#: Stands for the points that any team scores, among the ids of players.
BASE = ""


def lineup_results(plays: DataFrame) -> DataFrame:
    """Possessions and points of every pairing of players, per game and team.

    One row for a team's players and its opponents that met in a game for at
    least one possession; plays with nobody known on one side do not count.
    """
    made = F.when(F.col("event_name").isin("FG Make", "FT Make"), F.col("event_value"))
    meetings = plays.select("play_id", "team_id", "possession", made.alias("points")).join(players_on_court(plays), "play_id")
    return (
        meetings.where(F.col("players").isNotNull() & F.col("opp_players").isNotNull())
        .groupBy("game_id", "team_id", "players", "opp_players")
        .agg(F.sum("possession").alias("possessions"), F.coalesce(F.sum("points"), F.lit(0)).alias("points"))
        .where("possessions > 0")
    )


def solve(matrix: DataFrame, known: DataFrame, precision: float = 1e-10, rounds: int = 1000) -> DataFrame:
    """``id, value`` that solve ``matrix`` times ``value`` = ``target``, by conjugate gradients.

    ``matrix`` has ``id, other, weight`` and is symmetric and positive definite;
    ``known`` has ``id, target`` and the matrix's ``diagonal``.  A round multiplies the
    matrix by one direction, a join and an aggregation over its entries, and stores
    one row per id.  Four sums, taken while that is written, are all that reaches
    Spark's driver.  Ends when what is left is under ``precision`` of the start.
    """
    state = known.select(
        "id",
        "diagonal",
        F.lit(0.0).alias("value"),
        F.col("target").alias("rest"),
        (F.col("target") / F.col("diagonal")).alias("direction"),
    )
    start = left = known.agg(F.sum(F.col("target") * F.col("target") / F.col("diagonal"))).first()[0] or 0.0
    for _ in range(rounds):
        if left <= start * precision**2:
            break
        ahead = state.select(F.col("id").alias("other"), "direction")
        parts = matrix.join(ahead, "other").select("id", (F.col("weight") * F.col("direction")).alias("part"))
        merged = parts.unionByName(state, allowMissingColumns=True).groupBy("id")
        image = merged.agg(F.sum("part").alias("image"), *[F.max(c).alias(c) for c in state.columns[1:]])
        sums = Observation()
        products = [("rest", "rest"), ("rest", "image"), ("image", "image")]
        step = stored(
            image.observe(
                sums,
                F.sum(F.col("direction") * F.col("image")).alias("along"),
                *[F.sum(F.col(a) * F.col(b) / F.col("diagonal")).alias(f"{a} {b}") for a, b in products],
            )
        )
        along, rest, mixed, moved = (sums.get[name] for name in ("along", *map(" ".join, products)))
        if rest <= start * precision**2:  # what was foretold of it below is blurred by rounding
            break
        length = rest / along
        left = max(0.0, rest - 2 * length * mixed + length * length * moved)
        rest_now = F.col("rest") - length * F.col("image")
        state = step.select(
            "id",
            "diagonal",
            (F.col("value") + length * F.col("direction")).alias("value"),
            rest_now.alias("rest"),
            (rest_now / F.col("diagonal") + left / rest * F.col("direction")).alias("direction"),
        )
    return state.select("id", "value")


def adjusted_plus_minus(plays: DataFrame, penalty: float = 1000.0) -> DataFrame:
    """Points that each player adds per 100 possessions, whoever else is on court.

    A ridge regression over all pairings of ``lineup_results``: a team's points per
    possession are a common base, plus the values of its players, less those of its
    opponents.  Pairings weigh by their possessions, and ``penalty`` draws players
    with few of them towards 0.  Returns ``player_id``, the ``possessions`` that the
    player was on court for, and ``rating``.

    Pairings are folded into one weight for each two players who met, so the rounds
    of the solution no longer grow with the number of games.
    """
    pairings = stored(lineup_results(plays)).select(
        "possessions", "points", F.split("players", ",").alias("own"), F.split("opp_players", ",").alias("others")
    )

    def sign(player):
        return F.array_contains("own", player).cast("int") - F.array_contains("others", player).cast("int")

    signed = F.transform(F.array_union("own", "others"), lambda p: F.struct(p.alias("id"), sign(p).alias("sign")))
    base = F.array(F.struct(F.lit(BASE).alias("id"), F.lit(1).alias("sign")))
    members = stored(pairings.select("possessions", "points", F.concat(signed, base).alias("members")))
    one = members.select("*", F.explode("members").alias("one"))
    totals = stored(
        one.groupBy("one.id").agg(
            F.sum("possessions").alias("possessions"),
            F.sum(F.col("points") * F.col("one.sign")).cast("double").alias("target"),
        )
    )
    shared = F.col("possessions") * F.col("one.sign") * F.col("two.sign")
    met = (
        one.select("possessions", "one", F.explode("members").alias("two"))
        .groupBy(F.col("one.id").alias("id"), F.col("two.id").alias("other"))
        .agg(F.sum(shared).cast("double").alias("weight"))
    )
    drawn = F.when((F.col("id") == F.col("other")) & (F.col("id") != BASE), penalty).otherwise(0.0)
    matrix = stored(met.withColumn("weight", F.col("weight") + drawn))
    diagonal = matrix.where("id = other").select("id", F.col("weight").alias("diagonal"))
    values = solve(matrix, stored(totals.join(diagonal, "id")))
    return (
        totals.where(F.col("id") != BASE)
        .join(values, "id")
        .select(F.col("id").alias("player_id"), "possessions", (100 * F.col("value")).alias("rating"))
    )
