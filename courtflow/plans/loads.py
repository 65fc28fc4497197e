"""Load jobs: build each table from the feeds, load it, then repair it in place.

Data order matters: teams, then standings and their seed correction, then
games and their series repair (which reads corrected seeds), then playoffs
and their team backfill (which reads repaired series numbers), then players,
draft (latest pick kept), transactions, lineups and plays.  Repairs read the
stored table, so they see earlier loads and the new batch together.

Every job can run again on the same feeds without changing any table.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow import session
from courtflow.operators import plays as plays_ops
from courtflow.operators import repairs, tables
from courtflow.operators.relational import one_row_per_key, pending_games
from courtflow.schemas import LOAD_ORDER, WRITE_TIME
from courtflow.sources.feeds import Feeds
from courtflow.sources.warehouse import Warehouse


def load_teams(feeds: Feeds, wh: Warehouse, start: int = 2001, end: int = 2020, mode: str = "append") -> DataFrame:
    batch = tables.build_teams(tables.expand_team_seasons(feeds.team_spans, start, end), feeds.team_details)
    wh.load(batch, "teams", mode)
    return wh.read("teams")


def load_standings(
    feeds: Feeds,
    wh: Warehouse,
    mode: str = "append",
    corrections: Iterable[tuple] = repairs.DEFAULT_SEED_CORRECTIONS,
) -> DataFrame:
    """Load standings, then apply the seed corrections to the stored table."""
    wh.load(tables.build_standings(feeds.standings), "standings", mode)
    wh.create("teams")
    fixes = repairs.corrections_frame(wh.spark, corrections)
    stored = wh.read("standings")
    fixed = repairs.correct_seeds(stored, wh.read("teams"), fixes)
    changed = fixed.join(stored.select("team_season_id", F.col("playoff_seed").alias("_old")), "team_season_id")
    if not changed.where(~F.col("playoff_seed").eqNullSafe(F.col("_old"))).isEmpty():
        wh.replace("standings", fixed)
    return wh.read("standings")


def load_games(feeds: Feeds, wh: Warehouse, mode: str = "append") -> DataFrame:
    """Load games, then infer and number missing playoff series in the stored table."""
    wh.load(tables.build_games(feeds.schedule, feeds.series_games), "games", mode)
    repair_stored_games(wh)
    return wh.read("games")


def refresh_games(feeds: Feeds, wh: Warehouse) -> DataFrame:
    """Replay the schedule's landings so each stored game shows its latest state.

    Rows landed before a game's latest landing are loaded in append mode,
    then the latest landing is upserted, so a game stored while in progress
    is replaced by its final state.
    """
    comp = feeds.schedule.where(tables.is_competitive(F.col("game_id"), F.col("game_status")))
    latest_at = comp.groupBy("game_id").agg(F.max("landed_at").alias("_latest"))
    marked = comp.join(latest_at, "game_id")
    earlier = marked.where(F.col("landed_at") < F.col("_latest")).drop("_latest")
    latest = marked.where(F.col("landed_at") == F.col("_latest")).drop("_latest")
    wh.load(tables.build_games(earlier, feeds.series_games), "games", "append")
    wh.load(tables.build_games(latest, feeds.series_games), "games", "upsert")
    return wh.read("games")


def repair_stored_games(wh: Warehouse) -> None:
    for t in ("teams", "standings"):
        wh.create(t)
    stored = wh.read("games")
    inferred = repairs.infer_series(stored, wh.read("standings"), wh.read("teams"))
    if not inferred.isEmpty():
        wh.replace("games", repairs.backfill_series_games(stored, inferred))


def load_playoffs(feeds: Feeds, wh: Warehouse, mode: str = "append") -> DataFrame:
    """Load the bracket, then fill unknown series teams from each series' game 1."""
    wh.load(tables.build_playoffs(feeds.bracket), "playoffs", mode)
    for t in ("games", "standings"):
        wh.create(t)
    stored = wh.read("playoffs")
    filled = repairs.backfill_series_teams(stored, wh.read("games"), wh.read("standings"))
    if not stored.where(F.col("higher_seed_team_id").isNull()).isEmpty():
        wh.replace("playoffs", filled)
    return wh.read("playoffs")


def load_players(feeds: Feeds, wh: Warehouse, mode: str = "append") -> DataFrame:
    wh.load(tables.build_players(feeds.players), "players", mode)
    return wh.read("players")


def load_draft(feeds: Feeds, wh: Warehouse, mode: str = "append") -> DataFrame:
    """Load draft picks, then delete every pick before a player's latest season.

    A player listed with two different picks of one season is stored once.
    """
    batch = one_row_per_key(tables.build_draft(feeds.draft), "draft_id")
    wh.load(batch, "draft", mode, check_unique=False)
    stored = wh.read("draft")
    kept = repairs.keep_latest_pick(stored)
    if not stored.join(kept.select("draft_id"), "draft_id", "left_anti").isEmpty():
        wh.replace("draft", kept)
    return wh.read("draft")


def load_transactions(feeds: Feeds, wh: Warehouse, mode: str = "append") -> DataFrame:
    """Load movements; repeated movements hash to one id and are stored once."""
    batch = one_row_per_key(tables.build_transactions(feeds.movements), "transaction_id")
    wh.load(batch, "transactions", mode, check_unique=False)
    return wh.read("transactions")


def load_lineups(
    feeds: Feeds, wh: Warehouse, start: int = 2001, team_id_offset: int = 1, mode: str = "append"
) -> DataFrame:
    """Load lineups; a player listed twice in one game is stored once.

    Merging rows per key already absorbs exact repeats (the smallest row of a
    key is the same however often it repeats), so the logs are not
    deduplicated separately: one exchange instead of two.
    """
    batch = one_row_per_key(tables.build_lineups(feeds.game_logs, start, team_id_offset, dedupe=False), "lineup_id")
    wh.load(batch, "lineups", mode, check_unique=False)
    return wh.read("lineups")


def plays_for_games(raw_plays: DataFrame, game_ids: DataFrame) -> DataFrame:
    """Parsed plays of the chosen games only, clustered by ranges of games.

    Other games' raw rows are dropped before the parser moves any, by a semi join
    that Spark broadcasts where the list of ids is small.
    """
    ids = game_ids.select("game_id").distinct()
    return plays_ops.build_plays(raw_plays.join(ids, "game_id", "left_semi"), by_range=True)


def load_plays(feeds: Feeds, wh: Warehouse, start: int = 2001, end: int = 2020, mode: str = "append") -> DataFrame:
    """Parse and store the plays of the stored games in the season range.

    ``append`` takes the games that have no plays yet.  They are found from the
    stored tables before any play is parsed, so a load stopped part way resumes
    where it stopped: each write commits whole games.  ``upsert`` replaces the
    plays of all games in the range, so a game first stored in progress ends
    complete.
    """
    for t in ("games", "plays"):
        wh.create(t)
    games = wh.read("games")
    if mode == "upsert":
        return reload_game_plays(feeds, wh, games.where(F.col("season").between(start, end)))
    # Later reads of the id list must not see the plays that this load adds.
    todo = pending_games(games, wh.read("plays"), start, end).checkpoint(eager=True)
    # The batch holds only games with no stored plays, so no key can clash.
    wh.append_disjoint(plays_for_games(feeds.plays, todo), "plays", clustered_by_game=True)
    return wh.read("plays")


def reload_game_plays(feeds: Feeds, wh: Warehouse, game_ids: DataFrame) -> DataFrame:
    """Replace the stored plays of ``game_ids`` by freshly parsed plays.

    All stored plays of these games go, so a game whose feed got shorter, or
    gives no plays any more, keeps no stale ones.  The list of games is stored as a
    table, whose size Spark knows, so a short one does not make it move all raw rows.
    """
    ids = session.stored(game_ids.select("game_id").distinct())
    batch = plays_for_games(feeds.plays, ids)
    wh.upsert(batch, "plays", replace_by="game_id", check_unique=False, replaced=ids, clustered_by_game=True)
    return wh.read("plays")


def refresh_games_and_plays(feeds: Feeds, wh: Warehouse, start: int = 2001, end: int = 2020) -> DataFrame:
    """Load games and plays again in place of what is stored; returns ``games_with_plays``.

    Games first stored in progress end with their final score and all of their
    plays, whatever earlier loads stored, and running it again changes nothing.
    """
    load_games(feeds, wh, mode="upsert")
    load_plays(feeds, wh, start, end, mode="upsert")
    return games_with_plays(wh)


def games_with_plays(wh: Warehouse) -> DataFrame:
    """The stored games with the number, points and greatest id of their stored plays."""
    made = F.when(F.col("event_name").isin("FG Make", "FT Make"), F.col("event_value"))
    totals = wh.read("plays").groupBy("game_id").agg(
        F.count(F.lit(1)).alias("play_count"), F.sum(made).alias("play_points"), F.max("play_id").alias("max_play_id")
    )
    return wh.read("games").drop(WRITE_TIME).join(totals, "game_id", "left").fillna(0, ["play_count", "play_points"])


def landing_digests(raw_plays: DataFrame) -> DataFrame:
    """``game_id, digest`` of the distinct rows that each game landed with.

    Neither repeated rows nor their order make a difference.  Copies are merged
    within each task, so a game that landed many times over arrives as one.  Rows
    travel as two 64-bit hashes and are summed up in their tasks, so a game's
    digest takes a few bytes to put together, however long the game.
    """
    row = plays_ops.content_key(raw_plays.columns)
    hashes = [F.xxhash64(row).alias("h1"), F.xxhash64(F.lit("2"), row).alias("h2")]
    rows = raw_plays.select("game_id", *hashes).distinct()
    found = rows.groupBy("game_id").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    return found.select("game_id", F.concat_ws(".", "n", "h1", "h2").alias("digest"))


def load_changed_games(feeds: Feeds, wh: Warehouse) -> DataFrame:
    """Parse and store the plays of those games only whose landed rows are new or have changed.

    Returns ``game_id`` and ``status`` (``new``, ``changed`` or ``unchanged``) of every
    competitive game that has landed plays.  What tells changes the next time is
    stored after the plays, so a load that stops part way is done again.
    """
    competitive = tables.competitive_games(feeds.schedule).select("game_id")
    landed = landing_digests(feeds.plays.join(competitive, "game_id", "left_semi"))
    before = wh.kept("play_digests")
    if before is None:
        before = wh.spark.createDataFrame([], landed.schema)
    known = before.withColumnRenamed("digest", "known")
    status = F.when(F.col("known").isNull(), "new").when(F.col("known") != F.col("digest"), "changed").otherwise("unchanged")
    found = landed.join(known, "game_id", "left").select("game_id", "digest", status.alias("status")).checkpoint()
    todo = found.where("status != 'unchanged'")
    if not todo.isEmpty():
        reload_game_plays(feeds, wh, todo)
        gone = before.join(found, "game_id", "left_anti")
        wh.keep("play_digests", found.select("game_id", "digest").unionByName(gone))
    return found.select("game_id", "status")


def load_warehouse(
    feeds: Feeds,
    wh: Warehouse,
    start: int = 2001,
    end: int = 2020,
    mode: str = "append",
    corrections: Iterable[tuple] = repairs.DEFAULT_SEED_CORRECTIONS,
) -> DataFrame:
    """Build, repair and load all nine tables; returns each table's row count."""
    load_teams(feeds, wh, start, end, mode)
    load_standings(feeds, wh, mode, corrections)
    load_games(feeds, wh, mode)
    load_playoffs(feeds, wh, mode)
    load_players(feeds, wh, mode)
    load_draft(feeds, wh, mode)
    load_transactions(feeds, wh, mode)
    load_lineups(feeds, wh, start, 1, mode)
    load_plays(feeds, wh, start, end, mode)
    return row_counts(wh, LOAD_ORDER)


def row_counts(wh: Warehouse, names: Iterable[str]) -> DataFrame:
    """One row per table with its stored row count, 0 for an empty table, computed in one Spark job."""
    counts = [
        wh.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in names
    ]
    return reduce(DataFrame.unionByName, counts)
