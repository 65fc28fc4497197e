"""Runnable jobs: each takes a session and a feed folder and returns a DataFrame.

These are the entry points a scheduler calls.  Each reads the landed feeds
it needs (lazily; Catalyst prunes columns and pushes filters into the scan),
composes the operators, and returns the result without collecting it.  Jobs
that load the warehouse write into ``warehouse_root``; when it is not given,
a fresh folder under the cluster's shared checkpoint folder is used.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.operators import (
    audits,
    constraints,
    on_court,
    plays,
    possessions,
    predictions,
    quality,
    ratings,
    relational,
    repairs,
    rotations,
    shooting,
    tables,
)
from courtflow.plans import loads
from courtflow.schemas import WRITE_TIME
from courtflow.session import scratch_path, stored
from courtflow.sources import jdbc
from courtflow.sources.feeds import Feeds
from courtflow.sources.landed_json import JsonFeeds
from courtflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SEASON_START = 2001
SEASON_END = 2020


def _warehouse(spark: SparkSession, warehouse_root: str | None) -> Warehouse:
    """The warehouse at ``warehouse_root``, or a fresh one under the shared checkpoint folder."""
    return Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))


# --- shared inputs --------------------------------------------------------


def built_plays(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The plays table built from every row of the play-by-play feed."""
    return plays.build_plays(Feeds(spark, feed_dir).plays)


def built_games(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The games table built from the schedule (latest landing per game) and series feeds."""
    f = Feeds(spark, feed_dir)
    return tables.build_games(f.schedule, f.series_games)


def built_teams(spark: SparkSession, feed_dir: str, start: int = SEASON_START, end: int = SEASON_END) -> DataFrame:
    """The teams table for the season range: team spans expanded to seasons, with first detail rows."""
    f = Feeds(spark, feed_dir)
    return tables.build_teams(tables.expand_team_seasons(f.team_spans, start, end), f.team_details)


def built_standings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The standings table (record, seed, league rank per team-season) from the standings feed."""
    return tables.build_standings(Feeds(spark, feed_dir).standings)


def corrected_standings(spark: SparkSession, feed_dir: str, corrections=repairs.DEFAULT_SEED_CORRECTIONS) -> DataFrame:
    """Standings with the known wrong playoff seeds replaced."""
    return repairs.correct_seeds(
        built_standings(spark, feed_dir), built_teams(spark, feed_dir), repairs.corrections_frame(spark, corrections)
    )


def repaired_games(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Games with missing playoff series inferred from corrected seeds."""
    return repairs.repair_games(
        built_games(spark, feed_dir), corrected_standings(spark, feed_dir), built_teams(spark, feed_dir)
    )


def events(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw play rows split into events (assists, double fouls, blocks and steals become their own)."""
    return plays.split_events(Feeds(spark, feed_dir).plays)


# --- play-by-play ---------------------------------------------------------


def run_build_plays(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The plays table parsed from every row of the play-by-play feed."""
    return built_plays(spark, feed_dir)


def run_split_events(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each raw play row as zero, one or two events, with the event text and players."""
    return events(spark, feed_dir).select(
        "game_id",
        "row_pos",
        "sub_pos",
        "text",
        "player1_id",
        "player1_team_id",
        "player2_id",
        "player2_team_id",
        "score",
    )


def run_number_plays(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The play id of every event: game id plus its position after splitting."""
    return plays.number_plays(events(spark, feed_dir))


def run_carry_score(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The score of every event, carried forward from the last scoring event (0 - 0 at the start)."""
    return plays.carry_score(events(spark, feed_dir))


def run_attribute_events(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Whether each event belongs to a player, a team or nobody."""
    return plays.attribute_events(events(spark, feed_dir))


def run_classify_events(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Name, value, detail and possession flag of every event by the ordered text rules."""
    return plays.classify_events(events(spark, feed_dir))


def run_classify_shots(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Makes and misses: free throw or field goal, points, attempt number and possession."""
    return plays.classify_shots(events(spark, feed_dir))


def run_classify_fouls(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The foul type of every foul event (NULL when the text gives no known type)."""
    return plays.classify_fouls(events(spark, feed_dir))


def run_classify_stoppages(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Timeouts and violations with the subtype named in their text."""
    return plays.classify_stoppages(events(spark, feed_dir))


def run_classify_rebounds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rebounds judged offensive or defensive from the previous event, with the shooter."""
    return plays.classify_rebounds(events(spark, feed_dir))


# --- statistics and audits --------------------------------------------------


def run_box_score(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fifteen counting statistics per player and game, from the parsed plays."""
    return audits.box_score(built_plays(spark, feed_dir))


def run_team_box_score(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Team totals per game, team rebounds and team fouls included."""
    return audits.team_box_score(built_plays(spark, feed_dir))


def run_season_player_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Season totals and games played per player and game type."""
    return audits.season_player_totals(audits.box_score(built_plays(spark, feed_dir)), built_games(spark, feed_dir))


def run_team_possessions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Possessions ended and plays per team and game."""
    return audits.team_possessions(built_plays(spark, feed_dir))


def run_score_mismatches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Audit: team-games whose summed made shots differ from the official score."""
    return audits.score_mismatches(built_plays(spark, feed_dir), built_games(spark, feed_dir))


def run_final_score_mismatches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Audit: games whose last carried play score differs from the official score."""
    return audits.final_score_mismatches(built_plays(spark, feed_dir), built_games(spark, feed_dir))


def run_event_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Events and games per season and event name: how much the classifier leaves unnamed."""
    return audits.event_counts(built_plays(spark, feed_dir), built_games(spark, feed_dir))


def run_player_lineup_minutes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Audit: lineup rows with zero or no seconds for players who have plays in that game."""
    lineups = tables.build_lineups(Feeds(spark, feed_dir).game_logs)
    return audits.player_lineup_minutes(built_plays(spark, feed_dir), lineups)


def run_series_game_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Audit: playoff games numbered out of start-time order within their series."""
    return audits.series_game_order(built_games(spark, feed_dir))


def run_play_clock_regressions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Audit: plays whose game clock goes up from the previous play of the period."""
    return audits.play_clock_regressions(built_plays(spark, feed_dir))


def run_next_shot_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How likely each player is to take and make the next shot after a make or a miss."""
    return shooting.next_shot_rates(plays.build_plays(Feeds(spark, feed_dir).rotation_plays))


def run_unclassified_events(spark: SparkSession, feed_dir: str, season: int = 2005) -> DataFrame:
    """Audit: a season's plays with a team and a player but no event name."""
    games = built_games(spark, feed_dir).where(F.col("season") == season)
    raw = Feeds(spark, feed_dir).plays.join(games.select("game_id"), "game_id", "left_semi")
    return audits.unclassified_events(plays.build_plays(raw), games, season)


def run_repeated_play_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Audit: raw play rows landed again, or replayed at the next position."""
    return audits.repeated_play_rows(Feeds(spark, feed_dir).plays)


def run_orphan_play_games(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Audit: games with play-by-play rows but no game in the games table."""
    return audits.orphan_play_games(Feeds(spark, feed_dir).plays, built_games(spark, feed_dir))


def run_lineup_play_gaps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Audit: players with plays in a game but no lineup row for it."""
    lineups = tables.build_lineups(Feeds(spark, feed_dir).game_logs)
    return audits.lineup_play_gaps(built_plays(spark, feed_dir), lineups)


def run_team_minutes_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Audit: players, seconds played and rows without seconds per team and game."""
    lineups = tables.build_lineups(Feeds(spark, feed_dir).game_logs, SEASON_START, team_id_offset=0)
    return audits.team_minutes_audit(lineups)


def run_standings_record_mismatches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Audit: team-seasons whose record in final regular-season games differs from standings."""
    f = Feeds(spark, feed_dir)
    finals = tables.build_games(f.schedule, f.series_games, final_only=True).where(F.col("game_type") == 0)
    return audits.standings_record_mismatches(finals, built_standings(spark, feed_dir))


def run_team_season_records(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Wins and losses per team, season and game type from final games, home and away."""
    f = Feeds(spark, feed_dir)
    return audits.team_season_records(tables.build_games(f.schedule, f.series_games, final_only=True))


def run_player_season_minutes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Seconds played per player, season and game type, from lineups as stored (one row per key)."""
    logs = Feeds(spark, feed_dir).game_logs
    lineups = relational.one_row_per_key(tables.build_lineups(logs, dedupe=False), "lineup_id")
    return audits.player_season_minutes(lineups, built_games(spark, feed_dir))


def run_series_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Games won by each side of every playoff series, after the series repairs."""
    f = Feeds(spark, feed_dir)
    games = repaired_games(spark, feed_dir)
    playoffs = repairs.backfill_series_teams(
        tables.build_playoffs(f.bracket), games, corrected_standings(spark, feed_dir)
    )
    return audits.series_results(playoffs, games)


def run_game_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Audit: distinct games per season and game type."""
    return audits.game_counts(built_games(spark, feed_dir))


def run_lineup_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Audit: distinct games per season and game type that have lineups."""
    lineups = tables.build_lineups(Feeds(spark, feed_dir).game_logs)
    return audits.lineup_coverage(built_games(spark, feed_dir), lineups)


def run_playoff_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Audit: distinct games per season and game type whose series is in the bracket."""
    playoffs = tables.build_playoffs(Feeds(spark, feed_dir).bracket)
    return audits.playoff_coverage(built_games(spark, feed_dir), playoffs)


def run_play_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Audit: per season and game type, all games and games with plays."""
    return audits.play_coverage(built_games(spark, feed_dir), built_plays(spark, feed_dir))


def run_distinct_game_seasons(spark: SparkSession, feed_dir: str, game_types=(0, 2)) -> DataFrame:
    """Seasons that have a game of the given types (regular season and playoffs by default)."""
    return audits.distinct_game_seasons(built_games(spark, feed_dir), list(game_types))


# --- feeds and table builders ------------------------------------------------


def run_flatten_schedule(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The schedule flattened to one typed row per game and landing."""
    return tables.flatten_schedule(Feeds(spark, feed_dir).schedule)


def run_expand_team_seasons(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each franchise's year span as one row per season in the season range."""
    return tables.expand_team_seasons(Feeds(spark, feed_dir).team_spans, SEASON_START, SEASON_END)


def run_build_teams(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The teams table: each team-season with its first detail row."""
    return built_teams(spark, feed_dir)


def run_build_standings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The standings table with the packed team-season key."""
    return built_standings(spark, feed_dir)


def run_competitive_games(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Regular, play-in and playoff games in progress or final, with the game type."""
    return tables.competitive_games(Feeds(spark, feed_dir).schedule)


def run_localize_game_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each game's local start time (converted by arena state up to 2003, given afterwards)."""
    return tables.localize_game_times(Feeds(spark, feed_dir).schedule)


def run_build_games(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The games table."""
    return built_games(spark, feed_dir)


def run_attach_series(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each game's playoff series id and game number (the last matching series row wins)."""
    f = Feeds(spark, feed_dir)
    comp = tables.latest_landing(
        f.schedule.where(tables.is_competitive(F.col("game_id"), F.col("game_status")))
    ).select("game_id", "season")
    return tables.attach_series(comp, f.series_games).select("game_id", "season", "series_id", "series_game")


def run_normalize_series_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bracket series ids rewritten to the 9-digit form the games table uses."""
    return tables.normalize_series_ids(Feeds(spark, feed_dir).bracket)


def run_build_playoffs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The playoffs table: one row per bracket series, unknown teams and seeds as NULL."""
    return tables.build_playoffs(Feeds(spark, feed_dir).bracket)


def run_build_players(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The players table: full name, height in centimetres, weight in kilograms."""
    return tables.build_players(Feeds(spark, feed_dir).players)


def run_build_draft(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Real draft picks, season shifted to its end year, with the packed draft key."""
    return tables.build_draft(Feeds(spark, feed_dir).draft)


def run_build_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Player movements with a content-hash id, a date and integer ids."""
    return tables.build_transactions(Feeds(spark, feed_dir).movements)


def run_build_lineups(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per player and game with seconds played."""
    return tables.build_lineups(Feeds(spark, feed_dir).game_logs, SEASON_START, 1)


def run_games_in_seasons(spark: SparkSession, feed_dir: str, seasons=(2001, 2005, 2019, 2020)) -> DataFrame:
    """Games of the chosen seasons."""
    games = relational.filter_in(built_games(spark, feed_dir), "season", list(seasons))
    return games.select("game_id", "season", "game_type", "home_team_id", "away_team_id")


def run_join_plays_games(spark: SparkSession, feed_dir: str, names=("FG Make", "FT Make")) -> DataFrame:
    """Made shots with their game's season, type and teams attached."""
    joined = relational.join_on_game(
        built_plays(spark, feed_dir), built_games(spark, feed_dir), "event_name", list(names)
    )
    return joined.select(
        "play_id",
        "game_id",
        "event_name",
        "event_value",
        "team_id",
        "season",
        "game_type",
        "home_team_id",
        "away_team_id",
    )


# --- repairs -------------------------------------------------------------


def run_correct_seeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Standings with the known wrong playoff seeds replaced (the default corrections)."""
    return corrected_standings(spark, feed_dir).select("team_season_id", "season", "team_id", "playoff_seed")


def run_infer_series(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Round and series id inferred from seeds and conferences for playoff games without a series."""
    return repairs.infer_series(built_games(spark, feed_dir), built_standings(spark, feed_dir), built_teams(spark, feed_dir))


def run_backfill_series_games(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The games table with inferred series written back and their games numbered."""
    games = repairs.repair_games(built_games(spark, feed_dir), built_standings(spark, feed_dir), built_teams(spark, feed_dir))
    return games.select("game_id", "series_id", "series_game")


def run_backfill_series_teams(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The playoffs table with unknown series teams and seeds filled from each series' first game."""
    standings = corrected_standings(spark, feed_dir)
    filled = repairs.backfill_series_teams(
        tables.build_playoffs(Feeds(spark, feed_dir).bracket), repaired_games(spark, feed_dir), standings
    )
    return filled.select("series_id", "higher_seed_team_id", "higher_seed", "lower_seed_team_id", "lower_seed")


def run_keep_latest_pick(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Draft picks of each player's latest draft season only."""
    return repairs.keep_latest_pick(run_build_draft(spark, feed_dir)).select("draft_id", "player_id", "season")


# --- checks ---------------------------------------------------------------


def run_constraint_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rule breaks in the built batches of plays, lineups, games, standings,
    playoffs and transactions, against built parent tables."""
    f = Feeds(spark, feed_dir)
    games = built_games(spark, feed_dir)
    batches = {
        "plays": built_plays(spark, feed_dir),
        "lineups": tables.build_lineups(f.game_logs),
        "games": games,
        "standings": built_standings(spark, feed_dir),
        "playoffs": tables.build_playoffs(f.bracket),
        "transactions": tables.build_transactions(f.movements),
    }
    parents = {
        "teams": built_teams(spark, feed_dir),
        "games": games,
        "players": tables.build_players(f.players),
    }
    return constraints.check_constraints(batches, parents)


def quarantine_and_load(spark: SparkSession, feed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Set aside feed rows that cannot be typed, store the report, load the rest.

    The report is written to the ``quarantine`` side folder of the warehouse;
    players and games are loaded without their quarantined rows, and plays
    without quarantined plays.  Plays are parsed once: the parse is staged
    as a table in the shared checkpoint folder, the report reads
    its unknown fouls from there, and the load drops them by the same rule.
    """
    wh = _warehouse(spark, warehouse_root)
    f = Feeds(spark, feed_dir)
    parsed = stored(built_plays(spark, feed_dir))
    report = quality.quarantine_rows(f.players, f.schedule, parsed)
    side = f"{wh.root}/quarantine"
    report.write.mode("overwrite").parquet(side)
    stored_report = spark.read.parquet(side)

    def rejected(table: str) -> DataFrame:
        return stored_report.where(F.col("table_name") == table).select("row_key").distinct()

    players = f.players.join(rejected("feed_players"), F.col("person_id").cast("string") == F.col("row_key"), "left_anti")
    # Another landing of the same game may be good, so rows are judged one by one.
    schedule = f.schedule.where(~quality.has_bad_time())
    wh.load(tables.build_players(players), "players")
    wh.load(tables.build_games(schedule, f.series_games), "games")
    good_plays = parsed.where(~quality.is_unknown_foul())
    stored_games = wh.read("games").select("game_id")
    wh.load(good_plays.join(stored_games, "game_id", "left_semi"), "plays", check_unique=False)
    return stored_report


def run_quarantine_bad_feed_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The quarantine report of feed rows that cannot be typed; the rest is loaded."""
    return quarantine_and_load(spark, feed_dir)


def jdbc_roundtrip(
    spark: SparkSession,
    feed_dir: str,
    url: str | None = None,
    table: str = "GAMES",
    driver: str | None = None,
) -> DataFrame:
    """Write the games table over JDBC (twice, overwriting) and read it back.

    Without a URL an in-process Derby database is used, which lives inside
    the driver's JVM: enough for a single-machine check, while a cluster
    passes the URL of a shared database.
    """
    if url is None:
        name = scratch_path(spark, "derby").rsplit("/", 1)[-1].replace("-", "_")
        url = f"jdbc:derby:memory:{name};create=true"
        driver = driver or "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    games = built_games(spark, feed_dir).select(
        "game_id",
        "game_time",
        "arena",
        "home_team_id",
        "home_score",
        "away_team_id",
        "away_score",
        "season",
        "game_type",
    )
    jdbc.write_jdbc(games, url, table, mode="overwrite", driver=driver)
    jdbc.write_jdbc(games, url, table, mode="overwrite", driver=driver)
    lo, hi = jdbc.bounds(games, "season")
    back = jdbc.read_jdbc(spark, url, table, "season", lo, hi, 4, driver=driver)
    back = back.toDF(*[c.lower() for c in back.columns])
    return back.select(*[F.col(c).cast(games.schema[c].dataType).alias(c) for c in games.columns])


def run_warehouse_jdbc_roundtrip(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The games table written to a relational database and read back."""
    return jdbc_roundtrip(spark, feed_dir)


# --- warehouse loads ------------------------------------------------------------


def create_warehouse_tables(spark: SparkSession, feed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Create all ten tables if absent (twice, to show it is safe) and describe them."""
    wh = _warehouse(spark, warehouse_root)
    wh.create_all()
    wh.create_all()
    rows = wh.describe()
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")


def run_load_teams(spark: SparkSession, feed_dir: str, warehouse_root: str | None = None, mode: str = "append") -> DataFrame:
    """Load the teams table; returns the stored table."""
    wh = _warehouse(spark, warehouse_root)
    return loads.load_teams(Feeds(spark, feed_dir), wh, SEASON_START, SEASON_END, mode)


def run_load_standings(spark: SparkSession, feed_dir: str, warehouse_root: str | None = None, mode: str = "append") -> DataFrame:
    """Load standings and apply the seed corrections; returns the stored table."""
    wh = _warehouse(spark, warehouse_root)
    f = Feeds(spark, feed_dir)
    loads.load_teams(f, wh, SEASON_START, SEASON_END, mode)
    return loads.load_standings(f, wh, mode)


def run_load_games(spark: SparkSession, feed_dir: str, warehouse_root: str | None = None, mode: str = "append") -> DataFrame:
    """Load games and repair missing playoff series; returns the stored table."""
    wh = _warehouse(spark, warehouse_root)
    f = Feeds(spark, feed_dir)
    loads.load_teams(f, wh, SEASON_START, SEASON_END, mode)
    loads.load_standings(f, wh, mode)
    return loads.load_games(f, wh, mode)


def run_load_playoffs(spark: SparkSession, feed_dir: str, warehouse_root: str | None = None, mode: str = "append") -> DataFrame:
    """Load the bracket and fill unknown series teams; returns the stored table."""
    wh = _warehouse(spark, warehouse_root)
    f = Feeds(spark, feed_dir)
    loads.load_teams(f, wh, SEASON_START, SEASON_END, mode)
    loads.load_standings(f, wh, mode)
    loads.load_games(f, wh, mode)
    return loads.load_playoffs(f, wh, mode)


def run_load_players(spark: SparkSession, feed_dir: str, warehouse_root: str | None = None, mode: str = "append") -> DataFrame:
    """Load the players table; returns the stored table."""
    return loads.load_players(Feeds(spark, feed_dir), _warehouse(spark, warehouse_root), mode)


def run_load_draft(spark: SparkSession, feed_dir: str, warehouse_root: str | None = None, mode: str = "append") -> DataFrame:
    """Load draft picks and keep each player's latest; returns the stored table."""
    return loads.load_draft(Feeds(spark, feed_dir), _warehouse(spark, warehouse_root), mode)


def run_load_transactions(spark: SparkSession, feed_dir: str, warehouse_root: str | None = None, mode: str = "append") -> DataFrame:
    """Load player movements; returns the stored table."""
    return loads.load_transactions(Feeds(spark, feed_dir), _warehouse(spark, warehouse_root), mode)


def run_load_lineups(spark: SparkSession, feed_dir: str, warehouse_root: str | None = None, mode: str = "append") -> DataFrame:
    """Load lineups; returns the stored table."""
    return loads.load_lineups(Feeds(spark, feed_dir), _warehouse(spark, warehouse_root), SEASON_START, 1, mode)


def run_load_plays(spark: SparkSession, feed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load teams, standings and games, then parse and load the plays of pending games."""
    wh = _warehouse(spark, warehouse_root)
    f = Feeds(spark, feed_dir)
    loads.load_teams(f, wh, SEASON_START, SEASON_END)
    loads.load_standings(f, wh)
    loads.load_games(f, wh)
    return loads.load_plays(f, wh, SEASON_START, SEASON_END)


def run_player_plus_minus(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Points scored and conceded per game while each player is on court."""
    return on_court.player_plus_minus(plays.build_plays(Feeds(spark, feed_dir).rotation_plays))


def run_adjusted_plus_minus(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What each player adds per 100 possessions, with the other players on court taken into account."""
    return ratings.adjusted_plus_minus(stored(plays.build_plays(Feeds(spark, feed_dir).rotation_plays)))


def run_possession_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every possession with its team, start, end and points."""
    return possessions.possession_log(plays.build_plays(Feeds(spark, feed_dir).rotation_plays))


def run_game_importance(spark: SparkSession, feed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """How far each game's chance of a home win moved; the chances of all plays are stored as ``play_chances``."""
    wh = _warehouse(spark, warehouse_root)
    parsed = stored(plays.build_plays(Feeds(spark, feed_dir).rotation_plays))
    wh.keep("play_chances", possessions.play_chances(parsed))
    return possessions.game_importance(wh.kept("play_chances"))


def run_shot_action_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The name that play texts use most for each action code of made shots."""
    return shooting.shot_action_names(Feeds(spark, feed_dir).plays)


def run_shot_making(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each player's points from field goals beside the mean of the same kinds of shots."""
    return shooting.shot_making(plays.split_events(Feeds(spark, feed_dir).rotation_plays))


def run_lineup_combinations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Groups of two to five teammates who often play together, with points scored and conceded."""
    return rotations.lineup_combinations(stored(plays.build_plays(Feeds(spark, feed_dir).rotation_plays)))


def run_lineup_roles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Starter, bench or did not play, for every player logged or seen in a game."""
    f = Feeds(spark, feed_dir)
    minutes = tables.build_lineups(f.game_logs, SEASON_START, team_id_offset=0)
    return rotations.lineup_roles(minutes, stored(plays.build_plays(f.rotation_plays)), f.rotation_plays)


def run_draft_outcomes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Players, games, seconds and points by draft position."""
    picks = repairs.keep_latest_pick(run_build_draft(spark, feed_dir))
    minutes = tables.build_lineups(Feeds(spark, feed_dir).game_logs)
    return rotations.draft_outcomes(picks, minutes, run_box_score(spark, feed_dir))


def run_build_game_logs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each team's record, rest and missing players before every final game, with the result."""
    f = Feeds(spark, feed_dir)
    return predictions.build_game_logs(f.schedule, f.game_logs)


def run_predict_games(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The chance of a home win for every game; the log loss of the held-out season is logged."""
    found = predictions.predict_games(run_build_game_logs(spark, feed_dir))
    log.info("mean log loss of the held-out games: %s", predictions.held_out_loss(found))
    return found


def run_load_plays_players(spark: SparkSession, feed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Work out the players on court at each play and load them; returns the stored table."""
    wh = _warehouse(spark, warehouse_root)
    wh.load(on_court.players_on_court(plays.build_plays(Feeds(spark, feed_dir).rotation_plays)), "plays_players")
    return wh.read("plays_players").drop(WRITE_TIME)


def run_load_warehouse(spark: SparkSession, feed_dir: str, warehouse_root: str | None = None, mode: str = "append") -> DataFrame:
    """Build, repair and load all nine tables; returns each table's row count."""
    wh = _warehouse(spark, warehouse_root)
    return loads.load_warehouse(Feeds(spark, feed_dir), wh, SEASON_START, SEASON_END, mode)


def load_json_feeds(spark: SparkSession, landing: str, warehouse_root: str | None = None) -> DataFrame:
    """Load games and plays from JSON responses alone; returns the games with their plays counted."""
    wh = _warehouse(spark, warehouse_root)
    f = JsonFeeds(spark, landing)
    wh.load(tables.build_games(f.schedule, f.series_games), "games")
    loads.load_plays(f, wh, SEASON_START, SEASON_END)
    return loads.games_with_plays(wh).drop("max_play_id")


def run_refresh_games_upsert(spark: SparkSession, feed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replay the schedule's landings: earlier landings appended, latest upserted."""
    wh = _warehouse(spark, warehouse_root)
    f = Feeds(spark, feed_dir)
    loads.refresh_games(f, wh)
    return wh.read("games").select("game_id", "home_score", "away_score", "overtime", "game_type", "season")


def run_reload_game_plays(spark: SparkSession, feed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load plays, then reparse every stored game's plays and replace them per game."""
    wh = _warehouse(spark, warehouse_root)
    f = Feeds(spark, feed_dir)
    loads.load_games(f, wh)
    loads.load_plays(f, wh, SEASON_START, SEASON_END)
    chosen = f.plays.select("game_id").distinct().join(wh.read("games").select("game_id"), "game_id", "left_semi")
    loads.reload_game_plays(f, wh, chosen)
    stored = wh.read("plays").join(chosen, "game_id", "left_semi")
    return stored.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("play_count"), F.max("play_id").alias("max_play_id")
    )


def stored_plays_table(wh: Warehouse) -> DataFrame:
    """The stored plays table."""
    return wh.read("plays").drop(WRITE_TIME)
