"""Table builders: landed feeds to the typed warehouse tables.

Each builder is a pure DataFrame function.  Dimension-sized inputs (team
spans, team details, standings, bracket) are fixed by the league's size; the
large feeds (schedule, game logs, players, draft, movements) are handled with
projections, one aggregation on their key where the feed lands a record more
than once, and joins that Spark plans from measured sizes (AQE turns a join
into a broadcast only when its side is below the broadcast threshold, and
falls back to a sort-merge join otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions.lookups import game_type_map, state_zone_map
from courtflow.functions.text import present, text_or_null

SEASON_KEY_FACTOR = 10**10  # team_season_id = season * 10^10 + team_id
DRAFT_KEY_FACTOR = 10**7  # draft_id = season * 10^7 + person_id
LINEUP_KEY_FACTOR = 10**7  # lineup_id = int(game_id) * 10^7 + player_id

FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
FEED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


# --- teams and standings -------------------------------------------------


def team_season_key(season: Column, team_id: Column) -> Column:
    return season.cast("bigint") * F.lit(SEASON_KEY_FACTOR) + team_id.cast("bigint")


def expand_team_seasons(spans: DataFrame, start: int = 2001, end: int = 2020) -> DataFrame:
    """One row per franchise and season inside ``[start, end]``.

    A span covers the seasons ending one year after its first and last start
    years; spans outside the range yield no rows.
    """
    lo = F.greatest(F.col("min_year").cast("int") + 1, F.lit(start))
    hi = F.least(F.col("max_year").cast("int") + 1, F.lit(end))
    return (
        spans.select("team_id", lo.alias("lo"), hi.alias("hi"))
        .where(F.col("lo") <= F.col("hi"))
        .select("team_id", F.explode(F.sequence("lo", "hi")).alias("season"))
        .select(
            team_season_key(F.col("season"), F.col("team_id")).alias("team_season_id"),
            F.col("team_id").cast("bigint").alias("team_id"),
            F.col("season").cast("int").alias("season"),
        )
    )


def build_teams(team_seasons: DataFrame, details: DataFrame) -> DataFrame:
    """The teams table: each team-season with its first detail row."""
    first = details.where(F.col("row_pos") == 0).select(
        "team_id",
        "season",
        F.concat(F.col("team_city"), F.lit(" "), F.col("team_name")).alias("team_name"),
        F.col("team_abbreviation").alias("abbreviation"),
        F.col("team_conference").alias("conference"),
        F.col("team_division").alias("division"),
    )
    return team_seasons.join(first, ["team_id", "season"], "inner").select(
        "team_season_id",
        F.col("team_id").cast("int").alias("team_id"),
        "team_name",
        "abbreviation",
        "conference",
        "division",
        F.col("season").cast("int").alias("season"),
    )


def build_standings(standings: DataFrame) -> DataFrame:
    """Record, seed and league rank per team-season."""
    return standings.select(
        team_season_key(F.col("season"), F.col("teamid")).alias("team_season_id"),
        F.col("season").cast("smallint").alias("season"),
        F.col("teamid").cast("int").alias("team_id"),
        F.col("wins").cast("smallint").alias("wins"),
        F.col("losses").cast("smallint").alias("losses"),
        F.col("playoffrank").cast("smallint").alias("playoff_seed"),
        F.col("leaguerank").cast("smallint").alias("league_rank"),
    )


# --- schedule and games --------------------------------------------------


def flatten_schedule(schedule: DataFrame) -> DataFrame:
    """One typed row per game and landing, team and broadcaster fields pulled out."""
    b = F.col("broadcasters")
    return schedule.select(
        "season",
        "game_id",
        "game_status",
        "game_status_text",
        "game_date_time_utc",
        "home_team_time",
        "arena_name",
        "arena_state",
        F.col("home_team.team_id").alias("home_team_id"),
        F.col("home_team.score").alias("home_score"),
        F.col("away_team.team_id").alias("away_team_id"),
        F.col("away_team.score").alias("away_score"),
        F.get(b, 0)["broadcaster_display"].alias("first_broadcaster"),
        F.when(b.isNull(), F.lit(0)).otherwise(F.size(b)).cast("int").alias("broadcaster_count"),
        "landed_at",
    )


def game_type(game_id: Column) -> Column:
    """Game type from the id prefix: 0 regular, 1 play-in, 2 playoffs."""
    return game_type_map()[F.substring(game_id, 1, 3)].cast("smallint")


def is_competitive(game_id: Column, status: Column) -> Column:
    return F.substring(game_id, 1, 3).isin("002", "004", "005") & status.isin(2, 3)


def competitive_games(schedule: DataFrame) -> DataFrame:
    """Regular, play-in and playoff games that are in progress or final."""
    return schedule.where(is_competitive(F.col("game_id"), F.col("game_status"))).select(
        "game_id",
        "landed_at",
        "season",
        "game_status",
        game_type(F.col("game_id")).alias("game_type"),
    )


def parse_feed_time(text: Column) -> Column:
    """A ``YYYY-MM-DDTHH:MM:SSZ`` text as a wall-clock timestamp; NULL if malformed."""
    return F.when(
        F.coalesce(text.rlike(FEED_TIME_PATTERN), F.lit(False)),
        F.try_to_timestamp(text, F.lit(FEED_TIME_FORMAT)).cast("timestamp_ntz"),
    )


def local_game_time(season: Column, utc_text: Column, state: Column, home_time: Column, cutoff: int = 2003) -> Column:
    """Local start time of a game.

    Up to ``cutoff`` the UTC start is converted to the arena state's zone
    (daylight saving included; an unknown state keeps UTC).  Later seasons
    carry the local time in the feed, with a literal trailing ``Z``.
    """
    zone = F.coalesce(state_zone_map()[state], F.lit("UTC"))
    converted = F.convert_timezone(F.lit("UTC"), zone, parse_feed_time(utc_text))
    return F.when(season <= F.lit(cutoff), converted).otherwise(parse_feed_time(text_or_null(home_time)))


def localize_game_times(schedule: DataFrame, cutoff: int = 2003) -> DataFrame:
    """Local start time of each schedule row."""
    return schedule.select(
        "game_id",
        "landed_at",
        local_game_time(
            F.col("season"),
            F.col("game_date_time_utc"),
            F.col("arena_state"),
            F.col("home_team_time"),
            cutoff,
        ).alias("game_time"),
    )


def latest_landing(schedule: DataFrame) -> DataFrame:
    """Each game's most recently landed schedule row.

    A top-1 window per game: Spark plans it as a window group limit, which
    keeps one row per game inside each task before the exchange, and columns
    a caller does not use are pruned from the scan.
    """
    w = Window.partitionBy("game_id").orderBy(F.col("landed_at").desc())
    return schedule.withColumn("_landing", F.row_number().over(w)).where(F.col("_landing") == 1).drop("_landing")


def series_lookup(series_games: DataFrame) -> DataFrame:
    """Per season and game, the series row with the greatest ``row_pos``."""
    last = F.max_by(F.struct("series_id", "game_num"), F.col("row_pos"))
    return (
        series_games.groupBy("season", "game_id")
        .agg(last.alias("s"))
        .select("season", "game_id", F.col("s.series_id").alias("series_id"), F.col("s.game_num").alias("game_num"))
    )


def attach_series(games: DataFrame, series_games: DataFrame, cutoff: int = 2001) -> DataFrame:
    """Left lookup of series id and game number; none up to ``cutoff``."""
    joined = games.join(series_lookup(series_games), ["season", "game_id"], "left")
    early = F.col("season") <= F.lit(cutoff)
    return joined.withColumn(
        "series_id", F.when(early, F.lit(None).cast("string")).otherwise(F.col("series_id"))
    ).withColumn("series_game", F.when(early, F.lit(None)).otherwise(F.col("game_num")).cast("smallint")).drop(
        "game_num"
    )


def overtime_label(status_text: Column) -> Column:
    """The text after ``Final/`` (``OT``, ``OT2``, ...), else NULL."""
    pattern = r"Final/(.*)"
    return F.when(status_text.rlike(pattern), F.regexp_extract(status_text, pattern, 1))


GAMES_COLUMNS = (
    "game_id",
    "game_time",
    "arena",
    "national_broadcast",
    "home_team_id",
    "home_score",
    "away_team_id",
    "away_score",
    "overtime",
    "season",
    "game_type",
    "series_id",
    "series_game",
)


def game_rows(schedule: DataFrame, time_cutoff: int = 2003) -> DataFrame:
    """Typed games columns (no series yet) for each schedule row."""
    return schedule.select(
        "game_id",
        local_game_time(
            F.col("season"), F.col("game_date_time_utc"), F.col("arena_state"), F.col("home_team_time"), time_cutoff
        ).alias("game_time"),
        F.col("arena_name").alias("arena"),
        F.get(F.col("broadcasters"), 0)["broadcaster_display"].alias("national_broadcast"),
        F.col("home_team.team_id").cast("int").alias("home_team_id"),
        F.col("home_team.score").cast("smallint").alias("home_score"),
        F.col("away_team.team_id").cast("int").alias("away_team_id"),
        F.col("away_team.score").cast("smallint").alias("away_score"),
        overtime_label(F.col("game_status_text")).alias("overtime"),
        "season",
        game_type(F.col("game_id")).alias("game_type"),
        "landed_at",
    )


def build_games(
    schedule: DataFrame,
    series_games: DataFrame,
    series_cutoff: int = 2001,
    time_cutoff: int = 2003,
    latest_only: bool = True,
    final_only: bool = False,
) -> DataFrame:
    """The games table: one row per competitive game, from its latest landing.

    With ``latest_only=False`` every landing is kept (with ``landed_at``), so a
    loader can replay the landings in order.  With ``final_only`` only games
    whose latest landing is final (status 3) are kept.
    """
    comp = schedule.where(is_competitive(F.col("game_id"), F.col("game_status")))
    if latest_only:
        comp = latest_landing(comp)
    if final_only:
        comp = comp.where(F.col("game_status") == 3)
    rows = game_rows(comp, time_cutoff)
    with_series = attach_series(rows, series_games, series_cutoff)
    cols = [F.col(c) for c in GAMES_COLUMNS]
    cols[GAMES_COLUMNS.index("season")] = F.col("season").cast("smallint").alias("season")
    if not latest_only:
        cols.append(F.col("landed_at"))
    return with_series.select(*cols)


# --- playoffs ------------------------------------------------------------

TEN_ZEROS = "0000000000"


def normalized_series_id(raw: Column, season: Column, high_id: Column, low_id: Column) -> Column:
    """The 9-digit series id (``004YY00RS``) from the bracket's raw form."""
    low_text = F.when(low_id == 0, F.lit(TEN_ZEROS)).otherwise(low_id.cast("string"))
    without_teams = F.when(
        high_id != 0,
        F.replace(F.replace(raw, high_id.cast("string"), F.lit("")), low_text, F.lit("")),
    ).otherwise(F.replace(raw, F.lit(TEN_ZEROS), F.lit("")))
    start_year = (season - 1).cast("string")
    short_year = F.format_string("%02d00", F.pmod(season - 1, F.lit(100)))
    return F.replace(F.replace(without_teams, start_year, short_year), F.lit("_"), F.lit(""))


def normalize_series_ids(bracket: DataFrame) -> DataFrame:
    return bracket.select(
        "season",
        F.col("series_id").alias("raw_series_id"),
        normalized_series_id(F.col("series_id"), F.col("season"), F.col("high_seed_id"), F.col("low_seed_id")).alias(
            "series_id"
        ),
    )


def build_playoffs(bracket: DataFrame) -> DataFrame:
    """The playoffs table: normalized ids, unknown (zero) teams and seeds as NULL."""

    def unknown_as_null(c: str, t: str) -> Column:
        return F.nullif(F.col(c), F.lit(0)).cast(t)

    return bracket.select(
        normalized_series_id(F.col("series_id"), F.col("season"), F.col("high_seed_id"), F.col("low_seed_id")).alias(
            "series_id"
        ),
        F.col("series_conference").alias("conference"),
        F.col("round_number").cast("smallint").alias("playoff_round"),
        unknown_as_null("high_seed_id", "int").alias("higher_seed_team_id"),
        unknown_as_null("high_seed_rank", "smallint").alias("higher_seed"),
        unknown_as_null("low_seed_id", "int").alias("lower_seed_team_id"),
        unknown_as_null("low_seed_rank", "smallint").alias("lower_seed"),
    )


# --- players, draft, transactions, lineups -------------------------------

INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def height_cm(height: Column) -> Column:
    """``feet-inches`` text to whole centimetres; NULL when either part is missing."""
    feet = F.regexp_extract(height, r"(\d)-", 1)
    inches = F.regexp_extract(height, r"-(\d+)", 1)
    ok = F.coalesce(height.rlike(r"(\d)-") & height.rlike(r"-(\d+)"), F.lit(False))
    total = feet.cast("double") * 12 + inches.cast("double")
    return F.when(ok, (total * 2.54).try_cast("smallint"))


def weight_kg(weight: Column) -> Column:
    """Integer pounds text to whole kilograms; NULL for anything else."""
    ok = F.coalesce(weight.rlike(INTEGER_TEXT), F.lit(False))
    pounds = F.trim(weight).try_cast("bigint").cast("double")
    return F.when(ok, (pounds / 2.205).try_cast("smallint"))


PLAYERS_COLUMNS = (
    "player_id",
    "player_name",
    "height",
    "weight",
    "country",
    "college",
    "position",
    "latest_team_id",
)


def build_players(players: DataFrame) -> DataFrame:
    """The players table: full name, height in cm and weight in kg."""
    return players.select(
        F.col("person_id").cast("string").alias("player_id"),
        F.concat(F.col("player_first_name"), F.lit(" "), F.col("player_last_name")).alias("player_name"),
        height_cm(F.col("height")).alias("height"),
        weight_kg(F.col("weight")).alias("weight"),
        "country",
        "college",
        "position",
        F.col("team_id").cast("int").alias("latest_team_id"),
    )


def build_draft(draft: DataFrame) -> DataFrame:
    """Real draft picks with the season shifted to its end year and a packed key."""
    season = F.col("season") + 1
    real = (F.col("draft_type") == "Draft") & F.coalesce(F.col("overall_pick") != 0, F.lit(True))
    return (
        draft.where(real)
        .dropDuplicates()
        .select(
            (season.cast("bigint") * F.lit(DRAFT_KEY_FACTOR) + F.col("person_id")).cast("string").alias("draft_id"),
            F.col("person_id").cast("string").alias("player_id"),
            season.cast("smallint").alias("season"),
            F.col("round_number").cast("smallint").alias("round_number"),
            F.col("round_pick").cast("smallint").alias("round_pick"),
            F.col("overall_pick").cast("smallint").alias("overall_pick"),
            F.col("team_id").cast("int").alias("team_id"),
            F.col("organization").alias("previous_team"),
        )
    )


def transaction_hash(description: Column, group_sort: Column) -> Column:
    """First 16 hex digits of SHA-256 over description followed by group sort."""
    return F.substring(F.sha2(F.concat(description, group_sort), 256), 1, 16)


def build_transactions(movements: DataFrame) -> DataFrame:
    """Player movements with a content-hash id, a date and integer ids."""
    return movements.select(
        transaction_hash(F.col("transaction_description"), F.col("groupsort")).alias("transaction_id"),
        F.to_date(F.try_to_timestamp(F.col("transaction_date"), F.lit("yyyy-MM-dd'T'HH:mm:ss"))).alias(
            "transaction_date"
        ),
        F.col("transaction_type"),
        F.col("team_id").try_cast("int").alias("team_id"),
        F.col("player_id").try_cast("int").alias("player_id"),
    )


def build_lineups(game_logs: DataFrame, start: int = 2001, team_id_offset: int = 1, dedupe: bool = True) -> DataFrame:
    """One row per player and game with seconds played.

    ``team_id_offset`` defaults to 1, the offset the stored lineups table has
    always carried; pass 0 to join lineups with the teams table.
    """
    logs = game_logs.where(F.substring("season_year", 1, 4).try_cast("int") >= F.lit(start - 1))
    if dedupe:
        logs = logs.dropDuplicates()
    return logs.select(
        (F.col("game_id").try_cast("bigint") * F.lit(LINEUP_KEY_FACTOR) + F.col("player_id"))
        .cast("string")
        .alias("lineup_id"),
        "game_id",
        (F.col("team_id") + F.lit(team_id_offset)).cast("int").alias("team_id"),
        F.col("player_id").cast("string").alias("player_id"),
        (F.col("min") * F.lit(60.0)).try_cast("smallint").alias("seconds"),
    )
