"""The jobs restated as plain SQL (DuckDB dialect) over the feed tables.

Each statement computes the same result as the DataFrame job of the same
name and is used to cross-check it.  The feed tables are expected as views
named after the feeds (``feed_plays``, ``feed_schedule``, ...).  Shared parts
(parsed play events, the games table) are written once and prepended as
common table expressions.
"""

from __future__ import annotations

from pathlib import Path

from courtflow.functions.lookups import STATE_ZONES

PLAY_EVENTS_SQL = (Path(__file__).with_name("play_events.sql")).read_text()

TIME_PATTERN = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$'"


def _state_zones() -> str:
    rows = ", ".join(f"('{k}', '{v}')" for k, v in STATE_ZONES.items())
    return f"SELECT * FROM (VALUES {rows}) AS z(state, zone)"


GAMES_SQL = f"""
WITH comp AS (
    SELECT * FROM feed_schedule
    WHERE substr(game_id, 1, 3) IN ('002', '004', '005') AND game_status IN (2, 3)
),
latest AS (
    SELECT * FROM comp
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC) = 1
),
series AS (
    SELECT season, game_id, arg_max(series_id, row_pos) AS series_id, arg_max(game_num, row_pos) AS game_num
    FROM feed_series_games GROUP BY season, game_id
),
zones AS ({_state_zones()})
SELECT
    l.game_id,
    CASE WHEN l.season <= 2003 THEN
        CASE WHEN regexp_matches(l.game_date_time_utc, {TIME_PATTERN}) THEN
            timezone(coalesce(z.zone, 'UTC'), strptime(l.game_date_time_utc, '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC')
        END
    ELSE
        CASE WHEN regexp_matches(l.home_team_time, {TIME_PATTERN}) THEN
            strptime(l.home_team_time, '%Y-%m-%dT%H:%M:%SZ')
        END
    END AS game_time,
    l.arena_name AS arena,
    l.broadcasters[1].broadcaster_display AS national_broadcast,
    CAST(l.home_team.team_id AS INTEGER) AS home_team_id,
    CAST(l.home_team.score AS SMALLINT) AS home_score,
    CAST(l.away_team.team_id AS INTEGER) AS away_team_id,
    CAST(l.away_team.score AS SMALLINT) AS away_score,
    CASE WHEN regexp_matches(l.game_status_text, 'Final/(.*)')
         THEN regexp_extract(l.game_status_text, 'Final/(.*)', 1) END AS overtime,
    CAST(l.season AS SMALLINT) AS season,
    CAST(CASE substr(l.game_id, 1, 3) WHEN '002' THEN 0 WHEN '005' THEN 1 WHEN '004' THEN 2 END AS SMALLINT) AS game_type,
    CASE WHEN l.season <= 2001 THEN NULL ELSE s.series_id END AS series_id,
    CAST(CASE WHEN l.season <= 2001 THEN NULL ELSE s.game_num END AS SMALLINT) AS series_game
FROM latest l
LEFT JOIN series s ON s.season = l.season AND s.game_id = l.game_id
LEFT JOIN zones z ON z.state = l.arena_state
"""

LINEUPS_SQL = """
SELECT
    CAST(CAST(game_id AS BIGINT) * 10000000 + player_id AS VARCHAR) AS lineup_id,
    game_id,
    CAST(team_id + 1 AS INTEGER) AS team_id,
    CAST(player_id AS VARCHAR) AS player_id,
    CAST(trunc(min * 60.0) AS SMALLINT) AS seconds
FROM (SELECT DISTINCT * FROM feed_game_logs)
WHERE CAST(substr(season_year, 1, 4) AS INTEGER) >= 2000
"""

_STATS = """
    count_if(event_name = 'FG Make') AS fgm,
    count_if(starts_with(event_name, 'FG')) AS fga,
    count_if(event_name = 'FG Make' AND event_value = 3) AS tpm,
    count_if(starts_with(event_name, 'FG') AND event_value = 3) AS tpa,
    count_if(event_name = 'FT Make') AS ftm,
    count_if(starts_with(event_name, 'FT')) AS fta,
    count_if(event_name = 'Offensive Rebound') AS oreb,
    count_if(event_name = 'Defensive Rebound') AS dreb,
    count_if(ends_with(event_name, 'Rebound')) AS reb,
    count_if(event_name = 'Assist') AS ast,
    count_if(event_name = 'Steal') AS stl,
    count_if(event_name = 'Block') AS blk,
    count_if(event_name = 'Turnover') AS tov,
    count_if(ends_with(event_name, 'Foul')) AS pf,
    CAST(sum(CASE WHEN ends_with(event_name, 'Make') THEN event_value END) AS BIGINT) AS pts
"""

BOX_SCORE_SQL = f"""
SELECT game_id, team_id, player_id, {_STATS}
FROM events WHERE player_id IS NOT NULL
GROUP BY game_id, team_id, player_id
"""

TEAM_BOX_SCORE_SQL = f"""
SELECT game_id, team_id, {_STATS}
FROM events WHERE team_id IS NOT NULL
GROUP BY game_id, team_id
"""

QUERIES_OVER_EVENTS = {
    "build_plays": """
        SELECT play_id, game_id, period, game_clock, score, team_id, player_id,
               event_name, event_value, event_detail, possession
        FROM events""",
    "split_events": """
        SELECT game_id, row_pos, sub_pos, text, player1_id, player1_team_id, player2_id, player2_team_id,
               raw_score AS score
        FROM events""",
    "number_plays": "SELECT game_id, row_pos, sub_pos, play_id FROM events",
    "carry_score": "SELECT game_id, row_pos, sub_pos, score FROM events",
    "attribute_events": "SELECT game_id, row_pos, sub_pos, team_id, player_id FROM events",
    "classify_events": """
        SELECT game_id, row_pos, sub_pos, event_name, event_value, event_detail, possession FROM events""",
    "classify_shots": """
        SELECT game_id, row_pos, sub_pos, event_name, event_value, event_detail, possession
        FROM events WHERE kind IN ('make', 'miss')""",
    "classify_fouls": "SELECT game_id, row_pos, sub_pos, event_detail FROM events WHERE kind = 'foul'",
    "classify_stoppages": """
        SELECT game_id, row_pos, sub_pos, event_name, event_detail FROM events
        WHERE kind IN ('timeout', 'violation')""",
    "classify_rebounds": """
        SELECT game_id, row_pos, sub_pos, event_name, event_detail FROM events WHERE kind = 'rebound'""",
    "box_score": BOX_SCORE_SQL,
    "team_box_score": TEAM_BOX_SCORE_SQL,
    "play_clock_regressions": """
        WITH timed AS (
            SELECT play_id, game_id, period, game_clock,
                   CASE WHEN regexp_matches(game_clock, '^\\d{1,2}:\\d{2}$')
                        THEN CAST(split_part(game_clock, ':', 1) AS INTEGER) * 60
                             + CAST(split_part(game_clock, ':', 2) AS INTEGER) END AS secs,
                   CAST(substr(play_id, length(game_id) + 1) AS INTEGER) AS pos
            FROM events
        ), stepped AS (
            SELECT *, lag(period) OVER (PARTITION BY game_id ORDER BY pos) AS prev_period,
                      lag(game_clock) OVER (PARTITION BY game_id ORDER BY pos) AS previous_clock,
                      lag(secs) OVER (PARTITION BY game_id ORDER BY pos) AS prev_secs
            FROM timed
        )
        SELECT play_id, game_id, period, game_clock, previous_clock FROM stepped
        WHERE prev_period = period AND secs > prev_secs""",
    "team_possessions": """
        SELECT game_id, team_id, CAST(coalesce(sum(possession), 0) AS BIGINT) AS possessions,
               count(*) AS plays
        FROM events WHERE team_id IS NOT NULL GROUP BY game_id, team_id""",
}

QUERIES_OVER_EVENTS_AND_GAMES = {
    "score_mismatches": """
        WITH made AS (
            SELECT game_id, team_id, CAST(sum(event_value) AS BIGINT) AS plays_score
            FROM events WHERE contains(event_name, 'Make') GROUP BY game_id, team_id
        )
        SELECT * FROM (
            SELECT m.game_id, m.team_id,
                   CAST(CASE WHEN m.team_id = g.home_team_id THEN g.home_score
                             WHEN m.team_id = g.away_team_id THEN g.away_score END AS SMALLINT) AS games_score,
                   m.plays_score
            FROM made m JOIN games g ON g.game_id = m.game_id
        ) WHERE games_score <> plays_score""",
    "unclassified_events": """
        SELECT play_id, game_id, team_id, player_id FROM events
        WHERE event_name = '' AND team_id IS NOT NULL AND player_id IS NOT NULL
          AND game_id IN (SELECT game_id FROM games WHERE season = 2005)""",
    "play_coverage": """
        SELECT g.season, g.game_type, count(DISTINCT g.game_id) AS games_games,
               count(DISTINCT CASE WHEN p.game_id IS NOT NULL THEN g.game_id END) AS plays_games
        FROM games g LEFT JOIN (SELECT DISTINCT game_id FROM events) p ON p.game_id = g.game_id
        GROUP BY g.season, g.game_type ORDER BY g.season, g.game_type""",
    "season_player_totals": f"""
        WITH box AS ({BOX_SCORE_SQL})
        SELECT g.season, g.game_type, b.player_id, count(DISTINCT b.game_id) AS games,
               CAST(sum(fgm) AS BIGINT) AS fgm, CAST(sum(fga) AS BIGINT) AS fga,
               CAST(sum(tpm) AS BIGINT) AS tpm, CAST(sum(tpa) AS BIGINT) AS tpa,
               CAST(sum(ftm) AS BIGINT) AS ftm, CAST(sum(fta) AS BIGINT) AS fta,
               CAST(sum(reb) AS BIGINT) AS reb, CAST(sum(ast) AS BIGINT) AS ast,
               CAST(sum(stl) AS BIGINT) AS stl, CAST(sum(blk) AS BIGINT) AS blk,
               CAST(sum(tov) AS BIGINT) AS tov, CAST(sum(pf) AS BIGINT) AS pf,
               CAST(sum(coalesce(pts, 0)) AS BIGINT) AS pts
        FROM box b JOIN games g ON g.game_id = b.game_id
        GROUP BY g.season, g.game_type, b.player_id""",
    "final_score_mismatches": """
        WITH last AS (
            SELECT game_id, arg_max(score, play_id) AS final_score FROM events GROUP BY game_id
        ), parsed AS (
            SELECT game_id, TRY_CAST(split_part(final_score, ' - ', 2) AS INTEGER) AS plays_home,
                   TRY_CAST(split_part(final_score, ' - ', 1) AS INTEGER) AS plays_away
            FROM last
        )
        SELECT p.game_id, g.home_score, g.away_score, p.plays_home, p.plays_away
        FROM parsed p JOIN games g ON g.game_id = p.game_id
        WHERE g.home_score IS DISTINCT FROM p.plays_home OR g.away_score IS DISTINCT FROM p.plays_away""",
    "event_counts": """
        SELECT g.season, e.event_name, count(*) AS events, count(DISTINCT e.game_id) AS games
        FROM events e JOIN games g ON g.game_id = e.game_id
        GROUP BY g.season, e.event_name ORDER BY g.season, e.event_name""",
    "player_lineup_minutes": f"""
        WITH lineups AS ({LINEUPS_SQL}),
        counts AS (
            SELECT game_id, player_id, count(*) AS plays FROM events
            WHERE player_id IS NOT NULL GROUP BY game_id, player_id
        )
        SELECT l.lineup_id, l.game_id, l.player_id, l.team_id, l.seconds, c.plays
        FROM lineups l JOIN counts c ON c.game_id = l.game_id AND c.player_id = l.player_id
        WHERE l.seconds IS NULL OR l.seconds = 0""",
    "join_plays_games": """
        SELECT e.play_id, e.game_id, e.event_name, e.event_value, e.team_id,
               g.season, g.game_type, g.home_team_id, g.away_team_id
        FROM events e JOIN games g ON g.game_id = e.game_id
        WHERE e.event_name IN ('FG Make', 'FT Make')""",
    "lineup_play_gaps": f"""
        WITH lineups AS ({LINEUPS_SQL})
        SELECT game_id, player_id, count(*) AS plays FROM events e
        WHERE player_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM lineups l WHERE l.game_id = e.game_id AND l.player_id = e.player_id)
        GROUP BY game_id, player_id""",
}

QUERIES_OVER_GAMES = {
    "build_games": "SELECT * FROM games",
    "team_season_records": """
        WITH final AS (
            SELECT * FROM games WHERE game_id IN (
                SELECT game_id FROM feed_schedule
                WHERE substr(game_id, 1, 3) IN ('002', '004', '005') AND game_status IN (2, 3)
                QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC) = 1
                    AND game_status = 3)
        ), sides AS (
            SELECT season, game_type, home_team_id AS team_id, true AS at_home,
                   coalesce(home_score > away_score, false) AS won, coalesce(away_score > home_score, false) AS lost
            FROM final
            UNION ALL
            SELECT season, game_type, away_team_id, false,
                   coalesce(away_score > home_score, false), coalesce(home_score > away_score, false)
            FROM final
        )
        SELECT season, game_type, team_id, count(*) AS games,
               count_if(won) AS wins, count_if(lost) AS losses,
               count_if(at_home AND won) AS home_wins, count_if(at_home AND lost) AS home_losses,
               count_if(NOT at_home AND won) AS away_wins, count_if(NOT at_home AND lost) AS away_losses
        FROM sides WHERE team_id IS NOT NULL
        GROUP BY season, game_type, team_id""",
    "player_season_minutes": f"""
        WITH l AS ({LINEUPS_SQL}),
        one AS (
            SELECT * FROM l
            QUALIFY row_number() OVER (PARTITION BY lineup_id
                ORDER BY game_id, team_id NULLS FIRST, player_id, seconds NULLS FIRST) = 1
        )
        SELECT g.season, g.game_type, o.player_id, count(*) AS games,
               CAST(sum(o.seconds) AS BIGINT) AS seconds, count_if(o.seconds IS NULL) AS null_seconds
        FROM one o JOIN games g ON g.game_id = o.game_id
        GROUP BY g.season, g.game_type, o.player_id""",
    "series_game_order": """
        SELECT series_id, game_id, game_time, series_game,
               CAST(row_number() OVER (PARTITION BY series_id ORDER BY game_time ASC NULLS LAST, game_id)
                    AS SMALLINT) AS date_order
        FROM games WHERE series_id IS NOT NULL
        QUALIFY series_game IS DISTINCT FROM date_order""",
    "game_counts": """
        SELECT season, game_type, count(DISTINCT game_id) AS games FROM games
        GROUP BY season, game_type ORDER BY season, game_type""",
    "games_in_seasons": """
        SELECT game_id, season, game_type, home_team_id, away_team_id FROM games
        WHERE season IN (2001, 2005, 2019, 2020)""",
    "distinct_game_seasons": """
        SELECT DISTINCT season FROM games WHERE game_type IN (0, 2) AND season IS NOT NULL""",
    "orphan_play_games": """
        SELECT game_id, count(*) AS raw_rows FROM feed_plays
        WHERE game_id NOT IN (SELECT game_id FROM games) GROUP BY game_id""",
    "lineup_coverage": f"""
        WITH lineups AS ({LINEUPS_SQL})
        SELECT season, game_type, count(DISTINCT game_id) AS games FROM games
        WHERE game_id IN (SELECT game_id FROM lineups)
        GROUP BY season, game_type ORDER BY season, game_type""",
}

PLAIN_QUERIES = {
    "expand_team_seasons": """
        WITH spans AS (
            SELECT team_id, greatest(CAST(min_year AS INTEGER) + 1, 2001) AS lo,
                   least(CAST(max_year AS INTEGER) + 1, 2020) AS hi
            FROM feed_team_spans
        )
        SELECT CAST(s.season AS BIGINT) * 10000000000 + team_id AS team_season_id, team_id,
               CAST(s.season AS INTEGER) AS season
        FROM spans, generate_series(lo, hi) AS s(season) WHERE lo <= hi""",
    "build_standings": """
        SELECT CAST(season AS BIGINT) * 10000000000 + teamid AS team_season_id,
               CAST(season AS SMALLINT) AS season, CAST(teamid AS INTEGER) AS team_id,
               CAST(wins AS SMALLINT) AS wins, CAST(losses AS SMALLINT) AS losses,
               CAST(playoffrank AS SMALLINT) AS playoff_seed, CAST(leaguerank AS SMALLINT) AS league_rank
        FROM feed_standings""",
    "build_players": """
        SELECT CAST(person_id AS VARCHAR) AS player_id,
               player_first_name || ' ' || player_last_name AS player_name,
               CASE WHEN regexp_matches(height, '(\\d)-') AND regexp_matches(height, '-(\\d+)')
                    THEN CAST(trunc((CAST(regexp_extract(height, '(\\d)-', 1) AS DOUBLE) * 12
                                    + CAST(regexp_extract(height, '-(\\d+)', 1) AS DOUBLE)) * 2.54) AS SMALLINT)
               END AS height,
               CASE WHEN regexp_matches(weight, '^\\s*[+-]?\\d+\\s*$')
                    THEN CAST(trunc(CAST(trim(weight) AS BIGINT) / 2.205) AS SMALLINT) END AS weight,
               country, college, position, CAST(team_id AS INTEGER) AS latest_team_id
        FROM feed_players""",
    "build_draft": """
        SELECT DISTINCT CAST((CAST(season AS BIGINT) + 1) * 10000000 + person_id AS VARCHAR) AS draft_id,
               CAST(person_id AS VARCHAR) AS player_id, CAST(season + 1 AS SMALLINT) AS season,
               CAST(round_number AS SMALLINT) AS round_number, CAST(round_pick AS SMALLINT) AS round_pick,
               CAST(overall_pick AS SMALLINT) AS overall_pick, CAST(team_id AS INTEGER) AS team_id,
               organization AS previous_team
        FROM feed_draft
        WHERE draft_type = 'Draft' AND coalesce(overall_pick <> 0, true)""",
    "build_transactions": """
        SELECT substr(sha256(transaction_description || groupsort), 1, 16) AS transaction_id,
               CAST(try_strptime(transaction_date, '%Y-%m-%dT%H:%M:%S') AS DATE) AS transaction_date,
               transaction_type, CAST(trunc(team_id) AS INTEGER) AS team_id,
               CAST(trunc(player_id) AS INTEGER) AS player_id
        FROM feed_movements""",
    "build_playoffs": """
        WITH b AS (
            SELECT *, CASE WHEN high_seed_id <> 0
                           THEN replace(replace(series_id, CAST(high_seed_id AS VARCHAR), ''),
                                        CASE WHEN low_seed_id = 0 THEN '0000000000'
                                             ELSE CAST(low_seed_id AS VARCHAR) END, '')
                           ELSE replace(series_id, '0000000000', '') END AS stripped
            FROM feed_bracket
        )
        SELECT replace(replace(stripped, CAST(season - 1 AS VARCHAR), printf('%02d00', (season - 1) % 100)), '_', '')
                   AS series_id,
               series_conference AS conference, CAST(round_number AS SMALLINT) AS playoff_round,
               CAST(nullif(high_seed_id, 0) AS INTEGER) AS higher_seed_team_id,
               CAST(nullif(high_seed_rank, 0) AS SMALLINT) AS higher_seed,
               CAST(nullif(low_seed_id, 0) AS INTEGER) AS lower_seed_team_id,
               CAST(nullif(low_seed_rank, 0) AS SMALLINT) AS lower_seed
        FROM b""",
    "competitive_games": """
        SELECT game_id, timezone('UTC', landed_at) AS landed_at, season, game_status,
               CAST(CASE substr(game_id, 1, 3) WHEN '002' THEN 0 WHEN '005' THEN 1 WHEN '004' THEN 2 END
                    AS SMALLINT) AS game_type
        FROM feed_schedule
        WHERE substr(game_id, 1, 3) IN ('002', '004', '005') AND game_status IN (2, 3)""",
    "keep_latest_pick": """
        WITH d AS (
            SELECT DISTINCT CAST((CAST(season AS BIGINT) + 1) * 10000000 + person_id AS VARCHAR) AS draft_id,
                   CAST(person_id AS VARCHAR) AS player_id, CAST(season + 1 AS SMALLINT) AS season
            FROM feed_draft WHERE draft_type = 'Draft' AND coalesce(overall_pick <> 0, true)
        )
        SELECT draft_id, player_id, season FROM d
        QUALIFY season = max(season) OVER (PARTITION BY player_id)""",
    "team_minutes_audit": """
        WITH l AS (
            SELECT DISTINCT * FROM feed_game_logs
            WHERE CAST(substr(season_year, 1, 4) AS INTEGER) >= 2000
        )
        SELECT game_id, CAST(team_id AS INTEGER) AS team_id, count(DISTINCT player_id) AS players,
               CAST(sum(CAST(trunc(min * 60.0) AS SMALLINT)) AS BIGINT) AS seconds,
               count_if(min IS NULL) AS null_seconds
        FROM l GROUP BY game_id, team_id""",
    "repeated_play_rows": """
        WITH v AS (
            SELECT DISTINCT game_id, row_pos, period, pctimestring, score, eventmsgactiontype,
                   homedescription, visitordescription, neutraldescription,
                   player1_id, player1_team_id, player2_id, player2_team_id, player3_id, player3_team_id
            FROM feed_plays
        )
        SELECT game_id, row_pos, 'landed_again' AS kind, count(*) AS copies
        FROM feed_plays GROUP BY game_id, row_pos HAVING count(*) > 1
        UNION ALL
        SELECT DISTINCT a.game_id, a.row_pos, 'replayed' AS kind, CAST(2 AS BIGINT) AS copies
        FROM v a JOIN v b ON a.game_id = b.game_id AND a.row_pos = b.row_pos + 1
         AND a.period IS NOT DISTINCT FROM b.period
         AND a.pctimestring IS NOT DISTINCT FROM b.pctimestring
         AND a.score IS NOT DISTINCT FROM b.score
         AND a.eventmsgactiontype IS NOT DISTINCT FROM b.eventmsgactiontype
         AND a.homedescription IS NOT DISTINCT FROM b.homedescription
         AND a.visitordescription IS NOT DISTINCT FROM b.visitordescription
         AND a.neutraldescription IS NOT DISTINCT FROM b.neutraldescription
         AND a.player1_id IS NOT DISTINCT FROM b.player1_id
         AND a.player1_team_id IS NOT DISTINCT FROM b.player1_team_id
         AND a.player2_id IS NOT DISTINCT FROM b.player2_id
         AND a.player2_team_id IS NOT DISTINCT FROM b.player2_team_id
         AND a.player3_id IS NOT DISTINCT FROM b.player3_id
         AND a.player3_team_id IS NOT DISTINCT FROM b.player3_team_id""",
}


def _compose(ctes: list[str], body: str) -> str:
    """Prefix ``body`` with shared CTEs, merging with its own ``WITH`` if any."""
    text = body.strip()
    if text.upper().startswith("WITH"):
        return "WITH " + ", ".join(ctes) + ", " + text[4:].lstrip()
    return "WITH " + ", ".join(ctes) + "\n" + text


def reference_sql() -> dict[str, str]:
    """Every statement, self-contained, keyed by job name."""
    events = f"events AS ({PLAY_EVENTS_SQL})"
    games = f"games AS ({GAMES_SQL})"
    out: dict[str, str] = {}
    for name, body in QUERIES_OVER_EVENTS.items():
        out[name] = _compose([events], body)
    for name, body in QUERIES_OVER_EVENTS_AND_GAMES.items():
        out[name] = _compose([events, games], body)
    for name, body in QUERIES_OVER_GAMES.items():
        out[name] = _compose([games], body)
    out.update({k: v.strip() for k, v in PLAIN_QUERIES.items()})
    return out
