"""Each job agrees with its plain-SQL restatement, run in DuckDB on the sample feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import pytest

from courtflow.operators.reference_sql import reference_sql
from courtflow.plans import jobs

JOBS = {
    "build_plays": jobs.run_build_plays,
    "split_events": jobs.run_split_events,
    "number_plays": jobs.run_number_plays,
    "carry_score": jobs.run_carry_score,
    "attribute_events": jobs.run_attribute_events,
    "classify_events": jobs.run_classify_events,
    "classify_shots": jobs.run_classify_shots,
    "classify_fouls": jobs.run_classify_fouls,
    "classify_stoppages": jobs.run_classify_stoppages,
    "classify_rebounds": jobs.run_classify_rebounds,
    "box_score": jobs.run_box_score,
    "team_box_score": jobs.run_team_box_score,
    "team_possessions": jobs.run_team_possessions,
    "score_mismatches": jobs.run_score_mismatches,
    "unclassified_events": jobs.run_unclassified_events,
    "play_coverage": jobs.run_play_coverage,
    "season_player_totals": jobs.run_season_player_totals,
    "join_plays_games": jobs.run_join_plays_games,
    "final_score_mismatches": jobs.run_final_score_mismatches,
    "event_counts": jobs.run_event_counts,
    "player_lineup_minutes": jobs.run_player_lineup_minutes,
    "series_game_order": jobs.run_series_game_order,
    "play_clock_regressions": jobs.run_play_clock_regressions,
    "team_season_records": jobs.run_team_season_records,
    "player_season_minutes": jobs.run_player_season_minutes,
    "lineup_play_gaps": jobs.run_lineup_play_gaps,
    "build_games": jobs.run_build_games,
    "game_counts": jobs.run_game_counts,
    "games_in_seasons": jobs.run_games_in_seasons,
    "distinct_game_seasons": jobs.run_distinct_game_seasons,
    "orphan_play_games": jobs.run_orphan_play_games,
    "lineup_coverage": jobs.run_lineup_coverage,
    "expand_team_seasons": jobs.run_expand_team_seasons,
    "build_standings": jobs.run_build_standings,
    "build_players": jobs.run_build_players,
    "build_draft": jobs.run_build_draft,
    "build_transactions": jobs.run_build_transactions,
    "build_playoffs": jobs.run_build_playoffs,
    "competitive_games": jobs.run_competitive_games,
    "keep_latest_pick": jobs.run_keep_latest_pick,
    "team_minutes_audit": jobs.run_team_minutes_audit,
    "repeated_play_rows": jobs.run_repeated_play_rows,
}


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf01, "feed_*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def test_every_statement_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, duck, sf01, name):
    expected = _rows(duck.sql(reference_sql()[name]).fetchall())
    got = _rows(JOBS[name](spark, sf01).collect())
    assert got == expected
