"""Feed quarantine: reasons per row, and loads that leave the quarantined rows out."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from courtflow.operators import quality
from courtflow.plans import jobs
from courtflow.session import scratch_path
from courtflow.sources.feeds import Feeds
from courtflow.sources.warehouse import Warehouse

PLAYERS = "person_id bigint, player_first_name string, height string, weight string"


def _player_reasons(rows):
    """The player rules written out in plain Python."""
    out = set()
    for pid, first, height, weight in rows:
        if height not in (None, "") and not re.fullmatch(r"\d+-\d+", height):
            out.add(("feed_players", str(pid), "bad_height"))
        if weight not in (None, "") and not re.fullmatch(r"\s*[+-]?\d+\s*", weight):
            out.add(("feed_players", str(pid), "bad_weight"))
        if first is None:
            out.add(("feed_players", str(pid), "null_name"))
    return out


def test_player_reasons_on_odd_values(spark):
    # Players made up for this test, with deliberately malformed heights and weights.
    rows = [
        (1, "Ann", "6-9", "215"),
        (2, "Bo", "7", "215.5"),
        (3, None, "", ""),
        (4, " Cy", None, None),
        (5, "Di", "6-10", " 230 "),
        (6, "Ed", "six", "2x0"),
    ]
    players = spark.createDataFrame(rows, PLAYERS)
    got = {tuple(r) for r in quality.bad_player_rows(players).collect()}
    assert got == _player_reasons(rows)
    assert {r[1] for r in got} == {"2", "3", "6"}


def test_quarantine_report_and_load(spark, sf01):
    root = scratch_path(spark, "wh")
    report = jobs.quarantine_and_load(spark, sf01, warehouse_root=root)
    rows = {tuple(r) for r in report.collect()}
    assert len(rows) == report.count()

    feed = pq.read_table(f"{sf01}/feed_players.parquet").to_pandas()
    feed_rows = [
        (r.person_id, r.player_first_name, r.height, r.weight) for r in feed.itertuples()
    ]
    assert {r for r in rows if r[0] == "feed_players"} == _player_reasons(
        [(p, None if f != f else f, h, w) for p, f, h, w in feed_rows]
    )

    wh = Warehouse(spark, root)
    bad_players = {r[1] for r in rows if r[0] == "feed_players"}
    stored_players = {r.player_id for r in wh.read("players").collect()}
    assert not (bad_players & stored_players)
    assert len(stored_players) == len(feed) - len(bad_players)

    bad_games = {r[1] for r in rows if r[0] == "feed_schedule"}
    assert not bad_games & {r.game_id for r in wh.read("games").collect()}

    bad_plays = {r[1] for r in rows if r[0] == "feed_plays"}
    stored_plays = wh.read("plays")
    assert not bad_plays & {r.play_id for r in stored_plays.collect()}
    parsed = jobs.built_plays(spark, sf01).join(wh.read("games").select("game_id"), "game_id", "left_semi")
    kept = parsed.where(~F.col("play_id").isin(sorted(bad_plays))) if bad_plays else parsed
    assert stored_plays.count() == kept.count()


def test_a_bad_landing_leaves_the_good_ones(spark, sf001):
    schedule = Feeds(spark, sf001).schedule.where(~quality.has_bad_time()).limit(1)
    broken = schedule.withColumn("game_date_time_utc", F.lit("yesterday"))
    both = schedule.unionByName(broken)
    assert quality.bad_schedule_rows(both).count() == 1
    assert both.where(~quality.has_bad_time()).collect() == schedule.collect()
