"""Play-by-play parsing on a hand-written game and on the sample feeds."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from courtflow.operators import audits, plays
from courtflow.operators.tables import build_games
from courtflow.plans import jobs
from courtflow.sources.feeds import Feeds
from fixtures_plays import GAME, H, RAW_SCHEMA, V, WORKED_GAME, WORKED_PLAYS


def _worked(spark):
    return spark.createDataFrame(WORKED_GAME, RAW_SCHEMA)


def test_worked_game_gives_nineteen_plays(spark):
    rows = plays.build_plays(_worked(spark)).orderBy("play_id").collect()
    got = [
        (r.play_id[-4:], r.score, r.team_id, r.player_id, r.event_name, r.event_value, r.event_detail, r.possession)
        for r in rows
    ]
    assert [r.play_id[:-4] for r in rows] == [GAME] * 19
    assert got == WORKED_PLAYS


def test_landing_twice_changes_nothing(spark):
    once = plays.build_plays(_worked(spark))
    twice = plays.build_plays(_worked(spark).unionByName(_worked(spark)))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_result_ignores_input_partitioning(spark):
    a = plays.build_plays(_worked(spark).repartition(5)).collect()
    b = plays.build_plays(_worked(spark).coalesce(1)).collect()
    assert sorted(a) == sorted(b)


def test_box_score_of_worked_game(spark):
    box = {r.player_id: r for r in audits.box_score(plays.build_plays(_worked(spark))).collect()}
    assert set(box) == {"101", "102", "201", "202"}
    p101 = box["101"]
    assert (p101.fgm, p101.fga, p101.tpm, p101.tpa, p101.ftm, p101.fta, p101.stl, p101.pf, p101.pts) == (
        1, 1, 1, 1, 1, 2, 1, 1, 4,
    )
    assert (box["102"].ast, box["102"].blk, box["102"].pts) == (1, 1, None)
    assert (box["201"].fga, box["201"].pf, box["201"].pts) == (1, 2, None)
    assert (box["202"].oreb, box["202"].reb, box["202"].tov) == (1, 1, 1)


def test_score_mismatch_and_unclassified_on_worked_game(spark):
    built = plays.build_plays(_worked(spark))
    games = spark.createDataFrame(
        [(GAME, H, 5, V, 2, 2001)],
        "game_id string, home_team_id int, home_score smallint, away_team_id int, away_score smallint, season smallint",
    )
    mism = audits.score_mismatches(built, games).collect()
    assert [(r.team_id, r.games_score, r.plays_score) for r in mism] == [(H, 5, 4)]
    odd = audits.unclassified_events(built, games, 2001).collect()
    assert [r.play_id for r in odd] == [GAME + "0017"]


def test_double_foul_without_code_stays_one_event(spark):
    # A made-up neutral text that mentions DOUBLE but has no foul code after it.
    rows = [("0020000009", 0, 1, "1:00", None, 0, None, None, "Double", 1, H, 2, V, 0, None)]
    out = plays.build_plays(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert len(out) == 1


def test_sample_feed_laws(spark, sf01):
    built = plays.build_plays(Feeds(spark, sf01).plays)
    stats = audits.box_score(built)
    broken = stats.where(
        (F.col("reb") != F.col("oreb") + F.col("dreb"))
        | (F.coalesce(F.col("pts"), F.lit(0)) != 2 * F.col("fgm") + F.col("tpm") + F.col("ftm"))
    )
    assert broken.count() == 0
    dense = built.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("play_id").alias("ids"),
        F.max(F.substring("play_id", 11, 10).cast("int")).alias("last"),
    )
    assert dense.where((F.col("n") != F.col("ids")) | (F.col("last") != F.col("n") - 1)).count() == 0


def test_parser_plan_has_two_exchanges_and_no_python(spark, sf01):
    plan = plays.build_plays(Feeds(spark, sf01).plays)._jdf.queryExecution().executedPlan().toString()
    # One removes exact copies; the other brings games together.
    assert plan.count("Exchange") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_games_plan_reads_only_needed_columns(spark, sf01):
    games = build_games(Feeds(spark, sf01).schedule, Feeds(spark, sf01).series_games).select("game_id", "season")
    plan = games._jdf.queryExecution().executedPlan().toString()
    assert "arena_name" not in plan


def test_environment_names_the_data(data_root):
    assert os.path.isdir(os.path.join(data_root, "sf0.01"))


def test_play_id_pads_like_printf(spark):
    positions = [0, 7, 42, 999, 9999, 10000, 123456]
    df = spark.createDataFrame([("0021900001", p) for p in positions], "game_id string, pos int")
    got = [r[0] for r in df.select(plays.play_id(F.col("game_id"), F.col("pos"))).collect()]
    assert got == ["0021900001%04d" % p for p in positions]


def test_game_landed_many_times_is_deduplicated_before_the_game_shuffle(spark):
    once = spark.createDataFrame(WORKED_GAME, RAW_SCHEMA)
    many = spark.createDataFrame(WORKED_GAME * 60, RAW_SCHEMA)
    deduped = plays.distinct_raw_plays(many)
    plan = deduped._jdf.queryExecution().executedPlan().toString()
    # Whole-row distinct first (runs of a game's rows apart), then the game exchange.
    assert plan.count("Exchange hashpartitioning") == 2
    assert sorted(deduped.collect()) == sorted(plays.distinct_raw_plays(once).collect())
    cols = list(plays.PLAYS_COLUMNS)
    assert sorted(plays.build_plays(many).select(*cols).collect()) == sorted(plays.build_plays(once).select(*cols).collect())


def test_columns_that_only_tell_rows_apart_are_not_moved_with_the_games(spark):
    # The second landing repeats the first but for one row's wall-clock text, so only that row counts twice.
    once = spark.createDataFrame(WORKED_GAME, RAW_SCHEMA)
    first = once.withColumns({"wctimestring": F.lit("8:05 PM"), "player1_name": F.lit(None).cast("string")})
    again = first.withColumn("wctimestring", F.when(F.col("row_pos") == 1, "8:06 PM").otherwise(F.col("wctimestring")))
    both = first.union(again)
    assert plays.distinct_raw_plays(both).columns == [*once.columns, "_twin"]
    names = [r.event_name for r in plays.build_plays(both).orderBy("play_id").collect()]
    expected = [r.event_name for r in plays.build_plays(once).orderBy("play_id").collect()]
    # A make and its assist stay together.
    assert names == expected[:3] + ["FG Make", "Assist"] + expected[3:]
    # No rows are held in memory before they are moved.
    plan = plays.distinct_raw_plays(both)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan[plan.rindex("Exchange hashpartitioning"):]


def test_audit_plans_keep_their_shuffles_few(spark, sf01):
    raw = Feeds(spark, sf01).plays
    repeated = audits.repeated_play_rows(raw)._jdf.queryExecution().executedPlan().toString()
    assert repeated.count("Exchange") == 2
    box = audits.box_score(plays.build_plays(raw))
    totals = audits.season_player_totals(box, build_games(Feeds(spark, sf01).schedule, Feeds(spark, sf01).series_games))
    plan = totals._jdf.queryExecution().executedPlan().toString()
    # Games played is a plain count after merging per game: no distinct-count expansion.
    assert "Expand" not in plan
    assert plan.count("Exchange hashpartitioning(season") == 1


def test_every_foul_key_gives_its_type(spark):
    # Texts made up for the test, one for each key and way of writing it.
    cases = [
        ("Ames C.P.FOUL (P1.T1)", "Clear Path"),
        ("Hosts Def. 3 Sec", "Defensive 3 second"),
        ("Ames IN.FOUL (P1.T1)", "Reach-in"),
        ("Ames L.B.FOUL (P1.T1)", "Loose Ball"),
        ("Ames OFF.Foul (P1)", "Offensive"),
        ("Ames P.FOUL (P1.T1)", "Personal"),
        ("Ames S.FOUL (P1.T1)", "Shooting"),
        ("Ames T.FOUL (P0.T1)", "Technical"),
        ("Hosts Excess Timeout", "Technical"),
        ("Ames AWAY.FROM.PLAY.FOUL (P1.T1)", "Away From Play"),
        ("Ames Foul: Block (P1)", "Personal"),
        ("Ames Foul: Charge (P1)", "Offensive"),
        ("Ames Foul: Elbow (P1)", "Elbowing"),
        ("Ames Foul: Flagrant (P1)", "Flagrant"),
        ("Ames HANGING.TECH.FOUL (P0)", "Technical"),
        ("Ames Non-Unsportsmanlike", "Unsportsmanlike"),
        ("Ames PUNCH.FOUL (P1.T1)", "Punching"),
        ("Ames Personal Take Foul (P1)", "Personal"),
        ("Ames WALK.FOUL (P1)", None),
    ]
    texts = spark.createDataFrame([(*case, 101) for case in cases] + [("Hosts T.FOUL", "Team", H)], "t string, want string, p long")
    found = texts.select("t", "want", plays.foul_detail(F.col("t"), F.col("p")).alias("got")).collect()
    assert [(r.t, r.got) for r in found] == [(r.t, r.want) for r in found]


def test_parser_is_small_enough_to_be_compiled(spark, sf001, capsys):
    """The JVM only interprets methods of more than 8,000 bytes, which takes twice as long."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        jobs.built_plays(spark, sf001).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
