"""Warehouse sinks and load jobs: repeatable, key-safe, stale-free."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtflow.plans import loads
from courtflow.session import scratch_path
from courtflow.sources.feeds import Feeds
from courtflow.sources.warehouse import DuplicateKeyError, Warehouse


def _players(spark, rows):
    return spark.createDataFrame(rows, "player_id string, player_name string").select(
        "player_id",
        "player_name",
        *[F.lit(None).cast(t).alias(c) for c, t in [("height", "smallint"), ("weight", "smallint"),
                                                    ("country", "string"), ("college", "string"),
                                                    ("position", "string"), ("latest_team_id", "int")]],
    )


def _names(wh):
    return {r.player_id: r.player_name for r in wh.read("players").collect()}


def test_append_keeps_stored_rows(spark):
    wh = Warehouse(spark, scratch_path(spark, "wh"))
    wh.load(_players(spark, [("1", "a"), ("2", "b")]), "players")
    wh.load(_players(spark, [("2", "x"), ("3", "y")]), "players")
    assert _names(wh) == {"1": "a", "2": "b", "3": "y"}


def test_upsert_replaces_by_key(spark):
    wh = Warehouse(spark, scratch_path(spark, "wh"))
    wh.load(_players(spark, [("1", "a"), ("2", "b")]), "players")
    wh.load(_players(spark, [("2", "x"), ("3", "y")]), "players", mode="upsert")
    wh.load(_players(spark, [("2", "x"), ("3", "y")]), "players", mode="upsert")
    assert _names(wh) == {"1": "a", "2": "x", "3": "y"}


def test_batch_with_repeated_key_is_rejected(spark):
    wh = Warehouse(spark, scratch_path(spark, "wh"))
    wh.load(_players(spark, [("1", "a")]), "players")
    with pytest.raises(DuplicateKeyError):
        wh.load(_players(spark, [("2", "x"), ("2", "y")]), "players", mode="upsert")
    assert _names(wh) == {"1": "a"}


def test_empty_batch_writes_nothing(spark):
    wh = Warehouse(spark, scratch_path(spark, "wh"))
    wh.load(_players(spark, [("1", "a")]), "players")
    wh.load(_players(spark, [("9", "z")]).where(F.lit(False)), "players")
    assert _names(wh) == {"1": "a"}


def test_create_tables_twice_keeps_rows(spark):
    wh = Warehouse(spark, scratch_path(spark, "wh"))
    wh.create_all()
    wh.load(_players(spark, [("1", "a")]), "players")
    assert wh.create_all() == []
    assert _names(wh) == {"1": "a"}
    described = wh.describe(["plays_players"])
    assert [(c, t) for _, _, c, t in described] == [
        ("play_id", "string"), ("game_id", "string"), ("players", "string"), ("opp_players", "string"),
        ("utc_written_at", "timestamp"),
    ]


def test_reload_replaces_whole_games(spark):
    from fixtures_plays import RAW_SCHEMA, WORKED_GAME

    wh = Warehouse(spark, scratch_path(spark, "wh"))
    full = spark.createDataFrame(WORKED_GAME, RAW_SCHEMA)
    shorter = spark.createDataFrame(WORKED_GAME[:5], RAW_SCHEMA)
    ids = full.select("game_id").distinct()
    wh.upsert(loads.plays_for_games(full, ids), "plays", replace_by="game_id", check_unique=False)
    assert wh.read("plays").count() == 19
    wh.upsert(loads.plays_for_games(shorter, ids), "plays", replace_by="game_id", check_unique=False)
    assert wh.read("plays").count() == 8


def test_load_warehouse_twice_changes_nothing(spark, sf001):
    f = Feeds(spark, sf001)
    wh = Warehouse(spark, scratch_path(spark, "wh"))
    first = {r.table_name: r.row_count for r in loads.load_warehouse(f, wh).collect()}
    snapshot = {t: sorted(wh.read(t).drop("utc_written_at").collect()) for t in first}
    second = {r.table_name: r.row_count for r in loads.load_warehouse(f, wh).collect()}
    assert first == second
    assert all(sorted(wh.read(t).drop("utc_written_at").collect()) == snapshot[t] for t in first)
    upserted = {r.table_name: r.row_count for r in loads.load_warehouse(f, wh, mode="upsert").collect()}
    assert upserted == first
    assert first["plays"] > 0 and first["games"] > 0


def test_load_plays_resumes_without_duplicates(spark, sf001):
    f = Feeds(spark, sf001)
    wh = Warehouse(spark, scratch_path(spark, "wh"))
    loads.load_games(f, wh)
    some = wh.read("games").orderBy("game_id").limit(2).select("game_id")
    wh.append_disjoint(loads.plays_for_games(f.plays, some), "plays")
    resumed = loads.load_plays(f, wh)
    fresh = Warehouse(spark, scratch_path(spark, "wh"))
    loads.load_games(f, fresh)
    once = loads.load_plays(f, fresh)
    cols = ["play_id", "event_name", "event_detail"]
    assert sorted(resumed.select(*cols).collect()) == sorted(once.select(*cols).collect())
    assert resumed.groupBy("play_id").count().where("count > 1").count() == 0


def test_chosen_games_parse_like_a_filter_of_all_plays(spark, sf01):
    from courtflow.operators.plays import build_plays

    raw = Feeds(spark, sf01).plays
    ids = raw.select("game_id").distinct().where(F.substring("game_id", -1, 1).isin("1", "4", "7"))
    got = loads.plays_for_games(raw, ids)
    plan = got._jdf.queryExecution().executedPlan().toString()
    expected = build_plays(raw).join(ids, "game_id", "left_semi").select(*got.columns)
    assert sorted(got.collect()) == sorted(expected.collect())
    # Clustered by ranges of game id, so the loader writes without another exchange.
    assert plan.count("Exchange rangepartitioning(game_id") == 1


@pytest.mark.parametrize("change", ["replace", "upsert"])
def test_failed_rewrite_keeps_the_stored_rows(spark, tmp_path, change):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    batch = _players(spark, [("1", "Ann")])
    wh.append_new(batch, "players")
    broken = batch.withColumn("player_id", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        wh.replace("players", broken) if change == "replace" else wh.upsert(broken, "players", check_unique=False)
    assert _names(wh) == {"1": "Ann"}


def test_upsert_completes_a_game_and_clears_a_blank_one(spark, sf001, tmp_path):
    f = Feeds(spark, sf001)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert loads.row_counts(wh_created(wh), ["plays"]).collect()[0].row_count == 0
    loads.load_games(f, wh)
    whole = {r.game_id: r["count"] for r in loads.load_plays(f, wh).groupBy("game_id").count().collect()}
    first, second = sorted(whole)[:2]
    stored = wh.read("plays").where(F.col("game_id") == first)
    wh.upsert(stored.limit(3).drop("utc_written_at"), "plays", replace_by="game_id", check_unique=False)
    assert wh.read("plays").where(F.col("game_id") == first).count() == 3

    class Blank(Feeds):
        """Feeds in which the second game's rows have lost their texts."""

        @property
        def plays(self):
            texts = ("homedescription", "visitordescription", "neutraldescription")
            raw = Feeds(spark, sf001).plays
            return raw.withColumns({t: F.when(F.col("game_id") != second, F.col(t)) for t in texts})

    left = loads.load_plays(Blank(spark, sf001), wh, mode="upsert").groupBy("game_id").count().collect()
    assert {r.game_id: r["count"] for r in left} == {g: n for g, n in whole.items() if g != second}


def wh_created(wh):
    wh.create_all()
    return wh


def test_stored_games_reads_only_the_batch_seasons(spark, sf001):
    f = Feeds(spark, sf001)
    wh = Warehouse(spark, scratch_path(spark, "wh"))
    loads.load_games(f, wh)
    games = wh.read("games").select("game_id").orderBy("game_id")
    some = games.limit(3)
    wh.append_disjoint(loads.plays_for_games(f.plays, some), "plays")
    loaded = {r.game_id for r in wh.read("plays").select("game_id").distinct().collect()}
    assert loaded
    asked = games.unionByName(spark.createDataFrame([("0029900001",)], "game_id string"))
    found = wh.stored_games("plays", asked)
    assert {r.game_id for r in found.collect()} == loaded
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(game_season" in plan or "PartitionFilters: [game_season" in plan


def test_stored_games_joins_one_row_per_game(spark):
    from fixtures_plays import RAW_SCHEMA, WORKED_GAME

    wh = Warehouse(spark, scratch_path(spark, "wh"))
    game = spark.createDataFrame(WORKED_GAME, RAW_SCHEMA)
    wh.append_disjoint(loads.plays_for_games(game, game), "plays")
    asked = game.select("game_id").union(spark.createDataFrame([(None,), ("0029900001",)], "game_id string"))
    found = wh.stored_games("plays", asked)
    assert [r.game_id for r in found.collect()] == [WORKED_GAME[0][0]]
    stored_side = found._jdf.queryExecution().optimizedPlan().toString().partition("Join LeftSemi")[2]
    assert stored_side.count("Aggregate [game_id") == 2


def test_player_with_two_picks_of_one_season_is_loaded_once(spark, tmp_path):
    class Picks:
        draft = spark.createDataFrame(
            [(7, 1990, 2, 17, 47, 20, "North", "Draft"), (7, 1990, 1, 26, 26, 10, "South", "Draft"), (8, 1990, 1, 1, 1, 10, "East", "Draft")],
            "person_id long, season int, round_number int, round_pick int, overall_pick int, team_id long, organization string, draft_type string",
        )

    wh = Warehouse(spark, str(tmp_path / "wh"))
    for _ in range(2):
        stored = loads.load_draft(Picks, wh).orderBy("draft_id").collect()
        assert [(r.draft_id, r.overall_pick, r.previous_team) for r in stored] == [("19910000007", 26, "South"), ("19910000008", 1, "East")]


def test_warehouse_load_takes_players_with_two_picks_of_one_season(spark, sf001, tmp_path):
    class TwicePicked(Feeds):
        """Feeds in which every player is listed with a second, later pick of the same season."""

        @property
        def draft(self):
            picks = Feeds(spark, sf001).draft
            return picks.unionByName(picks.withColumn("overall_pick", F.col("overall_pick") + 100))

    counts = loads.load_warehouse(TwicePicked(spark, sf001), Warehouse(spark, str(tmp_path / "twice"))).collect()
    once = loads.load_draft(Feeds(spark, sf001), Warehouse(spark, str(tmp_path / "once"))).count()
    assert {r.table_name: r.row_count for r in counts}["draft"] == once > 0


def test_replaced_games_in_ranges_are_not_moved_again(spark, monkeypatch):
    from fixtures_plays import RAW_SCHEMA, WORKED_GAME

    wh = Warehouse(spark, scratch_path(spark, "wh"))
    full = spark.createDataFrame(WORKED_GAME, RAW_SCHEMA)
    ids = full.select("game_id").distinct()
    wh.append_disjoint(loads.plays_for_games(full, ids), "plays")
    batch = loads.plays_for_games(spark.createDataFrame(WORKED_GAME[:5], RAW_SCHEMA), ids)
    moved = []
    range_exchange = type(full).repartitionByRange
    monkeypatch.setattr(type(full), "repartitionByRange", lambda df, *by: moved.append(by) or range_exchange(df, *by))
    wh.upsert(batch, "plays", replace_by="game_id", check_unique=False, replaced=ids, clustered_by_game=True)
    assert wh.read("plays").count() == 8
    assert moved == []


def test_landing_digest_is_put_together_without_a_games_rows(spark):
    from fixtures_plays import RAW_SCHEMA, WORKED_GAME

    def digest(rows):
        return [tuple(r) for r in loads.landing_digests(spark.createDataFrame(rows, RAW_SCHEMA)).collect()]

    once = digest(WORKED_GAME)
    assert len(once) == 1
    assert digest([*reversed(WORKED_GAME), *WORKED_GAME[:3]]) == once
    assert digest(WORKED_GAME[1:]) != once
    found = loads.landing_digests(spark.createDataFrame(WORKED_GAME, RAW_SCHEMA))
    assert "collect_list" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_reload_does_not_move_plays_to_match_a_short_list_of_games(spark, sf01, monkeypatch):
    f = Feeds(spark, sf01)
    wh = Warehouse(spark, scratch_path(spark, "wh"))
    wh.create("plays")
    batches = []
    monkeypatch.setattr(wh, "upsert", lambda batch, *args, **kw: batches.append(batch))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    # Above the size of the list, below what the plays' size suggests for it.
    spark.conf.set(limit, "16k")
    try:
        loads.reload_game_plays(f, wh, f.plays.select("game_id"))
        plan = batches[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_replacing_games_keeps_the_others_whatever_the_list_holds(spark):
    from fixtures_plays import RAW_SCHEMA, WORKED_GAME

    wh = Warehouse(spark, scratch_path(spark, "wh"))
    one = spark.createDataFrame(WORKED_GAME, RAW_SCHEMA)
    both = one.unionByName(one.withColumn("game_id", F.lit("0029900002")))
    wh.append_disjoint(loads.plays_for_games(both, both), "plays")

    class Shorter:
        plays = spark.createDataFrame(WORKED_GAME[:5], RAW_SCHEMA)

    listed = one.select("game_id").union(spark.createDataFrame([(None,), ("0029900003",)], "game_id string"))
    for _ in range(2):
        stored = loads.reload_game_plays(Shorter, wh, listed)
        assert {r.game_id: r["count"] for r in stored.groupBy("game_id").count().collect()} == {WORKED_GAME[0][0]: 8, "0029900002": 19}
    assert loads.reload_game_plays(Shorter, wh, listed.limit(0)).count() == 27
