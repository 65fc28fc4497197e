"""Response decoders, nested flatteners and the JDBC round trip."""

from __future__ import annotations

from pyspark.sql import types as T

from courtflow.plans import jobs
from courtflow.sources.nested import flatten_movements, flatten_records
from courtflow.sources.result_sets import decode_result_sets

SCHEMA = T.StructType([T.StructField("person_id", T.LongType()), T.StructField("name", T.StringType())])


def _payloads(spark, responses):
    return spark.createDataFrame(
        [(i, [(h, rows)]) for i, (h, rows) in enumerate(responses)],
        "response_id int, resultSets array<struct<headers:array<string>,rowSet:array<array<string>>>>",
    )


def test_reordered_headers_and_float_ids(spark):
    df = _payloads(spark, [(["PERSON_ID", "NAME"], [["1", "a"], ["2", None]]),
                           (["NAME", "PERSON_ID"], [["b", "1.610612737E9"]])])
    got = sorted((r.response_id, r.row_pos, r.person_id, r.name) for r in
                 decode_result_sets(df, SCHEMA, keep=["response_id"]).collect())
    assert got == [(0, 0, 1, "a"), (0, 1, 2, None), (1, 0, 1610612737, "b")]


def test_bad_responses_are_rejected(spark):
    df = _payloads(spark, [(["PERSON_ID", "NAME"], [["1", "a"], ["2"]]),
                           (["NAME", "NAME"], [["1", "a"]]),
                           (["PERSON_ID", "NAME"], []),
                           (["PERSON_ID", "NAME"], [["3", "c"]])])
    got = [(r.response_id, r.person_id) for r in decode_result_sets(df, SCHEMA, keep=["response_id"]).collect()]
    assert got == [(3, 3)]


def test_columns_are_found_once_per_response(spark):
    df = _payloads(spark, [(["NAME", "OTHER"], [["a", "x"], ["a", "x"], [None, ""]]), (["PERSON_ID"], [[""], ["7.0"], [None]])])
    decoded = decode_result_sets(df, SCHEMA, keep=["response_id"])
    got = [tuple(r) for r in decoded.orderBy("response_id", "row_pos").collect()]
    assert got == [(0, 0, None, "a"), (0, 1, None, "a"), (0, 2, None, None), (1, 0, None, None), (1, 1, 7, None), (1, 2, None, None)]
    per_row, generate, per_response = decoded._jdf.queryExecution().optimizedPlan().toString().partition("Generate")
    assert generate and "map_from_arrays" in per_response and "map_from_arrays" not in per_row


def test_flatten_records_keeps_position_and_repeats(spark):
    rec = "struct<transaction_type:string,transaction_date:string,transaction_description:string," \
          "groupsort:string,team_id:double,player_id:double>"
    df = spark.createDataFrame(
        [(2019, [("Trade", "2019-07-06T00:00:00", "d", "g", 1610612737.0, None),
                 ("Trade", "2019-07-06T00:00:00", "d", "g", 1610612737.0, None)])],
        f"year int, records array<{rec}>",
    )
    rows = flatten_movements(df).collect()
    assert [(r.record_pos, r.team_id, r.player_id) for r in rows] == [(0, 1610612737, None), (1, 1610612737, None)]
    assert flatten_records(df, "records", ["year"]).count() == 2


def test_paged_records_count_from_the_response_start(spark):
    rec = "struct<transaction_type:string,transaction_date:string,transaction_description:string," \
          "groupsort:string,team_id:double,player_id:double>"
    one = ("Signing", "2018-07-01T00:00:00", "d", "g", None, 5.0)
    df = spark.createDataFrame(
        [(2018, 0, 0, [one, one]), (2018, 1, 2, [one]), (2019, 0, 0, [one])],
        f"year int, page long, first_pos long, records array<{rec}>",
    )
    got = sorted((r.year, r.record_pos, r.team_id, r.player_id) for r in flatten_movements(df).collect())
    assert got == [(2018, 0, None, 5), (2018, 1, None, 5), (2018, 2, None, 5), (2019, 0, None, 5)]


def test_jdbc_round_trip(spark, sf001):
    back = jobs.jdbc_roundtrip(spark, sf001)
    games = jobs.built_games(spark, sf001).select(*back.columns)
    assert sorted(back.collect()) == sorted(games.collect())
