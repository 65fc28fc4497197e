"""Play-by-play parsing: raw feed rows to typed play events.

The feed gives one row per element of a game's play-by-play response, in
response order (``row_pos``).  A row can describe two things at once (a make
and its assist, a miss and its block, a turnover and its steal, a double
foul), so rows are first split into events, then numbered, score-filled,
attributed to a player or team and classified by ordered text rules.

Scale design: a first exchange on short runs of a game's rows removes exact
duplicates, so copies of a game never meet in one task, and a second one brings each game's
rows together by ``game_id``.  From there on nothing moves: the split is a
generator, and every ordered step (numbering, score carry, previous event) is
a window over ``game_id`` that shares one sort.  A game holds a bounded
number of rows, so no task ever sees an unbounded group, and the per-row text
rules are plain Catalyst expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions.lookups import foul_type_map, literal_map
from courtflow.functions.text import first_present, present, strip_ws, text_or_null

# Raw feed columns that the parser reads.
RAW_PLAY_COLUMNS = (
    "game_id",
    "row_pos",
    "period",
    "pctimestring",
    "score",
    "eventmsgactiontype",
    "homedescription",
    "visitordescription",
    "neutraldescription",
    "player1_id",
    "player1_team_id",
    "player2_id",
    "player2_team_id",
    "player3_id",
    "player3_team_id",
)

# Team ids start here; a foul whose first player id is this large is a team foul.
TEAM_ID_FLOOR = 1610612700

# Neighbouring rows of a game that move together while copies are removed.
RUN_ROWS = 32

PLAYS_COLUMNS = (
    "play_id",
    "game_id",
    "period",
    "game_clock",
    "score",
    "team_id",
    "player_id",
    "event_name",
    "event_value",
    "event_detail",
    "possession",
)


def distinct_raw_plays(raw: DataFrame, by_range: bool = False) -> DataFrame:
    """Raw play rows with exact repeats counted once, clustered by game.

    A game landed twice, or a partial landing followed by the full one, gives
    rows that repeat exactly.  A first exchange on the game and the place of the
    row in it brings copies together: a game landed thousands of times is spread
    over tasks in short runs of neighbouring rows, which compress well, and no
    task needs memory for rows before they are moved.  Columns after the last one
    that the parser reads only tell rows apart: they travel as one text and end
    there; ``_twin``, its hash, keeps the events of rows that differ only there together.  The exchange on ``game_id`` that follows serves every later per-game
    window.  ``by_range`` clusters by ranges of ``game_id`` instead of hashes:
    each task then holds a contiguous run of games, which a loader can write
    without another exchange.
    """
    last = max(i for i, c in enumerate(raw.columns) if c in RAW_PLAY_COLUMNS) + 1
    read, rest = raw.columns[:last], raw.columns[last:]
    run = F.floor(F.col("row_pos") / RUN_ROWS).alias("_run")
    # A given number of partitions is kept, where others are merged into tasks that need more memory.
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = raw.select(*read, content_key(rest).alias("_rest"), run).repartition(parts, "game_id", "_run")
    twin = [F.xxhash64("_rest").alias("_twin")] if rest else []
    distinct = rows.dropDuplicates().select(*read, *twin)
    return distinct.repartitionByRange("game_id") if by_range else distinct.repartition("game_id")


def content_key(columns: list[str]) -> Column:
    """The given columns of a raw row as one text, used to order rows that share a position.

    Each value as text (NULL as ``\x02``), in column order, joined by
    ``\x01``.  The feed gives no order among distinct rows at the same
    position of a game; ordering them by this key (byte order) gives the same
    play numbering in any engine that can state it.  It is compared only
    when game and position tie.  Columns that the parser does not read come last in
    the feed; rows that differ only there give equal events, so either may come first.
    """
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0002")) for c in columns])


def split_events(raw: DataFrame, dedupe: bool = True, by_range: bool = False) -> DataFrame:
    """Split each raw row into zero, one or two events.

    The first matching case applies:

    1. exactly one of the home and visitor texts is present: the row, plus,
       when that text contains ``AST`` (upper-cased), an assist event whose
       text is ``AST`` with the first two players swapped;
    2. the neutral text is present: for a double foul (``DOUBLE[ .](\\w)`` on
       the upper-cased text) two foul events ``<c>.FOUL``, the second with the
       first two players swapped; otherwise the row;
    3. no text present: nothing;
    4. both home and visitor present: the defending side is the one whose
       upper-cased text has ``BLOCK`` or ``STEAL`` (home first).  A defender
       text with ``BLOCK`` (case-sensitive) gives the other side's event with
       players (1, 3) and then the defender's with (3, 1); ``STEAL`` gives
       (1, 2) then (2, 1); otherwise the row.

    Returns one row per event with ``sub_pos`` (0 or 1) and ``text``, the
    first present of the event's home, visitor and neutral descriptions.
    ``by_range`` picks range clustering (see ``distinct_raw_plays``).
    """
    src = distinct_raw_plays(raw, by_range) if dedupe else raw
    h, v, n = F.col("homedescription"), F.col("visitordescription"), F.col("neutraldescription")
    hp, vp, np_ = present(h), present(v), present(n)

    double_re = r"(?U)DOUBLE[ .](\w)"
    n_up = F.upper(n)

    def defends(text: Column) -> Column:
        up = F.upper(text)
        return up.contains("BLOCK") | up.contains("STEAL")

    # The defender's text where home and visitor texts are both present.
    defender = F.when(defends(h), h).when(defends(v), v)
    second = (
        F.when(hp != vp, F.when(F.upper(F.when(hp, h).otherwise(v)).contains("AST"), "assist"))
        .when(np_, F.when(n_up.contains("DOUBLE") & n_up.rlike(double_re), "double"))
        .when(defender.contains("BLOCK"), "block")
        .when(defender.contains("STEAL"), "steal")
    )

    # Every second event names the first event's players the other way round, so a row
    # is repeated first and its texts and players are chosen afterwards.  Few and short
    # expressions keep the generated methods small enough for the JVM to compile.
    rows = src.where(hp | vp | np_).select(
        "game_id",
        "row_pos",
        content_key(src.columns).alias("row_content"),
        "period",
        "pctimestring",
        "score",
        "eventmsgactiontype",
        h,
        v,
        n,
        *[f"player{i}_{c}" for i in (1, 2, 3) for c in ("id", "team_id")],
        second.alias("_second"),
    )
    repeated = rows.select("*", F.explode(F.when(F.col("_second").isNull(), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))).alias("sub_pos"))
    is_first, second = F.col("sub_pos") == 0, F.col("_second")
    foul_text = F.concat(F.regexp_extract(n_up, double_re, 1), F.lit(".FOUL"))
    text = (
        F.when(second.isin("block", "steal"), F.when(defends(h) == is_first, v).otherwise(h))
        .when((second == "assist") & ~is_first, "AST")
        .otherwise(first_present(h, v, F.when(second == "double", foul_text).otherwise(n)))
    )

    def player(column: str) -> tuple[Column, Column]:
        one = F.col(f"player1_{column}")
        other = F.when(second == "block", F.col(f"player3_{column}")).otherwise(F.col(f"player2_{column}"))
        return F.when(is_first, one).otherwise(other), F.when(is_first, other).otherwise(one)

    (p1, p2), (p1_team, p2_team) = player("id"), player("team_id")
    return repeated.select(
        "game_id",
        "row_pos",
        "row_content",
        "sub_pos",
        text.alias("text"),
        p1.alias("player1_id"),
        p1_team.alias("player1_team_id"),
        p2.alias("player2_id"),
        p2_team.alias("player2_team_id"),
        "score",
        "period",
        "pctimestring",
        "eventmsgactiontype",
    )


def _game_order() -> Window:
    return Window.partitionBy("game_id").orderBy("row_pos", "row_content", "sub_pos")


def play_id(game_id: Column, pos: Column) -> Column:
    """The game id followed by the position as at least four digits (``%04d``)."""
    text = pos.cast("string")
    return F.concat(game_id, F.when(pos < 10000, F.lpad(text, 4, "0")).otherwise(text))


def sequence_events(events: DataFrame) -> DataFrame:
    """Add the per-game ordered columns in one window pass.

    - ``play_pos``/``play_id``: zero-based position after splitting and the
      game id followed by that position as four digits;
    - ``carried_score``: the event's own score when present, else the last
      present score earlier in the game, else ``0 - 0``;
    - ``prev``: the preceding event's text and players; the first event of
      a game takes the game's last event, as the original parser did.

    All window functions share one partitioning and ordering and are
    computed in one select, so Spark evaluates them in a single window
    operator over one sorted, buffered game.
    """
    w = _game_order()
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev_struct = F.struct(
        F.col("text").alias("text"),
        F.col("player1_id").alias("p1_id"),
        F.col("player1_team_id").alias("p1_team_id"),
        F.col("player2_id").alias("p2_id"),
    )
    windowed = events.select(
        "*",
        (F.row_number().over(w) - 1).alias("play_pos"),
        F.last(text_or_null(F.col("score")), ignorenulls=True).over(upto).alias("_last_score"),
        F.lag(prev_struct).over(w).alias("_lag"),
        F.last(prev_struct).over(whole).alias("_game_last"),
    )
    return windowed.select(
        *events.columns,
        "play_pos",
        play_id(F.col("game_id"), F.col("play_pos")).alias("play_id"),
        F.coalesce(F.col("_last_score"), F.lit("0 - 0")).alias("carried_score"),
        F.when(F.col("play_pos") == 0, F.col("_game_last")).otherwise(F.col("_lag")).alias("prev"),
    )


def number_plays(events: DataFrame) -> DataFrame:
    """``play_id`` for each split event (game id + 4-digit position)."""
    return sequence_events(events).select("game_id", "row_pos", "sub_pos", "play_id")


def carry_score(events: DataFrame) -> DataFrame:
    """The last known score carried forward to every event of a game."""
    return sequence_events(events).select(
        "game_id", "row_pos", "sub_pos", F.col("carried_score").alias("score")
    )


def attributed_team(p1_id: Column, p1_team: Column) -> Column:
    """The event's team: the first player's team, or the id itself for team events."""
    team = F.coalesce(F.nullif(p1_team, F.lit(0)), p1_id)
    return F.nullif(team, F.lit(0)).cast("int")


def attributed_player(p1_id: Column, p1_team: Column) -> Column:
    """The event's player: the first player's id as text when it has a team."""
    return F.when(p1_team.isNotNull(), p1_id.cast("string"))


def attribute_events(events: DataFrame) -> DataFrame:
    """Whether each event belongs to a player, a team or nobody."""
    p1, p1t = F.col("player1_id"), F.col("player1_team_id")
    return events.select(
        "game_id",
        "row_pos",
        "sub_pos",
        attributed_team(p1, p1t).alias("team_id"),
        attributed_player(p1, p1t).alias("player_id"),
    )


# Event kinds in rule order; the first rule whose text test passes wins.
def event_kind(text: Column) -> Column:
    t = text
    return (
        F.when(t.contains("PTS"), "make")
        .when(t.contains("AST"), "assist")
        .when(t.contains("MISS"), "miss")
        .when(t.contains("REBOUND") | t.contains("Rebound"), "rebound")
        .when(t.contains("Turnover"), "turnover")
        .when(
            t.contains("FOUL") | t.contains("Foul") | t.contains("Unsportsmanlike") | t.contains("Excess Timeout"),
            "foul",
        )
        .when(t.contains("SUB"), "substitution")
        .when(t.contains("Timeout"), "timeout")
        .when(t.contains("BLOCK"), "block")
        .when(t.contains("STEAL"), "steal")
        .when(t.contains("Violation"), "violation")
        .when(t.contains("Start of"), "period_start")
        .when(t.contains("End of"), "period_end")
        .when(t.contains("Jump Ball"), "jump_ball")
        .when(t.contains("Ejection"), "ejection")
        .when(t.contains("Taunting"), "taunting")
        .when(t.isin("Short", "Regular"), "short_timeout")
        .otherwise("none")
    )


# Stored names of the kinds that have one name only.
EVENT_NAMES = {
    "assist": "Assist",
    "turnover": "Turnover",
    "foul": "Foul",
    "substitution": "Substitution",
    "timeout": "Timeout",
    "short_timeout": "Timeout",
    "block": "Block",
    "steal": "Steal",
    "violation": "Violation",
    "period_start": "Period Start",
    "period_end": "Period End",
    "jump_ball": "Jump Ball",
    "ejection": "Ejection",
    "taunting": "Taunting",
    "none": "",
}

_SHOT_RE = r"(\d) of (\d)"


def shot_columns(text: Column, action_type: Column) -> dict[str, Column]:
    """Shot type, points, detail and possession for a make or a miss."""
    is_ft = text.contains("Free Throw")
    count = F.regexp_extract(text, _SHOT_RE, 0)
    first, second = F.substring(count, 1, 1), F.substring(count, 6, 1)
    return {
        "shot_type": F.when(is_ft, F.lit("FT")).otherwise(F.lit("FG")),
        "value": F.when(is_ft, F.lit(1)).when(text.contains("3PT"), F.lit(3)).otherwise(F.lit(2)),
        "detail": F.when(is_ft, F.coalesce(text_or_null(first), F.lit("1"))).otherwise(action_type.cast("string")),
        "possession": (~is_ft | ((count != "") & (first == second))).cast("int"),
    }


def foul_key(text: Column, p1_id: Column) -> Column:
    """The foul key found in a foul's text, by seven ordered rules."""
    low = F.lower(text)
    return F.coalesce(
        F.when(text.contains("Def. 3 Sec"), F.lit("D")),
        F.when(p1_id >= F.lit(TEAM_ID_FLOOR), F.lit("Team")),
        F.nullif(F.regexp_extract(text, r"([A-Z.]+)\.(FOUL|Foul)", 1), F.lit("")),
        F.nullif(F.regexp_extract(text, r"Foul: *([A-z-]+)", 1), F.lit("")),
        F.nullif(F.regexp_extract(text, r"(?U)(\w+) (FOUL|Foul)", 1), F.lit("")),
        F.when(low.contains("non-unsportsmanlike"), F.lit("Non-Unsportsmanlike")),
        F.when(low.contains("excess timeout"), F.lit("T")),
    )


def foul_detail(text: Column, p1_id: Column) -> Column:
    """The stored foul type; NULL when no key is found or the key is unknown."""
    return foul_type_map()[F.upper(foul_key(text, p1_id))]


def timeout_detail(text: Column) -> Column:
    """Timeout subtype: the word after ``Timeout:``; NULL when absent."""
    return text_or_null(F.regexp_extract(text, r"(?U)Timeout: *(\w+)", 1))


def violation_detail(text: Column) -> Column:
    """Violation subtype: the rest of the text after ``Violation:``, stripped."""
    pattern = r"Violation: *(.*)"
    return F.when(text.rlike(pattern), strip_ws(F.regexp_extract(text, pattern, 1)))


def named_detail(kind: Column, text: Column, p1_id: Column) -> Column:
    """The detail of an event that its own text names: foul type, timeout or violation subtype."""
    return (
        F.when(kind == "foul", foul_detail(text, p1_id))
        .when(kind == "timeout", timeout_detail(text))
        .when(kind == "violation", violation_detail(text))
        .when(kind == "short_timeout", text)
        .when(kind == "none", "")
    )


def rebound_columns(p1_id: Column, p1_team: Column, prev: Column) -> dict[str, Column]:
    """Offensive or defensive, and the shooter, from the previous event."""
    rebounder_team = F.coalesce(p1_team, p1_id)
    same = F.coalesce(rebounder_team == prev["p1_team_id"], F.lit(False))
    prev_text = prev["text"]
    after_miss = F.coalesce(prev_text.contains("MISS"), F.lit(False))
    after_block = F.coalesce(prev_text.contains("BLOCK"), F.lit(False))
    side = (
        F.when(after_miss, F.when(same, "Offensive").otherwise("Defensive"))
        .when(after_block, F.when(same, "Defensive").otherwise("Offensive"))
        .otherwise("Offensive")
    )
    shooter = (
        F.when(after_miss, prev["p1_id"].cast("string"))
        .when(after_block, prev["p2_id"].cast("string"))
    )
    return {"name": F.concat(side, F.lit(" Rebound")), "detail": shooter}


def classify_columns(seq: DataFrame) -> dict[str, Column]:
    """Name, value, detail and possession columns of sequenced events."""
    t = F.col("text")
    kind = F.col("event_kind")
    p1, p1t = F.col("player1_id"), F.col("player1_team_id")
    p2_text = F.col("player2_id").cast("string")
    shot = shot_columns(t, F.col("eventmsgactiontype"))
    reb = rebound_columns(p1, p1t, F.col("prev"))

    is_shot = kind.isin("make", "miss")
    name = (
        F.when(is_shot, F.concat(shot["shot_type"], F.when(kind == "make", " Make").otherwise(" Miss")))
        .when(kind == "rebound", reb["name"])
        .otherwise(literal_map(EVENT_NAMES)[kind])
    )
    value = (
        F.when(is_shot, shot["value"])
        .when(kind.isin("period_start", "period_end", "ejection", "taunting"), F.lit(None))
        .when(kind == "none", F.lit(0))
        .otherwise(F.lit(1))
    ).cast("smallint")
    detail = (
        F.when(is_shot, shot["detail"])
        .when(kind.isin("assist", "substitution", "block", "steal", "jump_ball"), p2_text)
        .when(kind == "rebound", reb["detail"])
        .when(kind == "turnover", F.col("eventmsgactiontype").cast("string"))
        .otherwise(F.col("named_detail"))
    )
    possession = (
        F.when(is_shot, shot["possession"])
        .when(kind == "turnover", F.lit(1))
        .otherwise(F.lit(0))
    ).cast("smallint")
    return {"event_name": name, "event_value": value, "event_detail": detail, "possession": possession}


def classified(events: DataFrame) -> DataFrame:
    """Sequenced events with ``event_kind`` and the four classified columns.

    What needs the event's own text only is found before the events are put in
    order, which keeps the generated methods small enough for the JVM to compile.
    """
    text = F.col("text")
    kinds = events.withColumn("event_kind", event_kind(text))
    seq = sequence_events(kinds.withColumn("named_detail", named_detail(F.col("event_kind"), text, F.col("player1_id"))))
    cols = classify_columns(seq)
    return seq.select("*", *[c.alias(k) for k, c in cols.items()])


def classify_events(events: DataFrame) -> DataFrame:
    """Name, value, detail and possession of every event."""
    return classified(events).select(
        "game_id", "row_pos", "sub_pos", "event_name", "event_value", "event_detail", "possession"
    )


def classify_shots(events: DataFrame) -> DataFrame:
    """Makes and misses with shot type, points, attempt detail and possession."""
    return (
        classified(events)
        .where(F.col("event_kind").isin("make", "miss"))
        .select("game_id", "row_pos", "sub_pos", "event_name", "event_value", "event_detail", "possession")
    )


def classify_fouls(events: DataFrame) -> DataFrame:
    """Foul events with their foul type (NULL when the key is unknown)."""
    return (
        classified(events)
        .where(F.col("event_kind") == "foul")
        .select("game_id", "row_pos", "sub_pos", "event_detail")
    )


def classify_stoppages(events: DataFrame) -> DataFrame:
    """Timeouts (by ``Timeout``) and violations with their subtype."""
    return (
        classified(events)
        .where(F.col("event_kind").isin("timeout", "violation"))
        .select("game_id", "row_pos", "sub_pos", "event_name", "event_detail")
    )


def classify_rebounds(events: DataFrame) -> DataFrame:
    """Rebounds judged offensive or defensive from the previous event."""
    return (
        classified(events)
        .where(F.col("event_kind") == "rebound")
        .select("game_id", "row_pos", "sub_pos", "event_name", "event_detail")
    )


def plays_from_events(events: DataFrame) -> DataFrame:
    """The plays table from split events."""
    c = classified(events)
    p1, p1t = F.col("player1_id"), F.col("player1_team_id")
    return c.select(
        "play_id",
        "game_id",
        F.col("period").cast("string").alias("period"),
        F.col("pctimestring").alias("game_clock"),
        F.col("carried_score").alias("score"),
        attributed_team(p1, p1t).alias("team_id"),
        attributed_player(p1, p1t).alias("player_id"),
        "event_name",
        "event_value",
        "event_detail",
        "possession",
    )


def build_plays(raw_plays: DataFrame, by_range: bool = False) -> DataFrame:
    """The plays table: split, numbered, score-filled, attributed and classified.

    ``by_range`` clusters the result by contiguous ranges of games.
    """
    return plays_from_events(split_events(raw_plays, by_range=by_range))
