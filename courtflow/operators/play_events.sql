-- Play-by-play events written as plain SQL (DuckDB dialect), used to
-- cross-check the DataFrame parser.  One row per event with its split
-- position, carried score, attribution and classification.
WITH raw AS (
    -- Distinct rows that share a game and position are ordered by the whole
    -- row as text: values in feed column order, NULL as chr(2), joined by chr(1).
    SELECT *, concat_ws(chr(1),
        coalesce(CAST(game_id AS VARCHAR), chr(2)),
        coalesce(CAST(row_pos AS VARCHAR), chr(2)),
        coalesce(CAST(period AS VARCHAR), chr(2)),
        coalesce(CAST(pctimestring AS VARCHAR), chr(2)),
        coalesce(CAST(score AS VARCHAR), chr(2)),
        coalesce(CAST(eventmsgactiontype AS VARCHAR), chr(2)),
        coalesce(CAST(homedescription AS VARCHAR), chr(2)),
        coalesce(CAST(visitordescription AS VARCHAR), chr(2)),
        coalesce(CAST(neutraldescription AS VARCHAR), chr(2)),
        coalesce(CAST(player1_id AS VARCHAR), chr(2)),
        coalesce(CAST(player1_team_id AS VARCHAR), chr(2)),
        coalesce(CAST(player2_id AS VARCHAR), chr(2)),
        coalesce(CAST(player2_team_id AS VARCHAR), chr(2)),
        coalesce(CAST(player3_id AS VARCHAR), chr(2)),
        coalesce(CAST(player3_team_id AS VARCHAR), chr(2)),
        coalesce(CAST(eventnum AS VARCHAR), chr(2)),
        coalesce(CAST(eventmsgtype AS VARCHAR), chr(2)),
        coalesce(CAST(wctimestring AS VARCHAR), chr(2)),
        coalesce(CAST(scoremargin AS VARCHAR), chr(2)),
        coalesce(CAST(player1_name AS VARCHAR), chr(2)),
        coalesce(CAST(player2_name AS VARCHAR), chr(2)),
        coalesce(CAST(player3_name AS VARCHAR), chr(2)),
        coalesce(CAST(player1_team_abbreviation AS VARCHAR), chr(2)),
        coalesce(CAST(player2_team_abbreviation AS VARCHAR), chr(2)),
        coalesce(CAST(player3_team_abbreviation AS VARCHAR), chr(2))) AS row_content
    FROM (SELECT DISTINCT * FROM feed_plays)
),
flags AS (
    SELECT *,
        coalesce(homedescription <> '', false) AS hp,
        coalesce(visitordescription <> '', false) AS vp,
        coalesce(neutraldescription <> '', false) AS np
    FROM raw
),
cases AS (
    SELECT *,
        CASE WHEN hp <> vp THEN 1 WHEN np THEN 2 WHEN NOT hp AND NOT vp THEN 3 ELSE 4 END AS split_case,
        coalesce(contains(upper(CASE WHEN hp THEN homedescription ELSE visitordescription END), 'AST'), false) AS has_ast,
        coalesce(contains(upper(neutraldescription), 'DOUBLE')
                 AND regexp_matches(upper(neutraldescription), 'DOUBLE[ .]([\p{L}\p{N}_])'), false) AS is_double,
        regexp_extract(upper(neutraldescription), 'DOUBLE[ .]([\p{L}\p{N}_])', 1) AS double_code,
        coalesce(contains(upper(homedescription), 'BLOCK') OR contains(upper(homedescription), 'STEAL'), false) AS home_def,
        coalesce(contains(upper(visitordescription), 'BLOCK') OR contains(upper(visitordescription), 'STEAL'), false) AS vis_def
    FROM flags
),
defense AS (
    SELECT *,
        CASE WHEN home_def THEN homedescription ELSE visitordescription END AS def_text,
        home_def OR vis_def AS has_def
    FROM cases
),
pairs AS (
    SELECT *,
        split_case = 4 AND has_def AND contains(def_text, 'BLOCK') AS is_block,
        split_case = 4 AND has_def AND NOT contains(def_text, 'BLOCK') AND contains(def_text, 'STEAL') AS is_steal
    FROM defense
),
events AS (
    SELECT game_id, row_pos, row_content, 0 AS sub_pos, period, pctimestring, score, eventmsgactiontype,
        CASE WHEN (is_block OR is_steal) AND home_def THEN NULL ELSE homedescription END AS h,
        CASE WHEN (is_block OR is_steal) AND NOT home_def THEN NULL ELSE visitordescription END AS v,
        CASE WHEN split_case = 2 AND is_double THEN double_code || '.FOUL' ELSE neutraldescription END AS n,
        player1_id AS p1, player1_team_id AS p1t,
        CASE WHEN is_block THEN player3_id ELSE player2_id END AS p2,
        CASE WHEN is_block THEN player3_team_id ELSE player2_team_id END AS p2t
    FROM pairs
    WHERE split_case <> 3
    UNION ALL
    SELECT game_id, row_pos, row_content, 1 AS sub_pos, period, pctimestring, score, eventmsgactiontype,
        CASE WHEN split_case = 1 THEN (CASE WHEN hp THEN 'AST' ELSE homedescription END)
             WHEN split_case = 2 THEN homedescription
             WHEN home_def THEN homedescription END AS h,
        CASE WHEN split_case = 1 THEN (CASE WHEN hp THEN visitordescription ELSE 'AST' END)
             WHEN split_case = 2 THEN visitordescription
             WHEN NOT home_def THEN visitordescription END AS v,
        CASE WHEN split_case = 2 THEN double_code || '.FOUL' ELSE neutraldescription END AS n,
        CASE WHEN is_block THEN player3_id ELSE player2_id END AS p1,
        CASE WHEN is_block THEN player3_team_id ELSE player2_team_id END AS p1t,
        player1_id AS p2, player1_team_id AS p2t
    FROM pairs
    WHERE (split_case = 1 AND has_ast) OR (split_case = 2 AND is_double) OR is_block OR is_steal
),
texts AS (
    SELECT *, coalesce(nullif(h, ''), nullif(v, ''), nullif(n, '')) AS text FROM events
),
ordered AS (
    SELECT *,
        row_number() OVER w - 1 AS pos,
        coalesce(last_value(nullif(score, '') IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                 '0 - 0') AS carried_score,
        lag(text) OVER w AS lag_text,
        lag(p1) OVER w AS lag_p1,
        lag(p1t) OVER w AS lag_p1t,
        lag(p2) OVER w AS lag_p2,
        last_value(text) OVER wall AS last_text,
        last_value(p1) OVER wall AS last_p1,
        last_value(p1t) OVER wall AS last_p1t,
        last_value(p2) OVER wall AS last_p2
    FROM texts
    WINDOW w AS (PARTITION BY game_id ORDER BY row_pos, row_content, sub_pos),
           wall AS (PARTITION BY game_id ORDER BY row_pos, row_content, sub_pos
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
previous AS (
    SELECT *,
        CASE WHEN pos = 0 THEN last_text ELSE lag_text END AS prev_text,
        CASE WHEN pos = 0 THEN last_p1 ELSE lag_p1 END AS prev_p1,
        CASE WHEN pos = 0 THEN last_p1t ELSE lag_p1t END AS prev_p1t,
        CASE WHEN pos = 0 THEN last_p2 ELSE lag_p2 END AS prev_p2
    FROM ordered
),
kinds AS (
    SELECT *,
        CASE
            WHEN contains(text, 'PTS') THEN 'make'
            WHEN contains(text, 'AST') THEN 'assist'
            WHEN contains(text, 'MISS') THEN 'miss'
            WHEN contains(text, 'REBOUND') OR contains(text, 'Rebound') THEN 'rebound'
            WHEN contains(text, 'Turnover') THEN 'turnover'
            WHEN contains(text, 'FOUL') OR contains(text, 'Foul') OR contains(text, 'Unsportsmanlike')
                 OR contains(text, 'Excess Timeout') THEN 'foul'
            WHEN contains(text, 'SUB') THEN 'substitution'
            WHEN contains(text, 'Timeout') THEN 'timeout'
            WHEN contains(text, 'BLOCK') THEN 'block'
            WHEN contains(text, 'STEAL') THEN 'steal'
            WHEN contains(text, 'Violation') THEN 'violation'
            WHEN contains(text, 'Start of') THEN 'period_start'
            WHEN contains(text, 'End of') THEN 'period_end'
            WHEN contains(text, 'Jump Ball') THEN 'jump_ball'
            WHEN contains(text, 'Ejection') THEN 'ejection'
            WHEN contains(text, 'Taunting') THEN 'taunting'
            WHEN text IN ('Short', 'Regular') THEN 'short_timeout'
            ELSE 'none'
        END AS kind,
        contains(text, 'Free Throw') AS is_ft,
        regexp_matches(text, '(\d) of (\d)') AS has_count,
        regexp_extract(text, '(\d) of (\d)', 1) AS first_digit,
        regexp_extract(text, '(\d) of (\d)', 2) AS second_digit,
        coalesce(
            CASE WHEN contains(text, 'Def. 3 Sec') THEN 'D' END,
            CASE WHEN p1 >= 1610612700 THEN 'Team' END,
            nullif(regexp_extract(text, '([A-Z.]+)\.(FOUL|Foul)', 1), ''),
            nullif(regexp_extract(text, 'Foul: *([A-z-]+)', 1), ''),
            nullif(regexp_extract(text, '([\p{L}\p{N}_]+) (FOUL|Foul)', 1), ''),
            CASE WHEN contains(lower(text), 'non-unsportsmanlike') THEN 'Non-Unsportsmanlike' END,
            CASE WHEN contains(lower(text), 'excess timeout') THEN 'T' END
        ) AS foul_key,
        coalesce(coalesce(p1t, p1) = prev_p1t, false) AS same_team,
        coalesce(contains(prev_text, 'MISS'), false) AS after_miss,
        coalesce(contains(prev_text, 'BLOCK'), false) AS after_block
    FROM previous
),
classified AS (
    SELECT *,
        CASE kind
            WHEN 'make' THEN (CASE WHEN is_ft THEN 'FT' ELSE 'FG' END) || ' Make'
            WHEN 'miss' THEN (CASE WHEN is_ft THEN 'FT' ELSE 'FG' END) || ' Miss'
            WHEN 'assist' THEN 'Assist'
            WHEN 'rebound' THEN
                (CASE WHEN after_miss THEN (CASE WHEN same_team THEN 'Offensive' ELSE 'Defensive' END)
                      WHEN after_block THEN (CASE WHEN same_team THEN 'Defensive' ELSE 'Offensive' END)
                      ELSE 'Offensive' END) || ' Rebound'
            WHEN 'turnover' THEN 'Turnover'
            WHEN 'foul' THEN 'Foul'
            WHEN 'substitution' THEN 'Substitution'
            WHEN 'timeout' THEN 'Timeout'
            WHEN 'short_timeout' THEN 'Timeout'
            WHEN 'block' THEN 'Block'
            WHEN 'steal' THEN 'Steal'
            WHEN 'violation' THEN 'Violation'
            WHEN 'period_start' THEN 'Period Start'
            WHEN 'period_end' THEN 'Period End'
            WHEN 'jump_ball' THEN 'Jump Ball'
            WHEN 'ejection' THEN 'Ejection'
            WHEN 'taunting' THEN 'Taunting'
            ELSE ''
        END AS event_name,
        CAST(CASE
            WHEN kind IN ('make', 'miss') THEN (CASE WHEN is_ft THEN 1 WHEN contains(text, '3PT') THEN 3 ELSE 2 END)
            WHEN kind IN ('period_start', 'period_end', 'ejection', 'taunting') THEN NULL
            WHEN kind = 'none' THEN 0
            ELSE 1
        END AS SMALLINT) AS event_value,
        CASE
            WHEN kind IN ('make', 'miss') THEN
                (CASE WHEN is_ft THEN (CASE WHEN has_count THEN first_digit ELSE '1' END)
                      ELSE CAST(eventmsgactiontype AS VARCHAR) END)
            WHEN kind IN ('assist', 'substitution', 'block', 'steal', 'jump_ball') THEN CAST(p2 AS VARCHAR)
            WHEN kind = 'rebound' THEN
                (CASE WHEN after_miss THEN CAST(prev_p1 AS VARCHAR)
                      WHEN after_block THEN CAST(prev_p2 AS VARCHAR) END)
            WHEN kind = 'turnover' THEN CAST(eventmsgactiontype AS VARCHAR)
            WHEN kind = 'foul' THEN
                CASE upper(foul_key)
                    WHEN 'C.P' THEN 'Clear Path'
                    WHEN 'D' THEN 'Defensive 3 second'
                    WHEN 'IN' THEN 'Reach-in'
                    WHEN 'L.B' THEN 'Loose Ball'
                    WHEN 'OFF' THEN 'Offensive'
                    WHEN 'P' THEN 'Personal'
                    WHEN 'S' THEN 'Shooting'
                    WHEN 'T' THEN 'Technical'
                    WHEN 'AWAY.FROM.PLAY' THEN 'Away From Play'
                    WHEN 'BLOCK' THEN 'Personal'
                    WHEN 'CHARGE' THEN 'Offensive'
                    WHEN 'ELBOW' THEN 'Elbowing'
                    WHEN 'FLAGRANT' THEN 'Flagrant'
                    WHEN 'HANGING.TECH' THEN 'Technical'
                    WHEN 'NON-UNSPORTSMANLIKE' THEN 'Unsportsmanlike'
                    WHEN 'PUNCH' THEN 'Punching'
                    WHEN 'TAKE' THEN 'Personal'
                    WHEN 'TEAM' THEN 'Team'
                END
            WHEN kind = 'timeout' THEN
                CASE WHEN regexp_matches(text, 'Timeout: *([\p{L}\p{N}_]+)')
                     THEN regexp_extract(text, 'Timeout: *([\p{L}\p{N}_]+)', 1) END
            WHEN kind = 'violation' THEN
                CASE WHEN regexp_matches(text, 'Violation: *(.*)')
                     THEN regexp_replace(regexp_extract(text, 'Violation: *(.*)', 1), '^\s+|\s+$', '', 'g') END
            WHEN kind = 'short_timeout' THEN text
            WHEN kind = 'none' THEN ''
        END AS event_detail,
        CAST(CASE
            WHEN kind IN ('make', 'miss') THEN
                (CASE WHEN is_ft THEN (CASE WHEN has_count AND first_digit = second_digit THEN 1 ELSE 0 END) ELSE 1 END)
            WHEN kind = 'turnover' THEN 1
            ELSE 0
        END AS SMALLINT) AS possession
    FROM kinds
)
SELECT
    game_id,
    row_pos,
    sub_pos,
    text,
    p1 AS player1_id,
    p1t AS player1_team_id,
    p2 AS player2_id,
    p2t AS player2_team_id,
    score AS raw_score,
    printf('%s%04d', game_id, pos) AS play_id,
    CAST(period AS VARCHAR) AS period,
    pctimestring AS game_clock,
    carried_score AS score,
    CAST(nullif(coalesce(nullif(p1t, 0), p1), 0) AS INTEGER) AS team_id,
    CASE WHEN p1t IS NOT NULL THEN CAST(p1 AS VARCHAR) END AS player_id,
    kind,
    event_name,
    event_value,
    event_detail,
    possession
FROM classified
