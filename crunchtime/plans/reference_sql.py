"""Reference SQL of the jobs, for DuckDB over the same tables.

Each constant states, in plain SQL over views named `plays`, `games` and
`players`, what one job returns; tests run it and compare its rows with the
job's. The SQL is written from the scoring rules, not from the Spark plans:
it fills margins with a window over all rows, unpivots with UNION ALL and
looks weights up with a join, so agreement between the two is a real check.
"""

from __future__ import annotations

CLOCK_RE = r"(?:^|[ T])([01]?[0-9]|2[0-3]):([0-5]?[0-9])(?::|$)"
MARGIN_RE = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"

CLOCK_SQL = (
    f"CASE WHEN regexp_matches(PCTIMESTRING, '{CLOCK_RE}') "
    f"THEN CAST(regexp_extract(PCTIMESTRING, '{CLOCK_RE}', 1) AS INTEGER) * 60 "
    f"+ CAST(regexp_extract(PCTIMESTRING, '{CLOCK_RE}', 2) AS INTEGER) ELSE -1 END"
)
MARGIN_SQL = (
    "CASE WHEN SCOREMARGIN = 'TIE' THEN 0 "
    f"WHEN regexp_matches(SCOREMARGIN, '{MARGIN_RE}') "
    f"THEN TRY_CAST(regexp_extract(SCOREMARGIN, '{MARGIN_RE}', 1) AS INTEGER) END"
)
SEASON_SQL = (
    "CASE WHEN WEEK_OF_SEASON BETWEEN 1 AND 24 THEN 'Regular Season' "
    "WHEN WEEK_OF_SEASON BETWEEN 25 AND 30 THEN 'Playoffs' "
    "WHEN WEEK_OF_SEASON BETWEEN 31 AND 33 THEN 'Finals' ELSE 'Unknown' END"
)
FILL_SQL = (
    "last_value(M IGNORE NULLS) OVER (PARTITION BY GAME_ID ORDER BY EVENTNUM "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)


def _has(keyword: str) -> str:
    return f"(coalesce(contains(HU, '{keyword}'), false) OR coalesce(contains(VU, '{keyword}'), false))"


def _side_two(side: str) -> str:
    return (
        f"coalesce(NOT contains({side}, '3PT') AND (contains({side}, 'DUNK') "
        f"OR contains({side}, 'LAYUP') OR contains({side}, 'SHOT')), false)"
    )


def _late(label: str) -> str:
    return f"CASE WHEN LATE THEN '{label} (Last 10 Seconds)' ELSE '{label}' END"


def _made_clutch(points: int, side_aware: bool) -> str:
    if side_aware:
        return (
            f"LATE AND ((HOMEDESCRIPTION IS NOT NULL AND SCOREMARGIN BETWEEN -{points} AND 0) "
            f"OR (HOMEDESCRIPTION IS NULL AND SCOREMARGIN BETWEEN 0 AND {points}))"
        )
    return f"LATE AND SCOREMARGIN BETWEEN -{points} AND 0"


def _shot(points: int, side_aware: bool) -> str:
    return (
        f"CASE WHEN FMISS THEN CASE WHEN LATE AND SCOREMARGIN BETWEEN -{points} AND {points} "
        f"THEN 'Missed {points}-Point Shot (Clutch Margin)' ELSE 'Missed {points}-Point Shot' END "
        f"WHEN {_made_clutch(points, side_aware)} THEN 'Made {points}-Point Shot (Clutch Margin)' "
        f"ELSE {_late(f'Made {points}-Point Shot')} END"
    )


# Weight of each label, as the scoring rules list it; unlisted labels weigh 0.
WEIGHTS_VALUES = """
    ('Assist', 0.012), ('Assist (Last 10 Seconds)', 0.018),
    ('STEAL', 0.021), ('STEAL (Last 10 Seconds)', 0.042),
    ('BLOCK', 0.011), ('BLOCK (Last 10 Seconds)', 0.022),
    ('Turnover', -0.021), ('Turnover (Last 10 Seconds)', -0.042),
    ('Rebound', 0.002), ('Rebound (Last 10 Seconds)', 0.004),
    ('Made 3-Point Shot', 0.046), ('Made 3-Point Shot (Last 10 Seconds)', 0.069),
    ('Made 3-Point Shot (Clutch Margin)', 0.100),
    ('Missed 3-Point Shot', -0.030), ('Missed 3-Point Shot (Clutch Margin)', -0.100),
    ('Made 2-Point Shot', 0.022), ('Made 2-Point Shot (Last 10 Seconds)', 0.033),
    ('Made 2-Point Shot (Clutch Margin)', 0.060),
    ('Missed 2-Point Shot', -0.014), ('Missed 2-Point Shot (Clutch Margin)', {missed_two_clutch}),
    ('Made Free Throw', 0.005), ('Made Free Throw (Last 10 Seconds)', 0.010),
    ('Missed Free Throw', -0.015), ('Missed Free Throw (Last 10 Seconds)', -0.030)
"""


def scoring_ctes(side_aware: bool = False, missed_two_clutch: str = "0", source: str = "plays") -> str:
    """CTEs from raw plays to credited slot rows: late, filled, clutch, kw,
    labels, classified, exploded, weighted, attributed, slots, credited."""
    return f"""
WITH late AS (
    SELECT *, {MARGIN_SQL} AS M, {CLOCK_SQL} AS SECS, {SEASON_SQL} AS SEASON_TYPE
    FROM {source} WHERE PERIOD >= 4
),
filled AS (SELECT *, {FILL_SQL} AS FM FROM late),
clutch AS (
    SELECT * EXCLUDE (SCOREMARGIN, M, SECS, FM), SECS AS SECONDS_REMAINING, FM AS SCOREMARGIN
    FROM filled WHERE abs(FM) <= 6 AND SECS BETWEEN 0 AND 300
),
kw AS (
    SELECT *, upper(HOMEDESCRIPTION) AS HU, upper(VISITORDESCRIPTION) AS VU,
           coalesce(SECONDS_REMAINING BETWEEN 1 AND 10, false) AS LATE
    FROM clutch
),
flags AS (
    SELECT *, {_has('3PT')} AS F3, ({_side_two('HU')} OR {_side_two('VU')}) AS F2,
           {_has('MISS')} AS FMISS, {_has('FREE THROW')} AS FFT, {_has('REBOUND')} AS FREB,
           {_has('TURNOVER')} AS FTOV, {_has('AST')} AS FAST, {_has('STEAL')} AS FSTL,
           {_has('BLOCK')} AS FBLK,
           coalesce(PLAYER1_NAME, PLAYER2_NAME, PLAYER3_NAME) IS NOT NULL AS NAMED
    FROM kw
),
labels AS (
    SELECT *,
        CASE WHEN EVENTMSGTYPE IS NOT NULL AND FAST THEN {_late('Assist')} END AS L_AST,
        CASE WHEN EVENTMSGTYPE IS NOT NULL AND FSTL THEN {_late('STEAL')} END AS L_STL,
        CASE WHEN EVENTMSGTYPE IS NOT NULL AND FBLK THEN {_late('BLOCK')} END AS L_BLK,
        CASE WHEN EVENTMSGTYPE IS NOT NULL AND FTOV AND NAMED THEN {_late('Turnover')} END AS L_TOV,
        CASE WHEN EVENTMSGTYPE IS NOT NULL AND FREB AND NAMED THEN {_late('Rebound')} END AS L_REB,
        CASE WHEN EVENTMSGTYPE IS NOT NULL AND EVENTMSGACTIONTYPE IS NOT NULL AND F3
             THEN {_shot(3, side_aware)} END AS L_3PT,
        CASE WHEN EVENTMSGTYPE IS NOT NULL AND EVENTMSGACTIONTYPE IS NOT NULL AND F2 AND NOT F3
             THEN {_shot(2, side_aware)} END AS L_2PT,
        CASE WHEN EVENTMSGTYPE IS NOT NULL AND FFT
             THEN CASE WHEN FMISS THEN {_late('Missed Free Throw')} ELSE {_late('Made Free Throw')} END
        END AS L_FT
    FROM flags
),
classified AS (
    SELECT *, CASE WHEN len(list_filter(LL, lambda x: x IS NOT NULL)) > 0
                   THEN list_filter(LL, lambda x: x IS NOT NULL) ELSE ['Other'] END AS EVENT_TYPES
    FROM (SELECT *, [L_AST, L_STL, L_BLK, L_TOV, L_REB, L_3PT, L_2PT, L_FT] AS LL FROM labels)
),
exploded AS (SELECT *, unnest(EVENT_TYPES) AS EVENT_TYPE FROM classified),
weights(LABEL, W) AS (VALUES {WEIGHTS_VALUES.format(missed_two_clutch=missed_two_clutch)}),
weighted AS (
    SELECT e.*, coalesce(CAST(w.W AS DECIMAL(9, 3)), CAST(0 AS DECIMAL(9, 3))) AS eWPA,
           CASE WHEN starts_with(e.EVENT_TYPE, 'Made') OR starts_with(e.EVENT_TYPE, 'Missed')
                     OR starts_with(e.EVENT_TYPE, 'Rebound') OR starts_with(e.EVENT_TYPE, 'Turnover') THEN 1
                WHEN starts_with(e.EVENT_TYPE, 'Assist') OR starts_with(e.EVENT_TYPE, 'STEAL') THEN 2
                WHEN starts_with(e.EVENT_TYPE, 'BLOCK') THEN 3 END AS CSLOT
    FROM exploded e LEFT JOIN weights w ON e.EVENT_TYPE = w.LABEL
),
attributed AS (
    SELECT *, CASE WHEN CSLOT = 1 THEN eWPA ELSE 0 END AS P1,
              CASE WHEN CSLOT = 2 THEN eWPA ELSE 0 END AS P2,
              CASE WHEN CSLOT = 3 THEN eWPA ELSE 0 END AS P3
    FROM weighted
),
slots AS (
    SELECT GAME_ID, EVENTNUM, SEASON_TYPE, EVENT_TYPE, 1 AS SLOT, PLAYER1_ID AS PLAYER_ID,
           PLAYER1_NAME AS PLAYER_NAME, PLAYER1_TEAM_ID AS TEAM_ID, P1 AS CREDIT,
           HOMEDESCRIPTION, VISITORDESCRIPTION, SECONDS_REMAINING, SCOREMARGIN FROM attributed
    UNION ALL
    SELECT GAME_ID, EVENTNUM, SEASON_TYPE, EVENT_TYPE, 2, PLAYER2_ID, PLAYER2_NAME, PLAYER2_TEAM_ID, P2,
           HOMEDESCRIPTION, VISITORDESCRIPTION, SECONDS_REMAINING, SCOREMARGIN FROM attributed
    UNION ALL
    SELECT GAME_ID, EVENTNUM, SEASON_TYPE, EVENT_TYPE, 3, PLAYER3_ID, PLAYER3_NAME, PLAYER3_TEAM_ID, P3,
           HOMEDESCRIPTION, VISITORDESCRIPTION, SECONDS_REMAINING, SCOREMARGIN FROM attributed
),
credited AS (SELECT * FROM slots WHERE PLAYER_ID IS NOT NULL AND CREDIT <> 0),
season AS (
    SELECT PLAYER_ID, PLAYER_NAME, SEASON_TYPE, sum(CREDIT) AS TOTAL,
           sum(CREDIT) * CASE SEASON_TYPE WHEN 'Playoffs' THEN 1.5 WHEN 'Finals' THEN 2.0 ELSE 1 END AS ADJUSTED
    FROM credited GROUP BY PLAYER_ID, PLAYER_NAME, SEASON_TYPE
),
career AS (
    SELECT PLAYER_ID, PLAYER_NAME, sum(ADJUSTED) AS CAREER FROM season GROUP BY PLAYER_ID, PLAYER_NAME
)
"""


SCORING = scoring_ctes()

SEASON_SCORES_SELECT = """
SELECT PLAYER_ID, PLAYER_NAME, SEASON_TYPE, CAST(TOTAL AS DOUBLE) AS Total_eWPA,
       CAST(ADJUSTED AS DOUBLE) AS Adjusted_eWPA
FROM season
"""

# Row-level situation ----------------------------------------------------------------

SEASON_TYPE_SQL = f"SELECT GAME_ID, EVENTNUM, WEEK_OF_SEASON, {SEASON_SQL} AS SEASON_TYPE FROM plays"

LATE_PERIODS_SQL = "SELECT GAME_ID, EVENTNUM, PERIOD FROM plays WHERE PERIOD >= 4"

CLOCK_SECONDS_SQL = f"SELECT GAME_ID, EVENTNUM, PCTIMESTRING, {CLOCK_SQL} AS SECONDS_REMAINING FROM plays"

PARSE_MARGIN_SQL = f"SELECT GAME_ID, EVENTNUM, {MARGIN_SQL} AS SCOREMARGIN FROM plays"

FORWARD_FILL_MARGIN_SQL = f"""
SELECT GAME_ID, EVENTNUM, {FILL_SQL} AS SCOREMARGIN
FROM (SELECT GAME_ID, EVENTNUM, {MARGIN_SQL} AS M FROM plays)
"""

CLOSE_GAME_SQL = f"""
SELECT GAME_ID, EVENTNUM, FM AS SCOREMARGIN
FROM (SELECT GAME_ID, EVENTNUM, {FILL_SQL} AS FM FROM (SELECT GAME_ID, EVENTNUM, {MARGIN_SQL} AS M FROM plays))
WHERE abs(FM) <= 6
"""

FINAL_MINUTES_SQL = f"""
SELECT GAME_ID, EVENTNUM, SECS AS SECONDS_REMAINING
FROM (SELECT GAME_ID, EVENTNUM, {CLOCK_SQL} AS SECS FROM plays) WHERE SECS BETWEEN 0 AND 300
"""

NORMALIZE_DESCRIPTIONS_SQL = """
SELECT GAME_ID, EVENTNUM, coalesce(HOMEDESCRIPTION, '') AS HOMEDESCRIPTION,
       coalesce(VISITORDESCRIPTION, '') AS VISITORDESCRIPTION FROM plays
"""

LATE_PLAY_FLAG_SQL = f"""
SELECT GAME_ID, EVENTNUM, SECS AS SECONDS_REMAINING, coalesce(SECS BETWEEN 1 AND 10, false) AS IS_LATE
FROM (SELECT GAME_ID, EVENTNUM, {CLOCK_SQL} AS SECS FROM plays)
"""

CLUTCH_PLAYS_SQL = (
    SCORING + "SELECT GAME_ID, EVENTNUM, PERIOD, SEASON_TYPE, SECONDS_REMAINING, SCOREMARGIN FROM clutch"
)

DEDUPE_PLAYS_SQL = "SELECT DISTINCT * FROM plays"

VALIDATE_PLAYS_SQL = f"""
SELECT GAME_ID, EVENTNUM, 'bad_clock' AS REASON FROM plays WHERE {CLOCK_SQL} = -1
UNION ALL
SELECT GAME_ID, EVENTNUM, 'bad_margin' FROM plays WHERE SCOREMARGIN IS NOT NULL AND ({MARGIN_SQL}) IS NULL
UNION ALL
SELECT GAME_ID, EVENTNUM, 'unknown_week' FROM plays
WHERE WEEK_OF_SEASON IS NULL OR WEEK_OF_SEASON NOT BETWEEN 1 AND 33
"""

QUARANTINED_PLAYS_SQL = f"""
SELECT *, 'bad_clock' AS REASON FROM plays WHERE {CLOCK_SQL} = -1
UNION ALL
SELECT *, 'bad_margin' FROM plays WHERE SCOREMARGIN IS NOT NULL AND ({MARGIN_SQL}) IS NULL
UNION ALL
SELECT *, 'unknown_week' FROM plays
WHERE WEEK_OF_SEASON IS NULL OR WEEK_OF_SEASON NOT BETWEEN 1 AND 33
"""

# Keyword flags over every play ----------------------------------------------------------


def _flag_sql(name: str, test: str) -> str:
    return (
        f"SELECT GAME_ID, EVENTNUM, {test} AS {name} FROM "
        "(SELECT *, upper(HOMEDESCRIPTION) AS HU, upper(VISITORDESCRIPTION) AS VU FROM plays)"
    )


IS_THREE_POINTER_SQL = _flag_sql("IS_THREE_POINTER", _has("3PT"))
IS_TWO_POINTER_SQL = _flag_sql("IS_TWO_POINTER", f"({_side_two('HU')} OR {_side_two('VU')})")
IS_MISSED_SQL = _flag_sql("IS_MISSED", _has("MISS"))
IS_FREE_THROW_SQL = _flag_sql("IS_FREE_THROW", _has("FREE THROW"))
IS_REBOUND_SQL = _flag_sql("IS_REBOUND", _has("REBOUND"))
IS_TURNOVER_SQL = _flag_sql("IS_TURNOVER", _has("TURNOVER"))
IS_ASSIST_SQL = _flag_sql("IS_ASSIST", _has("AST"))
IS_STEAL_SQL = _flag_sql("IS_STEAL", _has("STEAL"))
IS_BLOCK_SQL = _flag_sql("IS_BLOCK", _has("BLOCK"))


# Labels ------------------------------------------------------------------------------------


def _label_sql(column: str) -> str:
    return SCORING + f"SELECT GAME_ID, EVENTNUM, {column} AS LABEL FROM labels"


LABEL_ASSISTS_SQL = _label_sql("L_AST")
LABEL_STEALS_SQL = _label_sql("L_STL")
LABEL_BLOCKS_SQL = _label_sql("L_BLK")
LABEL_TURNOVERS_SQL = _label_sql("L_TOV")
LABEL_REBOUNDS_SQL = _label_sql("L_REB")
LABEL_THREE_POINTERS_SQL = _label_sql("L_3PT")
LABEL_TWO_POINTERS_SQL = _label_sql("L_2PT")
LABEL_FREE_THROWS_SQL = _label_sql("L_FT")

CLASSIFY_PLAYS_SQL = SCORING + "SELECT GAME_ID, EVENTNUM, EVENT_TYPES FROM classified"

EXPLODE_LABELS_SQL = SCORING + "SELECT GAME_ID, EVENTNUM, SEASON_TYPE, EVENT_TYPE FROM exploded"


# Weights and credit -------------------------------------------------------------------------

WEIGHT_LABELS_SQL = SCORING + "SELECT GAME_ID, EVENTNUM, EVENT_TYPE, CAST(eWPA AS DOUBLE) AS eWPA FROM weighted"

ATTRIBUTE_CREDIT_SQL = (
    SCORING
    + """
SELECT GAME_ID, EVENTNUM, EVENT_TYPE, CAST(P1 AS DOUBLE) AS PLAYER1_eWPA,
       CAST(P2 AS DOUBLE) AS PLAYER2_eWPA, CAST(P3 AS DOUBLE) AS PLAYER3_eWPA
FROM attributed
"""
)

UNPIVOT_PLAYERS_SQL = (
    SCORING
    + """
SELECT GAME_ID, EVENTNUM, SEASON_TYPE, EVENT_TYPE, SLOT, PLAYER_ID, PLAYER_NAME, CAST(CREDIT AS DOUBLE) AS eWPA
FROM slots
"""
)

NONZERO_CREDITS_SQL = (
    SCORING + "SELECT SEASON_TYPE, PLAYER_ID, PLAYER_NAME, CAST(CREDIT AS DOUBLE) AS eWPA FROM credited"
)


# Totals ---------------------------------------------------------------------------------------

SEASON_TOTALS_SQL = (
    SCORING + "SELECT PLAYER_ID, PLAYER_NAME, SEASON_TYPE, CAST(TOTAL AS DOUBLE) AS Total_eWPA FROM season"
)

IMPORTANCE_ADJUSTMENT_SQL = SCORING + SEASON_SCORES_SELECT

CLUTCH_SEASON_SCORES_SQL = SCORING + SEASON_SCORES_SELECT

SEASON_SCORES_SIDE_AWARE_SQL = scoring_ctes(side_aware=True) + SEASON_SCORES_SELECT

SEASON_SCORES_CORRECTED_WEIGHTS_SQL = scoring_ctes(missed_two_clutch="-0.060") + SEASON_SCORES_SELECT

CAREER_TOTALS_SQL = (
    SCORING + "SELECT PLAYER_ID, PLAYER_NAME, CAST(CAREER AS DOUBLE) AS Total_ClutchScore FROM career"
)

NAMED_PLAYERS_SQL = (
    SCORING
    + """
SELECT PLAYER_ID, PLAYER_NAME, CAST(CAREER AS DOUBLE) AS Total_ClutchScore FROM career
WHERE PLAYER_NAME IS NOT NULL
"""
)

SEASON_LEADERBOARD_SQL = (
    SCORING
    + SEASON_SCORES_SELECT
    + """
ORDER BY ADJUSTED DESC, PLAYER_ID ASC NULLS LAST, PLAYER_NAME ASC NULLS LAST, SEASON_TYPE ASC NULLS LAST
LIMIT 10
"""
)

CAREER_LEADERBOARD_SQL = (
    SCORING
    + """
SELECT PLAYER_ID, PLAYER_NAME, CAST(CAREER AS DOUBLE) AS Total_ClutchScore FROM career
WHERE PLAYER_NAME IS NOT NULL
ORDER BY CAREER DESC, PLAYER_ID ASC NULLS LAST, PLAYER_NAME ASC NULLS LAST
LIMIT 100
"""
)

PLAYER_EVENT_LOG_SQL = (
    SCORING
    + """
SELECT SEASON_TYPE, PLAYER_ID, PLAYER_NAME, CAST(CREDIT AS DOUBLE) AS eWPA, EVENT_TYPE,
       coalesce(HOMEDESCRIPTION, '') AS HOMEDESCRIPTION, coalesce(VISITORDESCRIPTION, '') AS VISITORDESCRIPTION,
       SECONDS_REMAINING, SCOREMARGIN
FROM slots WHERE PLAYER_NAME = 'Dariel Voskuilen'
ORDER BY GAME_ID, EVENTNUM, EVENT_TYPE, SLOT
LIMIT 100
"""
)

SEASON_YEAR_SCORES_SQL = (
    SCORING
    + """
SELECT c.PLAYER_ID, c.PLAYER_NAME, g.SEASON, c.SEASON_TYPE, CAST(sum(c.CREDIT) AS DOUBLE) AS Total_eWPA,
       CAST(sum(c.CREDIT) * CASE c.SEASON_TYPE WHEN 'Playoffs' THEN 1.5 WHEN 'Finals' THEN 2.0 ELSE 1 END
            AS DOUBLE) AS Adjusted_eWPA
FROM credited c JOIN games g ON c.GAME_ID = g.GAME_ID
GROUP BY c.PLAYER_ID, c.PLAYER_NAME, g.SEASON, c.SEASON_TYPE
"""
)

TEAM_CLUTCH_SCORES_SQL = (
    SCORING
    + """
SELECT TEAM_ID, SEASON_TYPE, CAST(sum(CREDIT) AS DOUBLE) AS Total_eWPA,
       CAST(sum(CREDIT) * CASE SEASON_TYPE WHEN 'Playoffs' THEN 1.5 WHEN 'Finals' THEN 2.0 ELSE 1 END
            AS DOUBLE) AS Adjusted_eWPA
FROM credited WHERE TEAM_ID IS NOT NULL
GROUP BY TEAM_ID, SEASON_TYPE
"""
)

LABEL_COUNTS_SQL = (
    SCORING
    + """
SELECT SEASON_TYPE, EVENT_TYPE, count(*) AS N_LABELS, CAST(sum(eWPA) AS DOUBLE) AS Total_eWPA
FROM weighted GROUP BY SEASON_TYPE, EVENT_TYPE
"""
)

PLAYER_LABEL_BREAKDOWN_SQL = (
    SCORING
    + """
SELECT PLAYER_ID, PLAYER_NAME, EVENT_TYPE, count(*) AS N_CREDITS, CAST(sum(CREDIT) AS DOUBLE) AS Total_eWPA
FROM credited GROUP BY PLAYER_ID, PLAYER_NAME, EVENT_TYPE
"""
)

PLAYER_CLUTCH_EFFICIENCY_SQL = (
    SCORING
    + """
SELECT PLAYER_ID, PLAYER_NAME, SEASON_TYPE, count(*) AS N_SLOT_ROWS,
       count(CASE WHEN CREDIT <> 0 THEN 1 END) AS N_CREDITED,
       CAST(sum(CREDIT) AS DOUBLE) AS Total_eWPA,
       CAST(sum(CREDIT) AS DOUBLE) / count(*) AS eWPA_PER_SLOT_ROW
FROM slots WHERE PLAYER_ID IS NOT NULL GROUP BY PLAYER_ID, PLAYER_NAME, SEASON_TYPE
"""
)

CLUTCH_PLAYS_PER_GAME_SQL = (
    SCORING
    + """
SELECT c.GAME_ID, count(*) AS N_CLUTCH_PLAYS, max(c.SECONDS_REMAINING) AS MAX_SECONDS_REMAINING,
       CAST(any_value(g.PTS_HOME - g.PTS_AWAY) AS INTEGER) AS FINAL_MARGIN
FROM clutch c LEFT JOIN games g ON c.GAME_ID = g.GAME_ID
GROUP BY c.GAME_ID
"""
)

PLAYER_NAME_VARIANTS_SQL = """
WITH pairs AS (
    SELECT PLAYER1_ID AS PLAYER_ID, PLAYER1_NAME AS NAME FROM plays
    UNION ALL SELECT PLAYER2_ID, PLAYER2_NAME FROM plays
    UNION ALL SELECT PLAYER3_ID, PLAYER3_NAME FROM plays
),
named AS (SELECT DISTINCT PLAYER_ID, NAME FROM pairs WHERE PLAYER_ID IS NOT NULL AND NAME IS NOT NULL)
SELECT PLAYER_ID, count(*) AS N_NAMES, list_sort(list(NAME)) AS NAMES
FROM named GROUP BY PLAYER_ID HAVING count(*) >= 2
"""

CAREER_BY_PLAYER_ID_SQL = (
    SCORING
    + """
SELECT s.PLAYER_ID, p.DISPLAY_FIRST_LAST AS PLAYER_NAME, CAST(s.SCORE AS DOUBLE) AS Total_ClutchScore
FROM (SELECT PLAYER_ID, sum(ADJUSTED) AS SCORE FROM season GROUP BY PLAYER_ID) s
LEFT JOIN players p ON p.PERSON_ID = s.PLAYER_ID
"""
)

EVENT_LOGS_BY_PLAYER_SQL = (
    SCORING
    + """
SELECT GAME_ID, EVENTNUM, SLOT, SEASON_TYPE, PLAYER_ID, PLAYER_NAME, CAST(CREDIT AS DOUBLE) AS eWPA, EVENT_TYPE,
       coalesce(HOMEDESCRIPTION, '') AS HOMEDESCRIPTION, coalesce(VISITORDESCRIPTION, '') AS VISITORDESCRIPTION,
       SECONDS_REMAINING, SCOREMARGIN
FROM slots WHERE PLAYER_NAME IS NOT NULL
"""
)
