"""Reference SQL of the jobs on the course of games and on credit at every
level, for DuckDB over the same tables; tests compare its rows with the jobs'."""

from __future__ import annotations

from crunchtime.plans.league_sql import PLAY_POSSESSION_SQL
from crunchtime.plans.reference_sql import CLOCK_SQL, SCORING

_HOME = "CAST(split_part(SCORE, ' - ', 2) AS INTEGER)"
_AWAY = "CAST(split_part(SCORE, ' - ', 1) AS INTEGER)"
_TIMED = f"""
SELECT DISTINCT GAME_ID, EVENTNUM, PERIOD, SCORE,
       CASE WHEN PERIOD <= 4 THEN 720 * PERIOD ELSE 2880 + 300 * (PERIOD - 4) END - {CLOCK_SQL} AS S
FROM plays WHERE {CLOCK_SQL} <> -1
"""

SCORING_RUNS_SQL = f"""
WITH scored AS (
    SELECT DISTINCT GAME_ID, EVENTNUM, {_HOME} AS H, {_AWAY} AS V FROM plays WHERE regexp_full_match(SCORE, '[0-9]+ - [0-9]+')
),
gains AS (
    SELECT GAME_ID, EVENTNUM, H - lag(H, 1, 0) OVER w AS DH, V - lag(V, 1, 0) OVER w AS DV FROM scored
    WINDOW w AS (PARTITION BY GAME_ID ORDER BY EVENTNUM)
),
sides AS (SELECT *, CASE WHEN DH > 0 AND DV = 0 THEN 'Home' WHEN DV > 0 AND DH = 0 THEN 'Visitor' ELSE 'None' END AS SIDE FROM gains),
-- Plays of one unbroken run keep the same distance between the two counts.
runs AS (
    SELECT *, row_number() OVER (PARTITION BY GAME_ID ORDER BY EVENTNUM)
            - row_number() OVER (PARTITION BY GAME_ID, SIDE ORDER BY EVENTNUM) AS RUN FROM sides
),
sums AS (
    SELECT GAME_ID, SIDE, CAST(sum(DH + DV) AS INTEGER) AS POINTS, min(EVENTNUM) AS FROM_EVENTNUM, max(EVENTNUM) AS TO_EVENTNUM
    FROM runs WHERE SIDE <> 'None' GROUP BY GAME_ID, SIDE, RUN
)
SELECT * FROM sums QUALIFY row_number() OVER (PARTITION BY GAME_ID ORDER BY POINTS DESC, FROM_EVENTNUM) = 1
"""

# Follows every size of lead on its own: a lead begins at the first score with
# the side that far ahead after the last score at which it was not ahead.
LEAD_SURVIVAL_SQL = f"""
WITH timed AS ({_TIMED}),
ends AS (SELECT GAME_ID, max(S) AS END_S FROM timed GROUP BY GAME_ID),
margins AS (
    SELECT GAME_ID, EVENTNUM, S, SIGN * ({_HOME} - {_AWAY}) AS M, SIGN FROM timed, (VALUES (1), (-1)) sides(SIGN) WHERE SCORE IS NOT NULL
),
sized AS (SELECT * FROM margins, (SELECT unnest(range(1, (SELECT max(M) + 1 FROM margins))) AS LEAD)),
events AS (SELECT *, CASE WHEN M >= LEAD THEN 1 WHEN M <= 0 THEN 0 END AS EVENT FROM sized),
turns AS (
    SELECT *, lag(EVENT) OVER (PARTITION BY GAME_ID, SIGN, LEAD ORDER BY EVENTNUM) AS BEFORE FROM events WHERE EVENT IS NOT NULL
),
changes AS (SELECT * FROM turns WHERE EVENT IS DISTINCT FROM BEFORE),
spans AS (SELECT *, lead(S) OVER (PARTITION BY GAME_ID, SIGN, LEAD ORDER BY EVENTNUM) AS LOST_AT FROM changes),
durations AS (
    SELECT LEAD, greatest(0, coalesce(LOST_AT, END_S) - S) AS SECONDS, LOST_AT IS NOT NULL AS LOST
    FROM spans JOIN ends USING (GAME_ID) WHERE EVENT = 1
),
lost AS (SELECT LEAD, SECONDS, count(*) AS N_LOST FROM durations WHERE LOST GROUP BY LEAD, SECONDS),
risk AS (
    SELECT l.LEAD, l.SECONDS, count(*) AS N_AT_RISK, any_value(N_LOST) AS N_LOST
    FROM lost l JOIN durations d ON d.LEAD = l.LEAD AND d.SECONDS >= l.SECONDS GROUP BY l.LEAD, l.SECONDS
)
SELECT a.LEAD, CAST(a.SECONDS AS INTEGER) AS SECONDS, any_value(a.N_AT_RISK) AS N_AT_RISK, any_value(a.N_LOST) AS N_LOST,
       product(1 - b.N_LOST / b.N_AT_RISK) AS SURVIVAL
FROM risk a JOIN risk b ON b.LEAD = a.LEAD AND b.SECONDS <= a.SECONDS GROUP BY a.LEAD, a.SECONDS
"""

ROLLING_PACE_SQL = f"""
WITH timed AS (
    SELECT DISTINCT GAME_ID, EVENTNUM, PERIOD, {CLOCK_SQL} AS LEFT_S,
           CASE WHEN PERIOD <= 4 THEN 720 * PERIOD ELSE 2880 + 300 * (PERIOD - 4) END - {CLOCK_SQL} AS S FROM plays
),
held AS (
    SELECT t.*, POSSESSION FROM timed t JOIN (SELECT DISTINCT * FROM ({PLAY_POSSESSION_SQL})) USING (GAME_ID, EVENTNUM)
    WHERE POSSESSION IN ('Home', 'Visitor')
),
begun AS (SELECT * FROM held QUALIFY POSSESSION IS DISTINCT FROM lag(POSSESSION) OVER (PARTITION BY GAME_ID, PERIOD ORDER BY EVENTNUM))
SELECT t.GAME_ID, t.EVENTNUM, CAST(t.S AS INTEGER) AS GAME_SECONDS, count(b.EVENTNUM) AS N_POSSESSIONS
FROM timed t LEFT JOIN begun b ON b.GAME_ID = t.GAME_ID AND b.LEFT_S <> -1 AND b.S BETWEEN t.S - 120 AND t.S
WHERE t.LEFT_S <> -1 GROUP BY t.GAME_ID, t.EVENTNUM, t.S
"""

SCORE_CUBE_SQL = (
    SCORING
    + """,
cubed AS (
    SELECT SEASON, SEASON_TYPE, TEAM_ID, EVENT_TYPE, GROUPING(SEASON, SEASON_TYPE, TEAM_ID, EVENT_TYPE) AS G,
           count(*) AS N_CREDITS, CAST(sum(CREDIT) AS DOUBLE) AS Total_eWPA
    FROM credited JOIN games USING (GAME_ID) GROUP BY CUBE (SEASON, SEASON_TYPE, TEAM_ID, EVENT_TYPE)
)
SELECT concat_ws(',', CASE WHEN G & 8 = 0 THEN 'SEASON' END, CASE WHEN G & 4 = 0 THEN 'SEASON_TYPE' END,
                 CASE WHEN G & 2 = 0 THEN 'TEAM_ID' END, CASE WHEN G & 1 = 0 THEN 'EVENT_TYPE' END) AS GROUPED_BY,
       SEASON, SEASON_TYPE, TEAM_ID, EVENT_TYPE, N_CREDITS, Total_eWPA
FROM cubed WHERE N_CREDITS > 0
"""
)

RECONCILE_GAMES_SQL = f"""
WITH once AS (SELECT DISTINCT GAME_ID, EVENTNUM, PERIOD, SCORE FROM plays),
scores AS (
    SELECT GAME_ID, {_HOME} - lag({_HOME}, 1, 0) OVER w AS DH, {_AWAY} - lag({_AWAY}, 1, 0) OVER w AS DV
    FROM once WHERE SCORE IS NOT NULL WINDOW w AS (PARTITION BY GAME_ID ORDER BY EVENTNUM)
),
jumps AS (SELECT DISTINCT GAME_ID FROM scores WHERE NOT ((DH BETWEEN 1 AND 3 AND DV = 0) OR (DV BETWEEN 1 AND 3 AND DH = 0))),
counts AS (
    SELECT GAME_ID, count(DISTINCT EVENTNUM) AS N_PLAYS, count(*) AS N_ROWS,
           arg_max(SCORE, EVENTNUM) FILTER (SCORE IS NOT NULL) AS LAST_SCORE, list(DISTINCT PERIOD) AS PERIODS
    FROM plays GROUP BY GAME_ID
),
joined AS (
    SELECT coalesce(c.GAME_ID, g.GAME_ID) AS GAME_ID, c.GAME_ID IS NOT NULL AS PLAYED, g.GAME_ID IS NOT NULL AS LISTED,
           N_PLAYS, N_ROWS, LAST_SCORE, PERIODS, PTS_AWAY || ' - ' || PTS_HOME AS RESULT,
           4 + CASE WHEN GAME_STATUS_TEXT = 'Final/OT' THEN 1
                    ELSE coalesce(TRY_CAST(regexp_extract(GAME_STATUS_TEXT, '^Final/([0-9]+)OT$', 1) AS INTEGER), 0) END AS LAST_PERIOD
    FROM counts c FULL JOIN games g ON c.GAME_ID = g.GAME_ID
)
SELECT GAME_ID, coalesce(N_PLAYS, 0) AS N_PLAYS, coalesce(N_ROWS - N_PLAYS, 0) AS N_COPIES, LAST_SCORE,
       list_filter([
           CASE WHEN NOT LISTED THEN 'unlisted' END, CASE WHEN NOT PLAYED THEN 'no_plays' END,
           CASE WHEN PLAYED AND NOT list_has_all(PERIODS, range(1, coalesce(LAST_PERIOD, 4) + 1)) THEN 'missing_period' END,
           CASE WHEN GAME_ID IN (FROM jumps) THEN 'missing_points' END,
           CASE WHEN PLAYED AND LISTED AND LAST_SCORE IS DISTINCT FROM RESULT THEN 'wrong_result' END
       ], lambda x: x IS NOT NULL) AS PROBLEMS
FROM joined
"""
