"""Reference SQL of the jobs on whole games and players, for DuckDB over the
same tables; tests compare its rows with the jobs'."""

from __future__ import annotations

from crunchtime.plans.reference_sql import CLOCK_SQL, CLUTCH_PLAYS_SQL, SCORING, scoring_ctes

OWN_SIDE = "CASE WHEN PERSON1TYPE IN (2, 4) THEN 'Home' WHEN PERSON1TYPE IN (3, 5) THEN 'Visitor' END"
OTHER_SIDE = "CASE WHEN PERSON1TYPE IN (2, 4) THEN 'Visitor' WHEN PERSON1TYPE IN (3, 5) THEN 'Home' END"
THREE = "(coalesce(contains(upper(HOMEDESCRIPTION), '3PT'), false) OR coalesce(contains(upper(VISITORDESCRIPTION), '3PT'), false))"

PLAY_POSSESSION_SQL = f"""
WITH told AS (
    SELECT GAME_ID, EVENTNUM, PERIOD, EVENTMSGTYPE AS T, {OWN_SIDE} AS OWN, {OTHER_SIDE} AS OTHER, SCORE,
           PLAYER1_TEAM_ID AS T1, PLAYER3_TEAM_ID AS T3,
           coalesce(upper(HOMEDESCRIPTION), '') || ' | ' || coalesce(upper(VISITORDESCRIPTION), '') AS TXT
    FROM plays
),
decided AS (
    SELECT DISTINCT GAME_ID, PERIOD, EVENTNUM, SIDE FROM (
        SELECT *, CASE
            WHEN OWN IS NULL THEN NULL
            WHEN T IN (1, 5) THEN OTHER
            WHEN T = 2 THEN 'Loose'
            WHEN T = 4 THEN OWN
            WHEN T = 3 AND contains(TXT, 'TECHNICAL') THEN NULL
            WHEN T = 3 AND regexp_matches(TXT, 'FREE THROW (1 OF 1|2 OF 2|3 OF 3)')
                THEN CASE WHEN SCORE IS NOT NULL THEN OTHER ELSE 'Loose' END
            WHEN T = 3 THEN OWN
            WHEN T = 10 AND T1 = T3 THEN OWN
            WHEN T = 10 AND T1 <> T3 THEN OTHER END AS SIDE
        FROM told) WHERE SIDE IS NOT NULL
)
SELECT p.GAME_ID, p.EVENTNUM, coalesce(d.SIDE, 'Unknown') AS POSSESSION
FROM plays p ASOF LEFT JOIN decided d
  ON p.GAME_ID = d.GAME_ID AND p.PERIOD = d.PERIOD AND p.EVENTNUM >= d.EVENTNUM
"""

REBOUND_KINDS_SQL = f"""
SELECT r.GAME_ID, r.EVENTNUM, r.PLAYER1_ID,
       CASE WHEN r.SIDE IS NULL OR m.SIDE IS NULL THEN 'Unknown'
            WHEN r.SIDE = m.SIDE THEN 'Offensive' ELSE 'Defensive' END AS KIND
FROM (SELECT *, {OWN_SIDE} AS SIDE FROM plays WHERE EVENTMSGTYPE = 4) r
ASOF LEFT JOIN (
    SELECT DISTINCT GAME_ID, PERIOD, EVENTNUM, {OWN_SIDE} AS SIDE FROM plays
    WHERE EVENTMSGTYPE = 2 OR (EVENTMSGTYPE = 3 AND SCORE IS NULL)
) m ON r.GAME_ID = m.GAME_ID AND r.PERIOD = m.PERIOD AND r.EVENTNUM > m.EVENTNUM
"""

PLAYER_BOX_SCORES_SQL = f"""
WITH once AS (SELECT DISTINCT * FROM plays),
kinds AS (SELECT DISTINCT GAME_ID, EVENTNUM, KIND FROM ({REBOUND_KINDS_SQL})),
stats AS (
    SELECT GAME_ID, PLAYER1_ID AS PLAYER_ID, CASE EVENTMSGTYPE WHEN 1 THEN 'FGM' ELSE 'MISS' END AS STAT, {THREE} AS THREE
    FROM once WHERE EVENTMSGTYPE IN (1, 2)
    UNION ALL SELECT GAME_ID, PLAYER1_ID, CASE WHEN SCORE IS NULL THEN 'FT' ELSE 'FTM' END, false FROM once WHERE EVENTMSGTYPE = 3
    UNION ALL SELECT GAME_ID, PLAYER1_ID, KIND, false FROM once JOIN kinds USING (GAME_ID, EVENTNUM) WHERE EVENTMSGTYPE = 4
    UNION ALL SELECT GAME_ID, PLAYER1_ID, 'TOV', false FROM once WHERE EVENTMSGTYPE = 5
    UNION ALL SELECT GAME_ID, PLAYER2_ID, 'AST', false FROM once WHERE EVENTMSGTYPE = 1
    UNION ALL SELECT GAME_ID, PLAYER2_ID, 'STL', false FROM once WHERE EVENTMSGTYPE = 5
    UNION ALL SELECT GAME_ID, PLAYER3_ID, 'BLK', false FROM once WHERE EVENTMSGTYPE = 2
)
SELECT GAME_ID, PLAYER_ID, any_value(DISPLAY_FIRST_LAST) AS PLAYER_NAME,
       count(*) FILTER (STAT = 'FGM') * 2 + count(*) FILTER (STAT = 'FGM' AND THREE) + count(*) FILTER (STAT = 'FTM') AS PTS,
       count(*) FILTER (STAT = 'FGM') AS FGM, count(*) FILTER (STAT IN ('FGM', 'MISS')) AS FGA,
       count(*) FILTER (STAT = 'FGM' AND THREE) AS FG3M, count(*) FILTER (THREE) AS FG3A,
       count(*) FILTER (STAT = 'FTM') AS FTM, count(*) FILTER (STAT IN ('FT', 'FTM')) AS FTA,
       count(*) FILTER (STAT = 'Offensive') AS OREB, count(*) FILTER (STAT = 'Defensive') AS DREB,
       count(*) FILTER (STAT IN ('Offensive', 'Defensive', 'Unknown')) AS REB,
       count(*) FILTER (STAT = 'AST') AS AST, count(*) FILTER (STAT = 'STL') AS STL,
       count(*) FILTER (STAT = 'BLK') AS BLK, count(*) FILTER (STAT = 'TOV') AS TOV
FROM stats JOIN players ON PERSON_ID = PLAYER_ID GROUP BY GAME_ID, PLAYER_ID
"""

CLUTCH_SHOOTING_VS_REST_SQL = f"""
WITH shots AS (
    SELECT DISTINCT GAME_ID, EVENTNUM, PLAYER1_ID AS PLAYER_ID,
           CASE WHEN EVENTMSGTYPE = 2 THEN 0 WHEN {THREE} THEN 1.5 ELSE 1 END AS WORTH,
           (GAME_ID, EVENTNUM) IN (SELECT (GAME_ID, EVENTNUM) FROM ({CLUTCH_PLAYS_SQL})) AS CLUTCH
    FROM plays WHERE EVENTMSGTYPE IN (1, 2)
)
SELECT PLAYER_ID, any_value(DISPLAY_FIRST_LAST) AS PLAYER_NAME,
       count(*) FILTER (CLUTCH) AS CLUTCH_SHOTS, CAST(avg(WORTH) FILTER (CLUTCH) AS DOUBLE) AS CLUTCH_EFG,
       count(*) FILTER (NOT CLUTCH) AS OTHER_SHOTS, CAST(avg(WORTH) FILTER (NOT CLUTCH) AS DOUBLE) AS OTHER_EFG
FROM shots JOIN players ON PERSON_ID = PLAYER_ID GROUP BY PLAYER_ID
"""

GAME_WINNING_PLAYS_SQL = f"""
WITH scoring AS (
    SELECT DISTINCT p.GAME_ID, EVENTNUM, PERIOD, {CLOCK_SQL} AS SECONDS_REMAINING, PLAYER1_ID, PLAYER1_NAME,
           CASE WHEN PTS_HOME > PTS_AWAY THEN HOME_TEAM_ID ELSE VISITOR_TEAM_ID END AS WINNER_TEAM_ID,
           (CAST(split_part(SCORE, ' - ', 2) AS INTEGER) - CAST(split_part(SCORE, ' - ', 1) AS INTEGER))
               * CASE WHEN PTS_HOME > PTS_AWAY THEN 1 ELSE -1 END AS MARGIN
    FROM (SELECT * FROM plays WHERE regexp_full_match(SCORE, '[0-9]+ - [0-9]+')) p
    JOIN games g ON p.GAME_ID = g.GAME_ID AND PTS_HOME <> PTS_AWAY
),
behind AS (SELECT GAME_ID, max(EVENTNUM) AS LAST FROM scoring WHERE MARGIN <= 0 GROUP BY GAME_ID),
winning AS (
    SELECT s.GAME_ID, min(EVENTNUM) AS EVENTNUM FROM scoring s LEFT JOIN behind b ON s.GAME_ID = b.GAME_ID
    WHERE b.LAST IS NULL OR EVENTNUM > b.LAST GROUP BY s.GAME_ID
)
SELECT GAME_ID, WINNER_TEAM_ID, EVENTNUM, PERIOD, SECONDS_REMAINING, PLAYER1_ID, PLAYER1_NAME, MARGIN,
       (GAME_ID, EVENTNUM) IN (SELECT (GAME_ID, EVENTNUM) FROM ({CLUTCH_PLAYS_SQL})) AS IS_CLUTCH
FROM scoring JOIN winning USING (GAME_ID, EVENTNUM)
"""

CLUTCH_SCORE_PERSISTENCE_SQL = (
    SCORING
    + """,
rates AS (
    SELECT PLAYER_ID, SEASON, CAST(left(SEASON, 4) AS INTEGER) AS START, CAST(sum(CREDIT) AS DOUBLE) / count(*) AS RATE
    FROM credited JOIN games USING (GAME_ID) WHERE PLAYER_ID IN (SELECT PERSON_ID FROM players)
    GROUP BY PLAYER_ID, SEASON
)
SELECT a.SEASON, b.SEASON AS NEXT_SEASON, count(*) AS N_PLAYERS,
       CASE WHEN max(a.RATE) - min(a.RATE) > 1e-12 AND max(b.RATE) - min(b.RATE) > 1e-12
            THEN corr(a.RATE, b.RATE) END AS CORRELATION
FROM rates a JOIN rates b ON a.PLAYER_ID = b.PLAYER_ID AND b.START = a.START + 1
GROUP BY a.SEASON, b.SEASON HAVING count(*) >= 3
"""
)

# Every play once, as the published scores count it.
PUBLISH_SEASON_SCORES_SQL = (
    scoring_ctes(source="(SELECT DISTINCT * FROM plays)")
    + """
SELECT SEASON, SEASON_TYPE, PLAYER_ID, any_value(DISPLAY_FIRST_LAST) AS PLAYER_NAME,
       CAST(sum(CREDIT) AS DOUBLE) AS Total_eWPA,
       CAST(sum(CREDIT) * CASE SEASON_TYPE WHEN 'Playoffs' THEN 1.5 WHEN 'Finals' THEN 2.0 ELSE 1 END
            AS DOUBLE) AS Adjusted_eWPA
FROM credited JOIN games USING (GAME_ID) JOIN players ON PERSON_ID = PLAYER_ID
GROUP BY SEASON, SEASON_TYPE, PLAYER_ID
"""
)
