"""Reference SQL of the jobs on line-ups, for DuckDB over the same tables;
tests compare its rows with the jobs'."""

from __future__ import annotations

# Walks through the substitutions of each player and keeps the changes of state.
PLAYERS_ON_COURT_SQL = """
WITH once AS (
    SELECT DISTINCT GAME_ID, PERIOD, EVENTNUM, EVENTMSGTYPE AS T, PLAYER1_ID AS P1, PLAYER1_TEAM_ID AS T1,
           PLAYER2_ID AS P2, PLAYER2_TEAM_ID AS T2, PLAYER3_ID AS P3, PLAYER3_TEAM_ID AS T3
    FROM plays
),
told AS (
    SELECT *, T IS NOT DISTINCT FROM 8 AND NOT (P1 IS NOT DISTINCT FROM P2 AND T1 IS NOT DISTINCT FROM T2) AS SUB FROM once
),
named AS (
    SELECT GAME_ID, PERIOD, EVENTNUM, T1 AS TEAM_ID, P1 AS PLAYER_ID, CASE WHEN SUB THEN 'off' END AS MOVE FROM told
    UNION ALL SELECT GAME_ID, PERIOD, EVENTNUM, T2, P2, CASE WHEN SUB THEN 'on' END FROM told
    UNION ALL SELECT GAME_ID, PERIOD, EVENTNUM, T3, P3, NULL FROM told
),
counted AS (SELECT * FROM named WHERE TEAM_ID IS NOT NULL AND PLAYER_ID IN (SELECT PERSON_ID FROM players)),
bounds AS (SELECT GAME_ID, PERIOD, min(EVENTNUM) AS LOW, max(EVENTNUM) AS HIGH FROM plays GROUP BY GAME_ID, PERIOD),
changes AS (
    SELECT * FROM counted WHERE MOVE IS NOT NULL
    QUALIFY MOVE IS DISTINCT FROM lag(MOVE) OVER (PARTITION BY GAME_ID, PERIOD, TEAM_ID, PLAYER_ID ORDER BY EVENTNUM)
),
begun AS (
    SELECT GAME_ID, PERIOD, TEAM_ID, PLAYER_ID, EVENTNUM AS FROM_EVENTNUM FROM changes WHERE MOVE = 'on'
    UNION ALL
    SELECT GAME_ID, PERIOD, TEAM_ID, PLAYER_ID, LOW FROM counted JOIN bounds USING (GAME_ID, PERIOD)
    GROUP BY GAME_ID, PERIOD, TEAM_ID, PLAYER_ID, LOW
    HAVING coalesce(min_by(MOVE, EVENTNUM) FILTER (MOVE IS NOT NULL), 'off') = 'off'
)
SELECT b.GAME_ID, b.PERIOD, b.TEAM_ID, b.PLAYER_ID, FROM_EVENTNUM, coalesce(min(c.EVENTNUM), any_value(HIGH)) AS TO_EVENTNUM
FROM begun b JOIN bounds USING (GAME_ID, PERIOD)
LEFT JOIN changes c ON c.GAME_ID = b.GAME_ID AND c.PERIOD = b.PERIOD AND c.TEAM_ID = b.TEAM_ID AND c.PLAYER_ID = b.PLAYER_ID
    AND c.MOVE = 'off' AND c.EVENTNUM >= b.FROM_EVENTNUM
GROUP BY b.GAME_ID, b.PERIOD, b.TEAM_ID, b.PLAYER_ID, FROM_EVENTNUM
"""

# Counts the players standing at every boundary of a period, its last excepted.
UNEVEN_PERIODS_SQL = f"""
WITH court AS ({PLAYERS_ON_COURT_SQL}),
times AS (
    SELECT GAME_ID, PERIOD, FROM_EVENTNUM AS E FROM court UNION SELECT GAME_ID, PERIOD, TO_EVENTNUM FROM court
),
moments AS (SELECT * FROM times QUALIFY lead(E) OVER (PARTITION BY GAME_ID, PERIOD ORDER BY E) IS NOT NULL),
sides AS (SELECT DISTINCT GAME_ID, TEAM_ID FROM court),
sizes AS (
    SELECT m.GAME_ID, m.PERIOD, s.TEAM_ID, m.E, count(c.PLAYER_ID) AS N
    FROM moments m JOIN sides s USING (GAME_ID)
    LEFT JOIN court c ON c.GAME_ID = m.GAME_ID AND c.PERIOD = m.PERIOD AND c.TEAM_ID = s.TEAM_ID
        AND c.FROM_EVENTNUM <= m.E AND m.E < c.TO_EVENTNUM
    GROUP BY m.GAME_ID, m.PERIOD, s.TEAM_ID, m.E
)
SELECT GAME_ID, PERIOD, TEAM_ID, CAST(min(N) AS INTEGER) AS FEWEST, CAST(max(N) AS INTEGER) AS MOST
FROM sizes GROUP BY GAME_ID, PERIOD, TEAM_ID HAVING min(N) <> 5 OR max(N) <> 5
"""
