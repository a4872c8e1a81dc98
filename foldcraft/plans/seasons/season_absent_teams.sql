WITH games AS (
    SELECT DISTINCT game_id, season, wteam, lteam
    FROM season_games
    WHERE season IS NOT NULL AND wteam IS NOT NULL AND lteam IS NOT NULL
), sides AS (
    SELECT season, wteam AS team, true AS won FROM games
    UNION ALL
    SELECT season, lteam, false FROM games
), cells AS (
    SELECT unnest((SELECT list(DISTINCT season) FROM games)) AS season, team FROM (SELECT DISTINCT team FROM sides)
)
SELECT season, team FROM cells EXCEPT SELECT season, team FROM sides
