WITH games AS (
    SELECT DISTINCT game_id, season, wteam, lteam
    FROM season_games
    WHERE season IS NOT NULL AND wteam IS NOT NULL AND lteam IS NOT NULL
), sides AS (
    SELECT season, wteam AS team, true AS won FROM games
    UNION ALL
    SELECT season, lteam, false FROM games
), records AS (
    SELECT season, team, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
        avg(won::INT) AS win_ratio
    FROM sides GROUP BY season, team
), histories AS (
    SELECT team, map_from_entries(list((season, win_ratio))) AS ratios FROM records GROUP BY team
), pieces AS (
    SELECT id, count(*) AS n_rows, list_filter(string_split(id, '_'), lambda piece: piece <> '') AS piece
    FROM (SELECT coalesce(id, '') AS id FROM matchups) GROUP BY id
), requests AS (
    SELECT id, n_rows,
        len(piece) = 3
            AND regexp_full_match(piece[1], '[0-9]{1,4}')
            AND regexp_full_match(piece[2], '[0-9]{1,18}')
            AND regexp_full_match(piece[3], '[0-9]{1,18}') AS is_valid,
        CASE WHEN is_valid THEN try_cast(piece[1] AS INT) END AS season,
        CASE WHEN is_valid THEN try_cast(piece[2] AS BIGINT) END AS team1,
        CASE WHEN is_valid THEN try_cast(piece[3] AS BIGINT) END AS team2
    FROM pieces
)
SELECT id, season, team1, team2,
    coalesce(side1.ratios[season - 0], 0.5) - coalesce(side2.ratios[season - 0], 0.5) AS wr_diff_0,
    coalesce(side1.ratios[season - 1], 0.5) - coalesce(side2.ratios[season - 1], 0.5) AS wr_diff_1,
    coalesce(side1.ratios[season - 2], 0.5) - coalesce(side2.ratios[season - 2], 0.5) AS wr_diff_2,
    coalesce(side1.ratios[season - 3], 0.5) - coalesce(side2.ratios[season - 3], 0.5) AS wr_diff_3,
    coalesce(side1.ratios[season - 4], 0.5) - coalesce(side2.ratios[season - 4], 0.5) AS wr_diff_4,
    coalesce(side1.ratios[season - 5], 0.5) - coalesce(side2.ratios[season - 5], 0.5) AS wr_diff_5
FROM requests
LEFT JOIN histories AS side1 ON side1.team = team1
LEFT JOIN histories AS side2 ON side2.team = team2
WHERE season >= 2008
