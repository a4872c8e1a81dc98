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
)
SELECT game_id, season, wteam, lteam,
    coalesce(winner.ratios[season - 1], 0.5) - coalesce(loser.ratios[season - 1], 0.5) AS wr_diff_1,
    coalesce(winner.ratios[season - 2], 0.5) - coalesce(loser.ratios[season - 2], 0.5) AS wr_diff_2,
    coalesce(winner.ratios[season - 3], 0.5) - coalesce(loser.ratios[season - 3], 0.5) AS wr_diff_3,
    coalesce(winner.ratios[season - 4], 0.5) - coalesce(loser.ratios[season - 4], 0.5) AS wr_diff_4,
    coalesce(winner.ratios[season - 5], 0.5) - coalesce(loser.ratios[season - 5], 0.5) AS wr_diff_5
FROM games
JOIN histories AS winner ON winner.team = wteam
JOIN histories AS loser ON loser.team = lteam
WHERE season >= 2008
