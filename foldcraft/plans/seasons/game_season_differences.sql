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
    coalesce(winner.ratios[2003], 0.5) - coalesce(loser.ratios[2003], 0.5) AS wr_diff_2003,
    coalesce(winner.ratios[2004], 0.5) - coalesce(loser.ratios[2004], 0.5) AS wr_diff_2004,
    coalesce(winner.ratios[2005], 0.5) - coalesce(loser.ratios[2005], 0.5) AS wr_diff_2005,
    coalesce(winner.ratios[2006], 0.5) - coalesce(loser.ratios[2006], 0.5) AS wr_diff_2006,
    coalesce(winner.ratios[2007], 0.5) - coalesce(loser.ratios[2007], 0.5) AS wr_diff_2007,
    coalesce(winner.ratios[2008], 0.5) - coalesce(loser.ratios[2008], 0.5) AS wr_diff_2008,
    coalesce(winner.ratios[2009], 0.5) - coalesce(loser.ratios[2009], 0.5) AS wr_diff_2009,
    coalesce(winner.ratios[2010], 0.5) - coalesce(loser.ratios[2010], 0.5) AS wr_diff_2010,
    coalesce(winner.ratios[2011], 0.5) - coalesce(loser.ratios[2011], 0.5) AS wr_diff_2011,
    coalesce(winner.ratios[2012], 0.5) - coalesce(loser.ratios[2012], 0.5) AS wr_diff_2012,
    coalesce(winner.ratios[2013], 0.5) - coalesce(loser.ratios[2013], 0.5) AS wr_diff_2013,
    coalesce(winner.ratios[2014], 0.5) - coalesce(loser.ratios[2014], 0.5) AS wr_diff_2014,
    coalesce(winner.ratios[2015], 0.5) - coalesce(loser.ratios[2015], 0.5) AS wr_diff_2015,
    coalesce(winner.ratios[2016], 0.5) - coalesce(loser.ratios[2016], 0.5) AS wr_diff_2016
FROM games
JOIN histories AS winner ON winner.team = wteam
JOIN histories AS loser ON loser.team = lteam
