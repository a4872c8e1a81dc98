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
)
SELECT team,
    coalesce(max(win_ratio) FILTER (season = 2003), 0.5) AS win_ratio_2003,
    coalesce(max(win_ratio) FILTER (season = 2004), 0.5) AS win_ratio_2004,
    coalesce(max(win_ratio) FILTER (season = 2005), 0.5) AS win_ratio_2005,
    coalesce(max(win_ratio) FILTER (season = 2006), 0.5) AS win_ratio_2006,
    coalesce(max(win_ratio) FILTER (season = 2007), 0.5) AS win_ratio_2007,
    coalesce(max(win_ratio) FILTER (season = 2008), 0.5) AS win_ratio_2008,
    coalesce(max(win_ratio) FILTER (season = 2009), 0.5) AS win_ratio_2009,
    coalesce(max(win_ratio) FILTER (season = 2010), 0.5) AS win_ratio_2010,
    coalesce(max(win_ratio) FILTER (season = 2011), 0.5) AS win_ratio_2011,
    coalesce(max(win_ratio) FILTER (season = 2012), 0.5) AS win_ratio_2012,
    coalesce(max(win_ratio) FILTER (season = 2013), 0.5) AS win_ratio_2013,
    coalesce(max(win_ratio) FILTER (season = 2014), 0.5) AS win_ratio_2014,
    coalesce(max(win_ratio) FILTER (season = 2015), 0.5) AS win_ratio_2015,
    coalesce(max(win_ratio) FILTER (season = 2016), 0.5) AS win_ratio_2016
FROM records
GROUP BY team
