WITH entries AS (
    SELECT DISTINCT season, league, team FROM tourney_ranks
)
SELECT concat_ws('_', season, side1.team, side2.team) AS id, season, league, side1.team AS team1, side2.team AS team2
FROM entries AS side1 JOIN entries AS side2 USING (season, league)
WHERE side1.team < side2.team
