WITH folds AS (
    SELECT search_id, run_id, learning_rate, max_depth, min(loss) FILTER (isfinite(loss)) AS lowest_loss
    FROM loss_log GROUP BY search_id, run_id, learning_rate, max_depth, fold
), runs AS (
    SELECT search_id, run_id, learning_rate, max_depth, round(avg(lowest_loss), 9) AS score
    FROM folds GROUP BY search_id, run_id, learning_rate, max_depth
), settings AS (
    SELECT search_id, run_id, score, 'learning_rate' AS param, learning_rate AS chosen FROM runs
    UNION ALL
    SELECT search_id, run_id, score, 'max_depth', max_depth FROM runs
), winners AS (
    SELECT search_id, param, run_id, chosen, min(chosen) OVER tried AS lowest, max(chosen) OVER tried AS highest
    FROM settings
    WINDOW tried AS (PARTITION BY search_id, param)
    QUALIFY score IS NOT NULL
        AND row_number() OVER (PARTITION BY search_id, param ORDER BY score NULLS LAST, run_id) = 1
)
SELECT *, chosen IN (lowest, highest) AS at_edge FROM winners
