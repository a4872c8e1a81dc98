WITH curves AS (
    SELECT DISTINCT run_id, fold, round_no, CASE WHEN isfinite(loss) THEN loss END AS loss FROM loss_log
), flagged AS (
    SELECT *, coalesce(loss < coalesce(min(loss) OVER earlier, 'infinity'), false) AS is_best
    FROM curves
    WINDOW earlier AS (PARTITION BY run_id, fold ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), streaks AS (
    SELECT *, sum(is_best::INT) OVER (PARTITION BY run_id, fold ORDER BY round_no) AS streak FROM flagged
), waiting AS (
    SELECT *, sum((NOT is_best)::INT) OVER (PARTITION BY run_id, fold, streak ORDER BY round_no) AS n_stale FROM streaks
), trained AS (
    SELECT *, min(round_no) FILTER (n_stale = 4) OVER (PARTITION BY run_id, fold) AS stop_round
    FROM waiting
    QUALIFY stop_round IS NULL OR round_no <= stop_round
), outcomes AS (
    SELECT run_id, fold, max(round_no) FILTER (is_best) AS best_round, min(loss) AS best_loss, stop_round,
        max(round_no) AS last_round
    FROM trained GROUP BY run_id, fold, stop_round
)
SELECT run_id, fold, best_round, best_loss, stop_round,
    if(stop_round IS NULL, last_round, best_round) AS kept_round,
    floor(avg(best_round + 1) OVER (PARTITION BY run_id))::INT AS run_epochs
FROM outcomes
