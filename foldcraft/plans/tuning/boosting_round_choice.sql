WITH losses AS (
    SELECT DISTINCT run_id, fold, round_no, loss, count(DISTINCT fold) OVER (PARTITION BY run_id) AS n_folds
    FROM loss_log
), curves AS (
    SELECT run_id, round_no, round(avg(loss), 9) AS loss
    FROM losses WHERE isfinite(losses.loss)
    GROUP BY run_id, round_no HAVING count(*) = max(n_folds)
), flagged AS (
    SELECT *, coalesce(loss < coalesce(min(loss) OVER earlier, 'infinity'), false) AS is_best
    FROM curves
    WINDOW earlier AS (PARTITION BY run_id ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), streaks AS (
    SELECT *, sum(is_best::INT) OVER (PARTITION BY run_id ORDER BY round_no) AS streak FROM flagged
), waiting AS (
    SELECT *, sum((NOT is_best)::INT) OVER (PARTITION BY run_id, streak ORDER BY round_no) AS n_stale FROM streaks
), trained AS (
    SELECT *, min(round_no) FILTER (n_stale = 10) OVER (PARTITION BY run_id) AS stop_round
    FROM waiting
    QUALIFY stop_round IS NULL OR round_no <= stop_round
), outcomes AS (
    SELECT run_id, max(round_no) FILTER (is_best) AS best_round, min(loss) AS best_loss, stop_round,
        max(round_no) AS last_round
    FROM trained GROUP BY run_id, stop_round
)
SELECT run_id, best_round, best_loss, best_round + 1 AS n_rounds, stop_round FROM outcomes
