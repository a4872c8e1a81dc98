WITH scores AS (
    SELECT claim_scores.*, target
    FROM (SELECT DISTINCT * FROM claim_scores) AS claim_scores JOIN claims_train USING (id)
    WHERE p IS NOT NULL AND fold IS NOT NULL
), ranked AS (
    SELECT *, ((p > 0.5)::INT = target)::INT AS is_right,
        rank() OVER (PARTITION BY model, fold ORDER BY p)
            + (count(*) OVER (PARTITION BY model, fold, p) - 1) / 2 AS mid_rank
    FROM scores
), measures AS (
    SELECT model, fold,
        count(*) AS n,
        avg(is_right) AS acc,
        avg(-ln(greatest(if(target = 1, p, 1 - p), 1e-15))) AS ll,
        (avg(mid_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS roc_auc,
        avg(p) AS avg_p,
        avg(is_right) FILTER (target = 1) AS acc_1s,
        avg(is_right) FILTER (target = 0) AS acc_0s
    FROM ranked GROUP BY model, fold
)
SELECT * FROM measures
