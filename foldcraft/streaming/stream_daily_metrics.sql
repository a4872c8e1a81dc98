WITH scores AS (
    SELECT claim_scores.*, target
    FROM (SELECT DISTINCT * FROM claim_scores) AS claim_scores JOIN claims_train USING (id)
    WHERE p IS NOT NULL
)
SELECT model, scored_at::DATE AS score_date,
    count(*) AS n,
    avg(((p > 0.5)::INT = target)::INT) AS acc,
    avg(-ln(greatest(if(target = 1, p, 1 - p), 1e-15))) AS ll,
    avg(p) AS avg_p
FROM scores
GROUP BY model, score_date
