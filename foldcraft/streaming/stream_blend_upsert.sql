SELECT id, count(*)::INT AS n_models, avg(p) AS p, max(scored_at) AS last_scored_at
FROM (SELECT DISTINCT * FROM claim_scores WHERE p IS NOT NULL)
GROUP BY id
