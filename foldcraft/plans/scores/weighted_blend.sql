WITH scores AS (
    SELECT DISTINCT *, if(model = 'boosted', 2, 1) AS weight FROM claim_scores WHERE p IS NOT NULL
), blends AS (
    SELECT id, count(*)::INT AS n_models, sum(weight * p) / sum(weight) AS p FROM scores GROUP BY id
)
SELECT *, (p > 0.5 + 1e-12)::INT AS predicted FROM blends
