WITH claims AS (
    SELECT true AS is_train, * FROM claims_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM claims_test
), with_prior AS (
    SELECT *, 20 * avg(target) OVER () AS prior FROM claims
)
SELECT is_train, id,
    (coalesce(sum(target) OVER by_v22, 0) + prior) / (count(target) OVER by_v22 + 20) AS v22_code,
    (coalesce(sum(target) OVER by_v56, 0) + prior) / (count(target) OVER by_v56 + 20) AS v56_code,
    (coalesce(sum(target) OVER by_pair, 0) + prior) / (count(target) OVER by_pair + 20) AS v24_v113_code
FROM with_prior
WINDOW by_v22 AS (PARTITION BY v22), by_v56 AS (PARTITION BY v56), by_pair AS (PARTITION BY v24, v113)
