WITH claims AS (
    SELECT true AS is_train, * FROM claims_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM claims_test
)
SELECT is_train, id, count(target) OVER rest_of_level AS n_others, avg(target) OVER rest_of_level AS target_mean
FROM claims
WINDOW rest_of_level AS (
    PARTITION BY v22 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
