WITH accounts AS (
    SELECT true AS is_train, * FROM accounts_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM accounts_test
), cells AS (
    SELECT * FROM accounts UNPIVOT (x FOR feature IN (COLUMNS('^f[0-9]+$')))
), kept AS (
    SELECT feature, avg(x) AS mean, stddev_samp(x) AS deviation FROM cells GROUP BY feature HAVING count(DISTINCT x) > 1
)
SELECT is_train, id, target, list((x - mean) / deviation ORDER BY feature) AS features
FROM cells JOIN kept USING (feature)
GROUP BY is_train, id, target
