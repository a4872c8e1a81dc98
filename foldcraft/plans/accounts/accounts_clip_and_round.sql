WITH accounts AS (
    SELECT true AS is_train, * FROM accounts_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM accounts_test
), cells AS (
    SELECT * FROM accounts UNPIVOT (x FOR feature IN (COLUMNS('^f[0-9]+$')))
), bounds AS (
    SELECT feature,
        list(x ORDER BY x)[(count(*) + 99) // 100] AS lowest,
        list(x ORDER BY x)[(99 * count(*) + 99) // 100] AS highest
    FROM cells GROUP BY feature
)
SELECT is_train, id, list(round(least(greatest(x, lowest), highest)) ORDER BY feature) AS features
FROM cells JOIN bounds USING (feature)
GROUP BY is_train, id
