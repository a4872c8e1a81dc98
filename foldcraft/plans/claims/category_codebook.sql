WITH claims AS (
    SELECT true AS is_train, * FROM claims_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM claims_test
), texts AS (
    SELECT is_train, id, column_name, category
    FROM claims UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        v3, v22, v24, v30, v31, v47, v52, v56, v66, v71, v74, v75, v79, v91, v107, v110, v112, v113, v125
    ))
), levels AS (
    SELECT column_name, category, min((NOT is_train, id)) AS first_seen, count(*) AS n_rows
    FROM texts WHERE category IS NOT NULL GROUP BY column_name, category
)
SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY first_seen) - 1)::INT AS code,
    n_rows
FROM levels
