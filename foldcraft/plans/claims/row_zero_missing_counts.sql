WITH claims AS (
    SELECT true AS is_train, * FROM claims_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM claims_test
), numbers AS (
    SELECT is_train, id, column_name, column_name[2:]::INT AS column_no, CASE WHEN NOT isnan(x) THEN x END AS x
    FROM (
        SELECT * EXCLUDE (
            v3, v22, v24, v30, v31, v47, v52, v56, v66, v71, v74, v75, v79, v91, v107, v110, v112, v113, v125
        )
        FROM claims
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS('^v[0-9]+$')))
), texts AS (
    SELECT is_train, id, column_name, category
    FROM claims UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        v3, v22, v24, v30, v31, v47, v52, v56, v66, v71, v74, v75, v79, v91, v107, v110, v112, v113, v125
    ))
), cells AS (
    SELECT is_train, id, x = 0 AS is_zero, x IS NULL AS is_missing FROM numbers
    UNION ALL
    SELECT is_train, id, false, category IS NULL FROM texts
)
SELECT is_train, id, (count(*) FILTER (is_zero))::INT AS n_zeros, (count(*) FILTER (is_missing))::INT AS n_missing
FROM cells
GROUP BY is_train, id
