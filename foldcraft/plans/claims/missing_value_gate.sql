WITH claims AS (
    SELECT true AS is_train, * FROM claims_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM claims_test
), numbers AS (
    SELECT column_name, column_name[2:]::INT AS column_no, CASE WHEN NOT isnan(x) THEN x END AS x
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
), counts AS (
    SELECT column_name, count(*) - count(x) AS n_missing FROM numbers GROUP BY column_name
    UNION ALL SELECT column_name, count(*) - count(category) FROM texts GROUP BY column_name
    UNION ALL SELECT 'id', count(*) - count(id) FROM claims
    UNION ALL SELECT 'target', count(*) - count(target) FROM claims
)
SELECT column_name, n_missing, n_missing > 0 AND column_name NOT IN ('id', 'target') AS blocks
FROM counts
