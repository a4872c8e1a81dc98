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
), ranges AS (
    SELECT column_name, 'number' AS kind, count(x) AS n_present, min(x) AS lowest, max(x) AS highest
    FROM numbers GROUP BY column_name
    UNION ALL
    SELECT column_name, 'text', count(category), NULL, NULL FROM texts GROUP BY column_name
)
SELECT *, min(lowest) OVER () AS overall_lowest, max(highest) OVER () AS overall_highest
FROM ranges
