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
), learned AS (
    SELECT column_name, avg(x) AS mean, CASE WHEN count(DISTINCT x) > 1 THEN stddev_samp(x) END AS deviation
    FROM numbers WHERE is_train GROUP BY column_name
)
SELECT id, list((x - mean) / deviation ORDER BY column_no) AS zscores
FROM numbers LEFT JOIN learned USING (column_name)
WHERE NOT is_train
GROUP BY id
