WITH numbers AS (
    SELECT id, target, column_name, column_name[2:]::INT AS column_no, CASE WHEN NOT isnan(x) THEN x END AS x
    FROM (
        SELECT * EXCLUDE (
            v3, v22, v24, v30, v31, v47, v52, v56, v66, v71, v74, v75, v79, v91, v107, v110, v112, v113, v125
        )
        FROM claims_train
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS('^v[0-9]+$')))
)
SELECT id, target::DOUBLE AS label, list(coalesce(x, -999) ORDER BY column_name) AS features
FROM numbers
GROUP BY id, target
