WITH numbers AS (
    SELECT id, column_name, column_name[2:]::INT AS column_no, CASE WHEN NOT isnan(x) THEN x END AS x
    FROM (
        SELECT * EXCLUDE (
            v3, v22, v24, v30, v31, v47, v52, v56, v66, v71, v74, v75, v79, v91, v107, v110, v112, v113, v125
        )
        FROM claims_train
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS('^v[0-9]+$')))
), filled AS (
    SELECT id, list(coalesce(x, -999) ORDER BY column_no) AS numbers FROM numbers GROUP BY id
)
SELECT id, target, numbers, list_transform(
    [v3, v22, v24, v30, v31, v47, v52, v56, v66, v71, v74, v75, v79, v91, v107, v110, v112, v113, v125],
    lambda text: coalesce(text, '-')
) AS texts
FROM claims_train JOIN filled USING (id)
