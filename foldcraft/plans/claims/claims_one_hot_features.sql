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
    SELECT column_name, category, count(*) AS n_ones FROM texts GROUP BY column_name, category
), kept AS (
    SELECT * FROM levels
    QUALIFY category IS NOT NULL AND (
        bool_or(category IS NULL) OVER (PARTITION BY column_name)
        OR category > min(category) OVER (PARTITION BY column_name)
    )
)
SELECT is_train, id,
    list(if(texts.category = kept.category, 1, -1) ORDER BY column_name[2:]::INT, kept.category) AS dummies
FROM texts JOIN kept USING (column_name)
WHERE column_name IN ('v3', 'v24', 'v30', 'v47', 'v52', 'v56', 'v66', 'v71', 'v74', 'v91', 'v112', 'v113', 'v125')
GROUP BY is_train, id
