WITH factors AS (
    SELECT id,
        CASE WHEN NOT isnan(v10) THEN v10 END AS v10,
        CASE WHEN NOT isnan(v14) THEN v14 END AS v14,
        CASE WHEN NOT isnan(v21) THEN v21 END AS v21,
        CASE WHEN NOT isnan(v40) THEN v40 END AS v40,
        CASE WHEN NOT isnan(v50) THEN v50 END AS v50
    FROM claims_train
)
SELECT id,
    v10 * v14 AS v10_x_v14,
    v10 * v21 AS v10_x_v21,
    v10 * v40 AS v10_x_v40,
    v10 * v50 AS v10_x_v50,
    v14 * v21 AS v14_x_v21,
    v14 * v40 AS v14_x_v40,
    v14 * v50 AS v14_x_v50,
    v21 * v40 AS v21_x_v40,
    v21 * v50 AS v21_x_v50,
    v40 * v50 AS v40_x_v50,
    v10 * v14 * v21 AS v10_x_v14_x_v21,
    v10 * v14 * v40 AS v10_x_v14_x_v40,
    v10 * v14 * v50 AS v10_x_v14_x_v50,
    v10 * v21 * v40 AS v10_x_v21_x_v40,
    v10 * v21 * v50 AS v10_x_v21_x_v50,
    v10 * v40 * v50 AS v10_x_v40_x_v50,
    v14 * v21 * v40 AS v14_x_v21_x_v40,
    v14 * v21 * v50 AS v14_x_v21_x_v50,
    v14 * v40 * v50 AS v14_x_v40_x_v50,
    v21 * v40 * v50 AS v21_x_v40_x_v50
FROM factors
