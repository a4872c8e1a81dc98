WITH side_by_side AS (
    SELECT id,
        max(p) FILTER (model = 'linear') AS p_linear,
        max(p) FILTER (model = 'boosted') AS p_boosted,
        max(p) FILTER (model = 'extra') AS p_extra,
        max(p) FILTER (model = 'forest') AS p_forest
    FROM claim_scores GROUP BY id
)
SELECT id, target, p_linear, p_boosted, p_extra, p_forest
FROM side_by_side LEFT JOIN claims_train USING (id)
