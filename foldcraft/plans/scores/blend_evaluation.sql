WITH side_by_side AS (
    SELECT id,
        max(p) FILTER (model = 'linear') AS p_linear,
        max(p) FILTER (model = 'boosted') AS p_boosted,
        max(p) FILTER (model = 'extra') AS p_extra,
        max(p) FILTER (model = 'forest') AS p_forest
    FROM claim_scores GROUP BY id
), blended AS (
    SELECT *, round((p_linear + p_boosted + p_extra + p_forest) / 4, 10) AS p_blend FROM side_by_side
), scores AS (
    SELECT target,
        unnest(['linear', 'boosted', 'extra', 'forest', 'blend']) AS model,
        unnest([p_linear, p_boosted, p_extra, p_forest, p_blend]) AS p
    FROM blended JOIN claims_train USING (id)
    WHERE p_blend IS NOT NULL
), ranked AS (
    SELECT *, ((p > 0.5)::INT = target)::INT AS is_right,
        rank() OVER (PARTITION BY model ORDER BY p)
            + (count(*) OVER (PARTITION BY model, p) - 1) / 2 AS mid_rank
    FROM scores
), measures AS (
    SELECT model,
        count(*) AS n,
        avg(is_right) AS acc,
        avg(-ln(greatest(if(target = 1, p, 1 - p), 1e-15))) AS ll,
        (avg(mid_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS roc_auc,
        avg(p) AS avg_p,
        avg(is_right) FILTER (target = 1) AS acc_1s,
        avg(is_right) FILTER (target = 0) AS acc_0s
    FROM ranked GROUP BY model
)
SELECT model, n, acc, ll, roc_auc FROM measures
