WITH scores AS (
    SELECT DISTINCT * FROM image_scores WHERE len(probs) = 10 AND list_count(probs) = 10
)
SELECT img, count(*)::INT AS n_models,
    avg(probs[1]) AS c0, avg(probs[2]) AS c1, avg(probs[3]) AS c2, avg(probs[4]) AS c3, avg(probs[5]) AS c4,
    avg(probs[6]) AS c5, avg(probs[7]) AS c6, avg(probs[8]) AS c7, avg(probs[9]) AS c8, avg(probs[10]) AS c9
FROM scores
WHERE img IN (SELECT img FROM image_list WHERE folder = 'test')
GROUP BY img
