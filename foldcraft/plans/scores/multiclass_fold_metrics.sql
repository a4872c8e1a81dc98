WITH scores AS (
    SELECT DISTINCT * FROM image_scores WHERE len(probs) = 10 AND list_count(probs) = 10
), labels AS (
    SELECT DISTINCT img, try_cast(classname[2] AS INT) + 1 AS true_entry
    FROM image_list
    WHERE folder = 'train' AND regexp_full_match(classname, 'c[0-9]')
), folds AS (
    SELECT fold, count(*) AS n,
        avg(-ln(greatest(probs[true_entry], 1e-7))) AS loss,
        avg((list_position(probs, list_max(probs)) = true_entry)::INT) AS acc
    FROM scores JOIN labels USING (img) GROUP BY fold
)
SELECT *, avg(loss) OVER () AS mean_loss, avg(acc) OVER () AS mean_acc FROM folds
