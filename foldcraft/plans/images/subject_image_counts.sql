SELECT subject, count(DISTINCT img) AS n_images
FROM image_list
WHERE folder = 'train' AND subject IS NOT NULL
GROUP BY subject
