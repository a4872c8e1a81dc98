WITH readable AS (
    SELECT * FROM image_files
    WHERE height > 0 AND width > 0 AND len(pixels) = height::BIGINT * width
        AND len(list_filter(pixels, lambda x: x BETWEEN 0 AND 255)) = len(pixels)
), scaled AS (
    SELECT path, list_transform(pixels, lambda x: x::DOUBLE / 255) AS pixels FROM readable
), means AS (
    SELECT *, list_avg(pixels) AS image_mean, sum(list_sum(pixels)) OVER () / sum(len(pixels)) OVER () AS global_mean
    FROM scaled
)
SELECT path, image_mean, global_mean,
    list_transform(pixels, lambda x: x - global_mean) AS by_global,
    list_transform(pixels, lambda x: x - image_mean) AS by_image
FROM means
