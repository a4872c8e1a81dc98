WITH readable AS (
    SELECT * FROM image_files
    WHERE height > 0 AND width > 0 AND len(pixels) = height::BIGINT * width
        AND len(list_filter(pixels, lambda x: x BETWEEN 0 AND 255)) = len(pixels)
)
SELECT path, height, width, list_transform(pixels, lambda x: (x::DOUBLE / 255)::FLOAT) AS scaled
FROM readable
