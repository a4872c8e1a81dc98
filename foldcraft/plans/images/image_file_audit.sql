WITH images AS (
    SELECT DISTINCT img, if(folder = 'test', 'test/' || img, 'train/' || classname || '/' || img) AS path
    FROM image_list
)
SELECT img, images.path,
    CASE
        WHEN images.path IS NULL THEN 'no_class'
        WHEN image_files.path IS NULL THEN 'no_file'
        WHEN height IS NULL OR width IS NULL OR pixels IS NULL
            OR height < 1 OR width < 1 OR len(pixels) <> height::BIGINT * width THEN 'bad_shape'
        WHEN len(list_filter(pixels, lambda x: x BETWEEN 0 AND 255)) < len(pixels) THEN 'bad_values'
        ELSE 'ok'
    END AS status
FROM images LEFT JOIN image_files ON images.path = image_files.path
