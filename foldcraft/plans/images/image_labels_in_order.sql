WITH images AS (
    SELECT DISTINCT classname || '/' || img AS entry, img, subject,
        CASE WHEN regexp_full_match(classname, 'c[0-9]') THEN try_cast(classname[2] AS INT) END AS label
    FROM image_list
    WHERE folder = 'train' AND classname IS NOT NULL
)
SELECT row_number() OVER (ORDER BY entry) - 1 AS i, entry, img, subject, label,
    CASE WHEN label IS NOT NULL THEN list_transform(range(10), lambda code: (code = label)::INT) END AS one_hot
FROM images
