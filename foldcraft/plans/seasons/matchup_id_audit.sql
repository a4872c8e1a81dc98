WITH pieces AS (
    SELECT id, count(*) AS n_rows, list_filter(string_split(id, '_'), lambda piece: piece <> '') AS piece
    FROM (SELECT coalesce(id, '') AS id FROM matchups) GROUP BY id
), requests AS (
    SELECT id, n_rows,
        len(piece) = 3
            AND regexp_full_match(piece[1], '[0-9]{1,4}')
            AND regexp_full_match(piece[2], '[0-9]{1,18}')
            AND regexp_full_match(piece[3], '[0-9]{1,18}') AS is_valid,
        CASE WHEN is_valid THEN try_cast(piece[1] AS INT) END AS season,
        CASE WHEN is_valid THEN try_cast(piece[2] AS BIGINT) END AS team1,
        CASE WHEN is_valid THEN try_cast(piece[3] AS BIGINT) END AS team2
    FROM pieces
)
SELECT * FROM requests
