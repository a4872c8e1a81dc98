WITH claims AS (
    SELECT true AS is_train, * FROM claims_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM claims_test
), padded AS (
    SELECT is_train, id, right('@@@@' || left(coalesce(v22, ''), 4), 4) AS code FROM claims
)
SELECT is_train, id,
    unicode(code[1]) AS v22_char1, unicode(code[2]) AS v22_char2,
    unicode(code[3]) AS v22_char3, unicode(code[4]) AS v22_char4
FROM padded
