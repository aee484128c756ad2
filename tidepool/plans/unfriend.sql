-- Edges left after removing every requested pair in both directions.
WITH req AS (
    SELECT TRY_CAST(json_extract(value, '$.uid') AS BIGINT) AS a, TRY_CAST(json_extract(value, '$.friend_id') AS BIGINT) AS b,
           json_type(json_extract(value, '$.uid')) AS ta, json_type(json_extract(value, '$.friend_id')) AS tb
    FROM topic_records WHERE topic = 'friend_delete' AND json_valid(value)
), pairs AS (
    SELECT a, b FROM req WHERE ta IN ('BIGINT', 'UBIGINT') AND tb IN ('BIGINT', 'UBIGINT')
)
SELECT * FROM friend_edges e
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE (p.a = e.uid AND p.b = e.friend_id) OR (p.b = e.uid AND p.a = e.friend_id))
