-- Edges in descending weight (nulls last), then uid, friend_id, since, with 1-based positions.
SELECT CAST(row_number() OVER (ORDER BY weight DESC NULLS LAST, uid, friend_id, since) AS BIGINT) AS pos,
       uid, friend_id, weight, since
FROM friend_edges
