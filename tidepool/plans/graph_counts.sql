-- Vertex count (profiles and endpoints) and edge count.
WITH ends AS (
    SELECT uid AS id FROM friend_edges UNION SELECT friend_id FROM friend_edges UNION SELECT user_id FROM member_profiles
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ends WHERE id IS NOT NULL) AS vertex_count,
       (SELECT CAST(count(*) AS BIGINT) FROM friend_edges) AS edge_count
