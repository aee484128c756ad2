-- Profiles plus every edge endpoint without a profile.
WITH ends AS (
    SELECT uid AS id FROM friend_edges UNION SELECT friend_id FROM friend_edges
)
SELECT user_id AS id, nickname, true AS has_profile FROM member_profiles
UNION ALL
SELECT id, NULL, false FROM ends WHERE id IS NOT NULL AND id NOT IN (SELECT user_id FROM member_profiles)
