-- Every edge with both endpoints' nicknames.
SELECT e.uid AS src, e.friend_id AS dst, e.weight, s.nickname AS src_nickname, d.nickname AS dst_nickname
FROM friend_edges e
LEFT JOIN member_profiles s ON e.uid = s.user_id
LEFT JOIN member_profiles d ON e.friend_id = d.user_id
