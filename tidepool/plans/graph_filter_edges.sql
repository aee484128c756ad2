-- Edges with weight above 1000.
SELECT uid, friend_id, weight, since FROM friend_edges WHERE weight > 1000
