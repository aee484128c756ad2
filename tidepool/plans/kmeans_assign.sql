-- Nearest of the three lowest-id samples' features (ties to the lowest index) for every sample.
WITH s AS (
    SELECT * FROM flower_samples WHERE len(features) = 4 AND list_count(features) = 4
), c AS (
    SELECT features AS cf, CAST(row_number() OVER (ORDER BY sample_id) - 1 AS INTEGER) AS cluster_id
    FROM s ORDER BY sample_id LIMIT 3
), d AS (
    SELECT s.sample_id, c.cluster_id,
           list_sum(list_transform(list_zip(s.features, c.cf), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d2
    FROM s, c
), best AS (
    SELECT sample_id, arg_min(cluster_id, [d2, cluster_id]) AS cluster_id, min(d2) AS d2 FROM d GROUP BY sample_id
)
SELECT sample_id, cluster_id, sqrt(d2) AS distance FROM best
