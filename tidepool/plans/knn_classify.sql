-- Majority species of the two nearest labeled samples (squared distance, then id) for each unlabeled one;
-- a tied vote goes to the species whose first neighbour comes earliest.
WITH s AS (
    SELECT * FROM flower_samples WHERE len(features) = 4 AND list_count(features) = 4
), tr AS (SELECT * FROM s WHERE species IS NOT NULL), te AS (SELECT * FROM s WHERE species IS NULL),
d AS (
    SELECT te.sample_id, tr.sample_id AS tid, tr.species,
           list_sum(list_transform(list_zip(te.features, tr.features), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d2
    FROM te, tr
), r AS (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY d2, tid) AS rk FROM d QUALIFY rk <= 2
), v AS (
    SELECT sample_id, species, count(*) AS votes, min(rk) AS first FROM r GROUP BY sample_id, species
), w AS (
    SELECT sample_id, species, row_number() OVER (PARTITION BY sample_id ORDER BY votes DESC, first) AS o FROM v
)
SELECT w.sample_id, w.species, (SELECT min(d2) FROM r WHERE r.sample_id = w.sample_id) AS nearest_distance
FROM w WHERE o = 1
