-- Samples held out by a hash of their id, labelled by the vote of their two nearest training samples.
WITH s AS (
    SELECT *, left(md5('0:' || sample_id), 1) IN ('0', '1', '2') AS held
    FROM flower_samples WHERE len(features) = 4 AND list_count(features) = 4 AND species IS NOT NULL
), tr AS (SELECT * FROM s WHERE NOT held), te AS (SELECT * FROM s WHERE held),
d AS (
    SELECT te.sample_id, te.species AS own, tr.sample_id AS tid, tr.species,
           list_sum(list_transform(list_zip(te.features, tr.features), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d2
    FROM te, tr
), r AS (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY d2, tid) AS rk FROM d QUALIFY rk <= 2
), v AS (
    SELECT sample_id, own, species, count(*) AS votes, min(rk) AS first FROM r GROUP BY sample_id, own, species
), w AS (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY votes DESC, first) AS o FROM v
), c AS (SELECT count(*) AS n FROM w WHERE o = 1 AND species = own)
SELECT (SELECT count(*) FROM tr) AS training_rows, (SELECT count(*) FROM te) AS test_rows, n AS correct,
       n / nullif((SELECT count(*) FROM te), 0) AS accuracy
FROM c
