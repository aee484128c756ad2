-- Unbroken offset ranges per topic partition, with the number of offsets missing before each.
WITH numbered AS (
    SELECT topic, partition, "offset" AS o,
           "offset" - row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") AS run
    FROM topic_records
), ranges AS (
    SELECT topic, partition, min(o) AS first_offset, max(o) AS last_offset, count(*) AS messages
    FROM numbered GROUP BY topic, partition, run
)
SELECT topic, partition, first_offset, last_offset, messages,
       coalesce(first_offset - lag(last_offset) OVER (PARTITION BY topic, partition ORDER BY first_offset) - 1, 0)
           AS missing_before
FROM ranges
