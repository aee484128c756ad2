-- Stays merged per user and place while each starts no later than the run start plus its summed minutes.
WITH x AS (
    SELECT *, CAST(start_hour AS BIGINT) * 60
              - coalesce(sum(minutes) OVER (PARTITION BY user_id, location ORDER BY start_hour, minutes
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS x
    FROM stay_records
), r AS (
    SELECT *, max(x) OVER (PARTITION BY user_id, location ORDER BY start_hour, minutes
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM x
)
SELECT user_id, location, min(start_hour) AS start_hour, CAST(sum(minutes) AS BIGINT) AS minutes
FROM r GROUP BY user_id, location, run
