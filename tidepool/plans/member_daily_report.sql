-- For each day with clicks, every member's active days up to it, judged one by one.
WITH a AS (
    SELECT DISTINCT user_id, CAST(click_time AS DATE) AS d FROM browse_log WHERE user_id IS NOT NULL AND click_time IS NOT NULL
), dates AS (SELECT DISTINCT d AS dt FROM a),
upto AS (
    SELECT dt, user_id, min(d) AS first, max(d) AS last, count(*) AS n FROM dates JOIN a ON d <= dt GROUP BY dt, user_id
), streaks AS (
    SELECT dt, count(DISTINCT x.user_id) AS n
    FROM dates JOIN a x ON x.d BETWEEN dt - 4 AND dt
    JOIN a y ON y.user_id = x.user_id AND y.d = x.d - 1 JOIN a z ON z.user_id = x.user_id AND z.d = x.d - 2
    GROUP BY dt
)
SELECT dt, count(*) FILTER (last = dt) AS active_members, count(*) FILTER (first = dt) AS new_members,
       coalesce(any_value(streaks.n), 0) AS streak_members,
       count(*) FILTER (upto.n = 1 AND first <= dt - 7) AS silent_members, count(*) FILTER (last < dt - 30) AS lost_members
FROM upto LEFT JOIN streaks USING (dt) GROUP BY dt
