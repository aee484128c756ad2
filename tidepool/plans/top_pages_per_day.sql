-- The three most clicked pages of each UTC date, ties by page in binary order.
WITH counts AS (
    SELECT CAST(timezone('UTC', click_time) AS DATE) AS dt, browse_id, CAST(count(*) AS BIGINT) AS clicks
    FROM browse_log
    WHERE click_time IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT dt, CAST(row_number() OVER (PARTITION BY dt ORDER BY clicks DESC, browse_id COLLATE "binary" ASC) AS INTEGER) AS rank,
           browse_id, clicks
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 3
