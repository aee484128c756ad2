-- Orders whose amount differs between load days; a day's amount is its greatest.
WITH daily AS (
    SELECT orderid, dt, max(paymoney) AS amount
    FROM trade_orders WHERE paymoney IS NOT NULL GROUP BY orderid, dt
), seen AS (
    SELECT *, lag(amount) OVER (PARTITION BY orderid ORDER BY dt) AS previous FROM daily
)
SELECT orderid, min(dt) AS first_dt, arg_min(amount, dt) AS first_amount,
       max(dt) AS last_dt, arg_max(amount, dt) AS last_amount,
       count(*) FILTER (amount <> previous) AS changes
FROM seen GROUP BY orderid HAVING count(*) FILTER (amount <> previous) > 0
