-- Distinct orders and amount per shop of 2024 among shops present in the snapshots.
WITH per AS (
    SELECT shopid, orderid, max(paymoney) AS paymoney
    FROM trade_orders
    WHERE year(timezone('UTC', order_time)) = 2024
    GROUP BY shopid, orderid
)
SELECT shopid, CAST(count(*) AS BIGINT) AS order_cnt, CAST(coalesce(sum(paymoney), 0) AS DECIMAL(28,2)) AS order_amount
FROM per
WHERE shopid IN (SELECT shopid FROM shop_snapshots)
GROUP BY shopid
