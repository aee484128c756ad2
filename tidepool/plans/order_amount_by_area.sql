-- Orders of 2024 per shop area, using the shop version valid on each order's date.
WITH snaps AS (
    SELECT *, CAST(strptime(substr(coalesce(modifytime, createtime), 1, 10), '%Y-%m-%d') AS DATE) AS vdate
    FROM shop_snapshots WHERE dt BETWEEN '2024-03-01' AND '2024-04-30'
), picked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY shopid, dt
            ORDER BY vdate DESC, modifytime DESC NULLS LAST, createtime DESC, shopname DESC, areaid DESC,
                     shoplevel DESC, status DESC, userid DESC) AS rn
        FROM snaps) WHERE rn = 1
), acc AS (
    SELECT *, max(vdate) OVER (PARTITION BY shopid ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM picked
), accepted AS (
    SELECT * FROM acc WHERE prev_max IS NULL OR vdate >= prev_max
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shopid, vdate ORDER BY dt DESC) AS r2 FROM accepted) WHERE r2 = 1
), dim AS (
    SELECT shopid, userid, areaid, shopname, shoplevel, status, createtime, modifytime, vdate AS start_date,
           coalesce(lead(vdate) OVER (PARTITION BY shopid ORDER BY vdate), DATE '9999-12-31') AS end_date
    FROM latest
), per AS (
    SELECT orderid, shopid, max(paymoney) AS paymoney, max(CAST(timezone('UTC', order_time) AS DATE)) AS order_date
    FROM trade_orders WHERE year(timezone('UTC', order_time)) = 2024
    GROUP BY orderid, shopid
)
SELECT d.areaid, CAST(count(*) AS BIGINT) AS order_cnt, CAST(coalesce(sum(p.paymoney), 0) AS DECIMAL(28,2)) AS order_amount
FROM per p LEFT JOIN dim d ON p.shopid = d.shopid AND d.start_date <= p.order_date AND p.order_date < d.end_date
GROUP BY d.areaid
