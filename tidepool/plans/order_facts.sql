-- Every order with its calendar day type, its shop's version of that day and the buyer's city.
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
), o AS (
    SELECT orderid, userid, shopid, max(paymoney) AS paymoney, max(CAST(order_time AS DATE)) AS order_date
    FROM trade_orders GROUP BY orderid, userid, shopid
), cal AS (SELECT dt, min(day_type) AS day_type FROM trade_calendar GROUP BY dt)
SELECT o.orderid, o.userid, o.shopid, o.paymoney, o.order_date,
       coalesce(cal.day_type, CASE WHEN isodow(o.order_date) > 5 THEN 'rest' ELSE 'workday' END) AS day_type,
       dim.areaid, dim.shoplevel, p.city
FROM o LEFT JOIN cal ON cal.dt = o.order_date
LEFT JOIN dim ON dim.shopid = o.shopid AND dim.start_date <= o.order_date AND o.order_date < dim.end_date
LEFT JOIN member_profiles p ON p.user_id = o.userid
