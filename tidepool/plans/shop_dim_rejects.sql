-- Changes dated before the newest version date that their shop had on an earlier load day.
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
)
SELECT shopid, userid, areaid, shopname, shoplevel, status, createtime, modifytime, CAST(dt AS DATE) AS dt,
       vdate AS version_date, prev_max AS open_start, 'older than the open version' AS reason
FROM acc WHERE vdate < prev_max
