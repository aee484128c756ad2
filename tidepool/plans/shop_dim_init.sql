-- One open version per shop from the 2024-03-01 extract.
WITH snaps AS (
    SELECT *, CAST(strptime(substr(coalesce(modifytime, createtime), 1, 10), '%Y-%m-%d') AS DATE) AS vdate
    FROM shop_snapshots WHERE dt = '2024-03-01'
), picked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY shopid, dt
            ORDER BY vdate DESC, modifytime DESC NULLS LAST, createtime DESC, shopname DESC, areaid DESC,
                     shoplevel DESC, status DESC, userid DESC) AS rn
        FROM snaps) WHERE rn = 1
)
SELECT shopid, userid, areaid, shopname, shoplevel, status, createtime, modifytime, vdate AS start_date,
       DATE '9999-12-31' AS end_date
FROM picked
