-- The 2024-03-01 dimension after applying the 2024-03-02 changes.
WITH snaps AS (
    SELECT *, CAST(strptime(substr(coalesce(modifytime, createtime), 1, 10), '%Y-%m-%d') AS DATE) AS vdate
    FROM shop_snapshots WHERE dt IN ('2024-03-01', '2024-03-02')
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
)
SELECT shopid, userid, areaid, shopname, shoplevel, status, createtime, modifytime, vdate AS start_date,
       coalesce(lead(vdate) OVER (PARTITION BY shopid ORDER BY vdate), DATE '9999-12-31') AS end_date
FROM latest
