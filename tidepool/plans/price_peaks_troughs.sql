-- Ticks strictly above (max) or below (min) both neighbours per security and day, in H:mm order.
WITH t AS (
    SELECT DISTINCT id, trade_date, time, price FROM price_ticks WHERE price IS NOT NULL
), n AS (
    SELECT *, lag(price) OVER w AS p, lead(price) OVER w AS q
    FROM t
    WINDOW w AS (PARTITION BY id, trade_date
                 ORDER BY TRY_CAST(split_part(time, ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part(time, ':', 2) AS INTEGER), price)
)
SELECT id, trade_date, time, price,
       CASE WHEN price > p AND price > q THEN 'max' ELSE 'min' END AS feature
FROM n
WHERE (price > p AND price > q) OR (price < p AND price < q)
