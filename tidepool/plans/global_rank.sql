-- Valid 64-bit integers of the numbers/ files, ranked 1..N in ascending order.
WITH t AS (
    SELECT trim(value, ' ' || chr(9)) AS s FROM log_lines WHERE starts_with(file, 'numbers/')
), v AS (
    SELECT TRY_CAST(s AS BIGINT) AS value FROM t WHERE regexp_full_match(s, '-?[0-9]+')
)
SELECT CAST(row_number() OVER (ORDER BY value) AS BIGINT) AS rank, value FROM v WHERE value IS NOT NULL
