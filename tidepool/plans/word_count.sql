-- Occurrences of each maximal run of non-whitespace characters (Unicode White_Space) over all texts.
WITH w AS (
    SELECT unnest(regexp_split_to_array(text, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
    FROM documents WHERE text IS NOT NULL
)
SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM w WHERE word <> '' GROUP BY word
