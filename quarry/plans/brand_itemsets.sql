-- All frequent brand itemsets of any length at 2% support, extended one brand at a time.
WITH RECURSIVE
pairs AS (
    SELECT DISTINCT l.receipt_id, lower(trim(p.brand)) AS item
    FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
    WHERE p.brand IS NOT NULL
),
baskets AS (SELECT receipt_id, list_sort(list(item)) AS items FROM pairs GROUP BY receipt_id),
total AS (SELECT count(*) AS n, ceil(0.02 * count(*)) AS min_count FROM baskets),
singles AS (
    SELECT item, count(*) AS freq FROM pairs GROUP BY item
    HAVING count(*) >= (SELECT min_count FROM total)
),
frequent(items, freq) AS (
    SELECT [item] AS items, freq FROM singles
    UNION ALL
    SELECT c.items, c.freq FROM (
        SELECT list_append(f.items, s.item) AS items,
               (SELECT count(*) FROM baskets b WHERE list_has_all(b.items, list_append(f.items, s.item))) AS freq
        FROM frequent f JOIN singles s ON s.item > f.items[len(f.items)]
    ) c
    WHERE c.freq >= (SELECT min_count FROM total)
)
SELECT items, CAST(freq AS BIGINT) AS freq, freq / (SELECT n FROM total) AS support FROM frequent
