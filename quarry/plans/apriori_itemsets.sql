-- Frequent category itemsets of length 1 to 3 at 1% support.
WITH pairs AS (
    SELECT DISTINCT l.receipt_id, lower(trim(p.category)) AS item
    FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
    WHERE p.category IS NOT NULL
),
total AS (SELECT count(DISTINCT receipt_id) AS n FROM pairs),
c1 AS (SELECT [item] AS items, count(*) AS freq FROM pairs GROUP BY item),
c2 AS (
    SELECT [a.item, b.item] AS items, count(*) AS freq
    FROM pairs a JOIN pairs b ON a.receipt_id = b.receipt_id AND a.item < b.item GROUP BY a.item, b.item
),
c3 AS (
    SELECT [a.item, b.item, c.item] AS items, count(*) AS freq
    FROM pairs a JOIN pairs b ON a.receipt_id = b.receipt_id AND a.item < b.item
    JOIN pairs c ON a.receipt_id = c.receipt_id AND b.item < c.item
    GROUP BY a.item, b.item, c.item
),
alls AS (SELECT * FROM c1 UNION ALL SELECT * FROM c2 UNION ALL SELECT * FROM c3)
SELECT items, CAST(len(items) AS INT) AS length, CAST(freq AS BIGINT) AS freq, freq / n AS support
FROM alls, total WHERE freq >= ceil(0.01 * n)
