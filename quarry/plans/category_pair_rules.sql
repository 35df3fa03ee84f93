-- Category pair rules: 1% support, 15% confidence, over distinct (receipt, category) baskets.
WITH pairs AS (
    SELECT DISTINCT l.receipt_id, lower(trim(p.category)) AS item
    FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
    WHERE p.category IS NOT NULL
),
total AS (SELECT count(DISTINCT receipt_id) AS n FROM pairs),
singles AS (SELECT item, count(*) AS c FROM pairs GROUP BY item),
pair_counts AS (
    SELECT a.item AS x, b.item AS y, count(*) AS freq
    FROM pairs a JOIN pairs b ON a.receipt_id = b.receipt_id AND a.item <> b.item
    GROUP BY 1, 2
)
SELECT x AS antecedent, y AS consequent, CAST(freq AS BIGINT) AS freq,
       freq / n AS support,
       freq / sx.c AS confidence,
       (freq / sx.c) / (sy.c / n) AS lift,
       CASE WHEN freq = sx.c THEN NULL ELSE (1 - sy.c / n) / (1 - freq / sx.c) END AS conviction
FROM pair_counts
JOIN singles sx ON sx.item = x
JOIN singles sy ON sy.item = y
CROSS JOIN total
WHERE freq >= ceil(0.01 * n) AND freq >= 0.15 * sx.c
