-- Ordered category pairs sharing a basket, with per-category counts and Jaccard index.
WITH pairs AS (
    SELECT DISTINCT l.receipt_id, lower(trim(p.category)) AS item
    FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
    WHERE p.category IS NOT NULL
),
singles AS (SELECT item, count(*) AS c FROM pairs GROUP BY item),
both_ AS (
    SELECT a.item AS a, b.item AS b, count(*) AS both
    FROM pairs a JOIN pairs b ON a.receipt_id = b.receipt_id AND a.item <> b.item GROUP BY 1, 2
)
SELECT x.a, x.b, x.both, sa.c AS count_a, sb.c AS count_b, x.both / (sa.c + sb.c - x.both) AS jaccard
FROM both_ x JOIN singles sa ON sa.item = x.a JOIN singles sb ON sb.item = x.b
