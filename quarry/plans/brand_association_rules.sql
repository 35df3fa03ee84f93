-- Every brand rule X -> Y at 50% confidence, multi-item consequents included, from the frequent itemsets.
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
),
itemsets AS (SELECT items, freq FROM frequent),
splits AS (
    SELECT items, freq, unnest(range(1, (1 << len(items)) - 1)) AS mask FROM itemsets WHERE len(items) >= 2
),
sides AS (
    SELECT freq,
           list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedent,
           list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequent
    FROM splits
)
SELECT s.antecedent, s.consequent, CAST(s.freq AS BIGINT) AS freq, s.freq / t.n AS support,
       s.freq / x.freq AS confidence, (s.freq / x.freq) / (y.freq / t.n) AS lift,
       CASE WHEN s.freq = x.freq THEN NULL ELSE (1 - y.freq / t.n) / (1 - s.freq / x.freq) END AS conviction
FROM sides s
JOIN itemsets x ON x.items = s.antecedent
JOIN itemsets y ON y.items = s.consequent
CROSS JOIN total t
WHERE s.freq >= 0.5 * x.freq
