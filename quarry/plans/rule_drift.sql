-- Category pair rules of receipts first seen in 2025 against those first seen in 2026.
WITH first_seen AS (SELECT receipt_id, min(event_ts) AS t FROM receipt_lines GROUP BY receipt_id),
periods AS (
    SELECT receipt_id, CASE year(t) WHEN 2025 THEN 'a' WHEN 2026 THEN 'b' END AS period FROM first_seen
),
pairs AS (
    SELECT DISTINCT pr.period, l.receipt_id, lower(trim(p.category)) AS item
    FROM receipt_lines l
    JOIN products p ON l.product_id = p.product_id
    JOIN periods pr ON pr.receipt_id = l.receipt_id
    WHERE p.category IS NOT NULL AND pr.period IS NOT NULL
),
total AS (SELECT period, count(DISTINCT receipt_id) AS n FROM pairs GROUP BY period),
singles AS (SELECT period, item, count(*) AS c FROM pairs GROUP BY period, item),
pair_counts AS (
    SELECT a.period, a.item AS x, b.item AS y, count(*) AS freq
    FROM pairs a JOIN pairs b ON a.period = b.period AND a.receipt_id = b.receipt_id AND a.item <> b.item
    GROUP BY 1, 2, 3
),
rules AS (
    SELECT pc.period, x AS antecedent, y AS consequent, freq / sx.c AS confidence, (freq / sx.c) / (sy.c / t.n) AS lift
    FROM pair_counts pc
    JOIN singles sx ON sx.period = pc.period AND sx.item = x
    JOIN singles sy ON sy.period = pc.period AND sy.item = y
    JOIN total t ON t.period = pc.period
    WHERE freq >= ceil(0.01 * t.n) AND freq >= 0.15 * sx.c
),
a AS (SELECT * FROM rules WHERE period = 'a'),
b AS (SELECT * FROM rules WHERE period = 'b')
SELECT coalesce(a.antecedent, b.antecedent) AS antecedent, coalesce(a.consequent, b.consequent) AS consequent,
       a.confidence AS confidence_a, a.lift AS lift_a, b.confidence AS confidence_b, b.lift AS lift_b,
       b.lift - a.lift AS lift_change,
       CASE WHEN a.lift IS NOT NULL AND b.lift IS NOT NULL THEN 'both'
            WHEN a.lift IS NOT NULL THEN 'only_a' ELSE 'only_b' END AS status
FROM a FULL OUTER JOIN b ON a.antecedent = b.antecedent AND a.consequent = b.consequent
