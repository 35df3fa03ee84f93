-- Category pair rules (1% support, 15% confidence) mined separately within each sales channel.
WITH pairs AS (
    SELECT DISTINCT lower(trim(r.channel)) AS channel, l.receipt_id, lower(trim(p.category)) AS item
    FROM receipt_lines l
    JOIN products p ON l.product_id = p.product_id
    JOIN receipts r ON r.receipt_id = l.receipt_id
    WHERE p.category IS NOT NULL
),
total AS (SELECT channel, count(DISTINCT receipt_id) AS n FROM pairs GROUP BY channel),
singles AS (SELECT channel, item, count(*) AS c FROM pairs GROUP BY channel, item),
pair_counts AS (
    SELECT a.channel, a.item AS x, b.item AS y, count(*) AS freq
    FROM pairs a JOIN pairs b ON a.channel = b.channel AND a.receipt_id = b.receipt_id AND a.item <> b.item
    GROUP BY 1, 2, 3
)
SELECT pc.channel, x AS antecedent, y AS consequent, CAST(freq AS BIGINT) AS freq,
       freq / t.n AS support, freq / sx.c AS confidence, (freq / sx.c) / (sy.c / t.n) AS lift,
       CASE WHEN freq = sx.c THEN NULL ELSE (1 - sy.c / t.n) / (1 - freq / sx.c) END AS conviction
FROM pair_counts pc
JOIN singles sx ON sx.channel = pc.channel AND sx.item = x
JOIN singles sy ON sy.channel = pc.channel AND sy.item = y
JOIN total t ON t.channel = pc.channel
WHERE freq >= ceil(0.01 * t.n) AND freq >= 0.15 * sx.c
