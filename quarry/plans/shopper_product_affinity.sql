-- Top three categories per known shopper by lift of the shopper's spend share over everyone's.
WITH l AS (SELECT DISTINCT * FROM receipt_lines),
s AS (
    SELECT r.shopper_id, coalesce(lower(trim(p.category)), 'unknown') AS category,
           l.quantity * l.unit_price * (1 - coalesce(l.discount, 0)) AS spend
    FROM l JOIN receipts r USING (receipt_id) JOIN products p USING (product_id)
    WHERE r.shopper_id IS NOT NULL AND l.unit_price IS NOT NULL
),
sc AS (SELECT shopper_id, category, sum(spend) AS spend FROM s GROUP BY shopper_id, category),
st AS (SELECT shopper_id, sum(spend) AS total FROM sc GROUP BY shopper_id),
cb AS (
    SELECT category, CASE WHEN (SELECT sum(spend) FROM sc) <> 0
                          THEN sum(spend) / (SELECT sum(spend) FROM sc) END AS base
    FROM sc GROUP BY category
),
x AS (
    SELECT sc.shopper_id, sc.category, sc.spend / st.total AS share,
           CASE WHEN cb.base <> 0 THEN (sc.spend / st.total) / cb.base END AS lift
    FROM sc JOIN st USING (shopper_id) JOIN cb USING (category)
    WHERE st.total > 0 AND sc.spend / st.total > 0
),
ranked AS (
    SELECT shopper_id,
           CAST(row_number() OVER (PARTITION BY shopper_id ORDER BY lift DESC NULLS LAST, category) AS INT) AS rank,
           category, share, lift
    FROM x
)
SELECT shopper_id, rank, category, share, lift FROM ranked WHERE rank <= 3
