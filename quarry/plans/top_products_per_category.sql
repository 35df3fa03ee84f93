-- Five best-selling products per category by units, with their category share.
WITH l AS (SELECT DISTINCT * FROM receipt_lines WHERE product_id IS NOT NULL),
u AS (
    SELECT l.product_id, coalesce(lower(trim(p.category)), 'unknown') AS category, sum(l.quantity) AS units
    FROM l JOIN products p USING (product_id) GROUP BY 1, 2
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY units DESC, product_id) AS rank,
           sum(units) OVER (PARTITION BY category) AS total
    FROM u
)
SELECT category, CAST(rank AS INT) AS rank, product_id, CAST(units AS BIGINT) AS units,
       CASE WHEN total <> 0 THEN units / total END AS share
FROM r WHERE rank <= 5
