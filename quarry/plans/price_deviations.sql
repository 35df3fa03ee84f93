-- Products with lines priced more than 50% away from list price.
WITH l AS (SELECT DISTINCT * FROM receipt_lines WHERE unit_price IS NOT NULL),
j AS (
    SELECT l.product_id, p.list_price, l.unit_price / p.list_price AS ratio
    FROM l JOIN products p USING (product_id) WHERE p.list_price > 0
)
SELECT product_id, list_price, count(*) AS lines,
       CAST(count(*) FILTER (WHERE abs(ratio - 1) > 0.5) AS BIGINT) AS deviating,
       count(*) FILTER (WHERE abs(ratio - 1) > 0.5) / count(*) AS share,
       min(ratio) FILTER (WHERE abs(ratio - 1) > 0.5) AS min_ratio,
       max(ratio) FILTER (WHERE abs(ratio - 1) > 0.5) AS max_ratio
FROM j GROUP BY product_id, list_price
HAVING count(*) FILTER (WHERE abs(ratio - 1) > 0.5) > 0
