-- Sold and returned units per product with the return rate ranked within category.
WITH l AS (SELECT DISTINCT * FROM receipt_lines WHERE product_id IS NOT NULL),
p AS (
    SELECT product_id,
           sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS sold,
           -sum(CASE WHEN quantity < 0 THEN quantity ELSE 0 END) AS returned
    FROM l GROUP BY product_id HAVING sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) > 0
),
c AS (SELECT p.*, lower(trim(pr.category)) AS category FROM p LEFT JOIN products pr USING (product_id))
SELECT product_id, category, CAST(sold AS BIGINT) AS sold, CAST(returned AS BIGINT) AS returned,
       returned / sold AS return_rate,
       CAST(row_number() OVER (PARTITION BY category ORDER BY returned / sold DESC, product_id) AS INT) AS rank
FROM c
