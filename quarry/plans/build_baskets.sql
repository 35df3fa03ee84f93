-- One basket per receipt: ascending distinct non-null products.
SELECT receipt_id, list_sort(list(DISTINCT product_id)) AS items, CAST(count(DISTINCT product_id) AS INT) AS size
FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY receipt_id
