-- Product pairs bought on receipts in time order, by at least 0.5% of the shoppers with a basket.
WITH bought AS (
    SELECT DISTINCT r.shopper_id, r.receipt_id, r.opened_at, l.product_id
    FROM receipt_lines l JOIN receipts r ON r.receipt_id = l.receipt_id
    WHERE l.product_id IS NOT NULL AND r.shopper_id IS NOT NULL
),
pairs AS (
    SELECT DISTINCT a.shopper_id, a.product_id AS first_product, b.product_id AS next_product
    FROM bought a JOIN bought b ON a.shopper_id = b.shopper_id AND b.opened_at > a.opened_at
),
total AS (SELECT count(DISTINCT shopper_id) AS n FROM bought),
singles AS (SELECT product_id, count(DISTINCT shopper_id) AS c FROM bought GROUP BY 1),
counted AS (SELECT first_product, next_product, count(*) AS shoppers FROM pairs GROUP BY 1, 2)
SELECT first_product, next_product, shoppers, shoppers / n AS support, shoppers / c AS confidence
FROM counted JOIN singles ON product_id = first_product CROSS JOIN total
WHERE shoppers >= ceil(0.005 * n)
