-- One feature row per shopper as of 2026-07-01.
WITH rp AS (
    SELECT receipt_id, count(DISTINCT product_id) AS n_products
    FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY receipt_id
),
h AS (
    SELECT r.shopper_id, count(*) AS frequency, sum(r.total_amount) AS monetary, max(r.opened_at) AS last_at,
           avg(coalesce(rp.n_products, 0)) AS avg_basket
    FROM receipts r LEFT JOIN rp USING (receipt_id) WHERE r.shopper_id IS NOT NULL GROUP BY r.shopper_id
)
SELECT s.shopper_id, CAST(coalesce(h.frequency, 0) AS BIGINT) AS frequency, coalesce(h.monetary, 0.0) AS monetary,
       CAST(date_diff('day', CAST(h.last_at AS DATE), DATE '2026-07-01') AS INT) AS recency_days,
       CAST(date_diff('day', CAST(s.signup_at AS DATE), DATE '2026-07-01') AS INT) AS tenure_days,
       h.avg_basket,
       CAST(CASE WHEN s.birth_year >= 1910 THEN 2026 - s.birth_year END AS INT) AS age,
       CASE WHEN isnan(s.income) THEN NULL ELSE s.income END AS income,
       lower(trim(s.region)) AS region, lower(trim(s.segment)) AS segment, s.churned
FROM shoppers s LEFT JOIN h USING (shopper_id)
