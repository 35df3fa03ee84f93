-- Per-class precision, recall and F1 of the rule: churn when no purchase or none in the last 180 days.
WITH f AS (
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
),
p AS (
    SELECT churned AS label, CASE WHEN frequency = 0 OR recency_days > 180 THEN 1 ELSE 0 END AS prediction FROM f
),
classes AS (SELECT 0 AS class UNION ALL SELECT 1),
counts AS (
    SELECT c.class,
           (SELECT count(*) FROM p WHERE label = c.class) AS support,
           (SELECT count(*) FROM p WHERE prediction = c.class) AS predicted,
           (SELECT count(*) FROM p WHERE label = c.class AND prediction = c.class) AS tp
    FROM classes c
),
scores AS (
    SELECT class, support, predicted,
           CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
           CASE WHEN support > 0 THEN tp / support END AS recall
    FROM counts
)
SELECT CAST(class AS INT) AS class, CAST(support AS BIGINT) AS support, CAST(predicted AS BIGINT) AS predicted,
       precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
       (SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) FROM p)::DOUBLE AS accuracy
FROM scores
