-- Shopper features standardised with means and deviations of training rows (shopper_id mod 5 != 0).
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
train AS (SELECT * FROM f WHERE shopper_id % 5 <> 0),
stats AS (
    SELECT avg(frequency) AS m1, stddev_samp(frequency) AS s1, avg(monetary) AS m2, stddev_samp(monetary) AS s2,
           avg(recency_days) AS m3, stddev_samp(recency_days) AS s3, avg(tenure_days) AS m4,
           stddev_samp(tenure_days) AS s4, avg(income) AS m5, stddev_samp(income) AS s5
    FROM train
)
SELECT shopper_id,
       CASE WHEN frequency IS NULL THEN NULL WHEN coalesce(s1, 0) = 0 THEN 0.0 ELSE (frequency - m1) / s1 END AS z_frequency,
       CASE WHEN monetary IS NULL THEN NULL WHEN coalesce(s2, 0) = 0 THEN 0.0 ELSE (monetary - m2) / s2 END AS z_monetary,
       CASE WHEN recency_days IS NULL THEN NULL WHEN coalesce(s3, 0) = 0 THEN 0.0 ELSE (recency_days - m3) / s3 END AS z_recency_days,
       CASE WHEN tenure_days IS NULL THEN NULL WHEN coalesce(s4, 0) = 0 THEN 0.0 ELSE (tenure_days - m4) / s4 END AS z_tenure_days,
       CASE WHEN income IS NULL THEN NULL WHEN coalesce(s5, 0) = 0 THEN 0.0 ELSE (income - m5) / s5 END AS z_income
FROM f CROSS JOIN stats
