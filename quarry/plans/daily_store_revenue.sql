-- Receipts, distinct shoppers and revenue per normalised store and calendar day.
SELECT upper(trim(store_code)) AS store, CAST(opened_at AS DATE) AS day,
       count(*) AS n_receipts, count(DISTINCT shopper_id) AS shoppers,
       sum(total_amount) AS revenue, sum(total_amount) / count(*) AS avg_receipt
FROM receipts GROUP BY 1, 2
