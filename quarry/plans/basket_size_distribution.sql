-- Receipts per basket size with share and cumulative share.
WITH b AS (
    SELECT receipt_id, count(DISTINCT product_id) AS size
    FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY receipt_id
), s AS (SELECT size, count(*) AS receipts FROM b GROUP BY size)
SELECT CAST(size AS INT) AS size, CAST(receipts AS BIGINT) AS receipts,
       receipts / sum(receipts) OVER () AS share,
       sum(receipts) OVER (ORDER BY size) / sum(receipts) OVER () AS cumulative_share
FROM s
