-- Valid receipt lines, one per (receipt_id, line_no), with discount defaulted, net amount and sale date.
WITH valid AS (
    SELECT * FROM receipt_lines
    WHERE receipt_id IS NOT NULL AND line_no IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
      AND unit_price IS NOT NULL AND event_ts IS NOT NULL AND ingest_ts IS NOT NULL
      AND quantity <> 0 AND unit_price >= 0 AND (discount IS NULL OR (discount >= 0 AND discount <= 1))
),
picked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY receipt_id, line_no
                                     ORDER BY ingest_ts DESC, event_ts DESC, unit_price DESC) AS rn
        FROM valid)
    WHERE rn = 1
)
SELECT receipt_id, line_no, product_id, quantity, unit_price, coalesce(discount, 0.0) AS discount,
       quantity * unit_price * (1 - coalesce(discount, 0.0)) AS net_amount, event_ts, ingest_ts,
       CAST(event_ts AS DATE) AS event_date, note
FROM picked
