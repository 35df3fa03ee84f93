-- The basket table after every batch equals one build: per receipt, its distinct products, line count and times.
SELECT receipt_id,
       coalesce(list_sort(list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL)), []::BIGINT[]) AS products,
       CAST(count(DISTINCT line_no) AS BIGINT) AS n_lines, min(event_ts) AS first_event_ts,
       max(ingest_ts) AS last_ingest_ts
FROM receipt_lines
GROUP BY receipt_id
