-- Data-quality counts per ingest day.
WITH g AS (SELECT *, count(*) AS m FROM receipt_lines GROUP BY ALL)
SELECT CAST(ingest_ts AS DATE) AS day,
       CAST(sum(m) AS BIGINT) AS rows,
       CAST(coalesce(sum(m) FILTER (WHERE ingest_ts > event_ts + INTERVAL 1 HOUR), 0) AS BIGINT) AS late,
       CAST(sum(m) - count(*) AS BIGINT) AS repeats,
       CAST(coalesce(sum(m) FILTER (WHERE product_id IS NULL), 0) AS BIGINT) AS no_product,
       CAST(coalesce(sum(m) FILTER (WHERE unit_price IS NULL), 0) AS BIGINT) AS no_price,
       CAST(max(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM g GROUP BY 1
