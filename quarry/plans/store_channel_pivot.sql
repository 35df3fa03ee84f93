-- Revenue per store, one column per channel, plus the store total.
SELECT upper(trim(store_code)) AS store,
       sum(total_amount) FILTER (WHERE lower(trim(channel)) = 'store') AS store_rev,
       sum(total_amount) FILTER (WHERE lower(trim(channel)) = 'web') AS web_rev,
       sum(total_amount) FILTER (WHERE lower(trim(channel)) = 'app') AS app_rev,
       sum(total_amount) AS total_rev
FROM receipts GROUP BY 1
