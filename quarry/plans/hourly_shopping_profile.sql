-- Receipts per channel, ISO weekday and hour, with the channel share and mean amount.
SELECT lower(trim(channel)) AS channel, CAST(isodow(opened_at) AS INT) AS weekday,
       CAST(hour(opened_at) AS INT) AS hour, count(*) AS receipts,
       count(*) / sum(count(*)) OVER (PARTITION BY lower(trim(channel))) AS share,
       avg(total_amount) AS avg_amount
FROM receipts GROUP BY 1, 2, 3
