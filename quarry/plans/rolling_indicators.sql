-- Per symbol and trading day with valid ticks: close, return, five-day mean close and return deviation.
WITH u AS (
    SELECT * FROM (
        SELECT *, CAST(ts AS DATE) AS trade_date,
               row_number() OVER (PARTITION BY quote_id ORDER BY received_at, symbol, ts, price, size, venue) AS rn
        FROM quotes)
    WHERE rn = 1
),
med AS (SELECT symbol, trade_date, median(price) AS m FROM u WHERE price > 0 GROUP BY symbol, trade_date),
valid AS (
    SELECT u.* FROM u JOIN med USING (symbol, trade_date)
    WHERE u.price IS NOT NULL AND u.price > 0 AND u.size > 0 AND u.price <= 5 * med.m AND u.price * 5 >= med.m
),
daily AS (SELECT symbol, trade_date, last(price ORDER BY ts, quote_id) AS close FROM valid GROUP BY symbol, trade_date),
returns AS (
    SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS ret FROM daily
)
SELECT symbol, trade_date, close, ret,
       CASE WHEN count(close) OVER w = 5 THEN avg(close) OVER w END AS ma5,
       CASE WHEN count(ret) OVER w = 5 THEN stddev_samp(ret) OVER w END AS vol5
FROM returns
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
