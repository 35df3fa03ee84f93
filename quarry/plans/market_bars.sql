-- One-minute OHLCV bars per symbol over the quotes that pass ingestion checks.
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
)
SELECT symbol, date_trunc('minute', ts) AS minute,
       first(price ORDER BY ts, quote_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, quote_id) AS close, CAST(sum(size) AS BIGINT) AS volume,
       CAST(count(*) AS BIGINT) AS trades, sum(price * size) / sum(size) AS vwap
FROM valid GROUP BY symbol, date_trunc('minute', ts)
