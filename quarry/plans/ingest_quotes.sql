-- Quotes without replays that pass the price, size and day-median checks, with their trade date.
WITH u AS (
    SELECT quote_id, symbol, ts, price, size, venue, received_at, CAST(ts AS DATE) AS trade_date FROM (
        SELECT *, row_number() OVER (PARTITION BY quote_id ORDER BY received_at, symbol, ts, price, size, venue) AS rn
        FROM quotes)
    WHERE rn = 1
),
med AS (SELECT symbol, trade_date, median(price) AS m FROM u WHERE price > 0 GROUP BY symbol, trade_date)
SELECT u.quote_id, u.symbol, u.ts, u.price, u.size, u.venue, u.received_at, u.trade_date
FROM u JOIN med USING (symbol, trade_date)
WHERE u.price IS NOT NULL AND u.price > 0 AND u.size > 0 AND u.price <= 5 * med.m AND u.price * 5 >= med.m
