-- Twenty equal-width bins of receipt totals over [min, max], the last bin closed, empty bins listed.
WITH r AS (SELECT total_amount AS x FROM receipts WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 20 AS width FROM r),
k0 AS (
    SELECT r.x, s.lo, s.width,
           least(greatest(CAST(floor((r.x - s.lo) / s.width) AS BIGINT) + 1, 1), 20) AS k
    FROM r, s WHERE s.width > 0
),
placed AS (
    SELECT CASE WHEN x < lo + (k - 1) * width THEN k - 1
                WHEN x >= lo + k * width AND k < 20 THEN k + 1
                ELSE k END AS bin
    FROM k0
    UNION ALL
    SELECT 1 AS bin FROM r, s WHERE s.width = 0
),
counts AS (SELECT bin, count(*) AS c FROM placed GROUP BY bin),
bins AS (SELECT CAST(range + 1 AS INT) AS bin FROM range(20)),
edged AS (
    SELECT b.bin, s.lo + (b.bin - 1) * s.width AS low,
           CASE WHEN b.bin = 20 THEN s.hi ELSE s.lo + b.bin * s.width END AS high,
           CAST(coalesce(c.c, 0) AS BIGINT) AS count, s.n
    FROM bins b CROSS JOIN s LEFT JOIN counts c ON c.bin = b.bin
)
SELECT bin, low, high, count, CASE WHEN high > low THEN count / (n * (high - low)) END AS density FROM edged
