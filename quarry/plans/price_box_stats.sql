-- Box-plot numbers of unit prices per category (distinct lines).
WITH l AS (SELECT DISTINCT * FROM receipt_lines WHERE unit_price IS NOT NULL),
d AS (
    SELECT coalesce(lower(trim(p.category)), 'unknown') AS category, l.unit_price AS x
    FROM l LEFT JOIN products p USING (product_id)
),
q AS (
    SELECT category, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM d GROUP BY category
)
SELECT q.category, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(x) FILTER (WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low_whisker,
       max(x) FILTER (WHERE x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker,
       CAST(count(*) FILTER (WHERE x < q.q1 - 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers_low,
       CAST(count(*) FILTER (WHERE x > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers_high
FROM q JOIN d USING (category) GROUP BY q.category, q.n, q.q1, q.median, q.q3
