-- Per segment and numeric column: counts, mean, deviation, extremes and exact quartiles.
WITH s AS (
    SELECT lower(trim(segment)) AS segment,
           CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
           CAST(household_size AS DOUBLE) AS household_size, CAST(birth_year AS DOUBLE) AS birth_year
    FROM shoppers
),
long AS (
    SELECT segment, 'income' AS "column", income AS value FROM s
    UNION ALL SELECT segment, 'household_size', household_size FROM s
    UNION ALL SELECT segment, 'birth_year', birth_year FROM s
)
SELECT segment, "column", count(value) AS n, CAST(count(*) - count(value) AS BIGINT) AS missing,
       avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM long GROUP BY segment, "column"
