-- Missing income from the region's median (else the overall median); missing household size from the mode.
WITH s AS (
    SELECT shopper_id, lower(trim(region)) AS region, CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
           household_size
    FROM shoppers
),
region_medians AS (SELECT region, median(income) AS m FROM s GROUP BY region),
overall AS (SELECT median(income) AS m FROM s),
modes AS (
    SELECT household_size AS h, count(*) AS c FROM s WHERE household_size IS NOT NULL GROUP BY household_size
),
mode AS (SELECT h FROM modes ORDER BY c DESC, h LIMIT 1)
SELECT s.shopper_id, s.region, coalesce(s.income, rm.m, overall.m) AS income_filled,
       s.income IS NULL AS income_was_missing,
       CAST(coalesce(s.household_size, (SELECT h FROM mode)) AS INT) AS household_filled,
       s.household_size IS NULL AS household_was_missing
FROM s LEFT JOIN region_medians rm ON rm.region IS NOT DISTINCT FROM s.region CROSS JOIN overall
