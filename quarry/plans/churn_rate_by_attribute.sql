-- Churn rate per value of each shopper attribute, with lift against the overall rate.
WITH s AS (
    SELECT churned,
           coalesce(lower(trim(region)), 'unknown') AS region,
           coalesce(lower(trim(segment)), 'unknown') AS segment,
           coalesce(lower(trim(loyalty_tier)), 'unknown') AS loyalty_tier,
           CASE WHEN app_user THEN 'true' WHEN NOT app_user THEN 'false' ELSE 'unknown' END AS app_user
    FROM shoppers
),
long AS (
    SELECT 'region' AS attribute, region AS value, churned FROM s
    UNION ALL SELECT 'segment', segment, churned FROM s
    UNION ALL SELECT 'loyalty_tier', loyalty_tier, churned FROM s
    UNION ALL SELECT 'app_user', app_user, churned FROM s
),
overall AS (SELECT avg(CASE WHEN churned = 1 THEN 1.0 ELSE 0.0 END) AS r FROM shoppers)
SELECT attribute, value, count(*) AS shoppers, CAST(count(*) FILTER (WHERE churned = 1) AS BIGINT) AS churned,
       count(*) FILTER (WHERE churned = 1) / count(*) AS rate,
       CASE WHEN any_value(r) > 0 THEN (count(*) FILTER (WHERE churned = 1) / count(*)) / any_value(r) END AS lift
FROM long, overall GROUP BY attribute, value
