-- Income in exact quartile bins and five equal-width bins over [min, max], the last closed.
WITH s AS (SELECT shopper_id, CASE WHEN isnan(income) THEN NULL ELSE income END AS income FROM shoppers),
q AS (
    SELECT quantile_cont(income, 0.25) AS c1, quantile_cont(income, 0.5) AS c2, quantile_cont(income, 0.75) AS c3,
           min(income) AS lo, max(income) AS hi, (max(income) - min(income)) / 5 AS w
    FROM s
),
k0 AS (
    SELECT s.shopper_id, s.income, q.*,
           CASE WHEN q.w > 0 THEN least(greatest(CAST(floor((s.income - q.lo) / q.w) AS BIGINT) + 1, 1), 5) END AS k
    FROM s CROSS JOIN q
)
SELECT shopper_id, income,
       CAST(CASE WHEN income IS NULL THEN NULL WHEN income < c1 THEN 1 WHEN income < c2 THEN 2
                 WHEN income < c3 THEN 3 ELSE 4 END AS INT) AS quartile_bin,
       CAST(CASE WHEN income IS NULL THEN NULL
                 WHEN hi = lo THEN 1
                 WHEN income < lo + (k - 1) * w THEN k - 1
                 WHEN income >= lo + k * w AND k < 5 THEN k + 1
                 ELSE k END AS INT) AS width_bin
FROM k0
