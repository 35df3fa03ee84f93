-- Error metrics between till totals and totals recomputed from distinct lines.
WITH l AS (
    SELECT receipt_id, line_no, any_value(quantity) AS quantity, any_value(unit_price) AS unit_price,
           any_value(discount) AS discount
    FROM receipt_lines GROUP BY receipt_id, line_no
),
p AS (
    SELECT receipt_id, sum(quantity * coalesce(unit_price, 0) * (1 - coalesce(discount, 0))) AS predicted
    FROM l GROUP BY receipt_id
),
e AS (SELECT p.predicted - r.total_amount AS err, r.total_amount AS actual FROM p JOIN receipts r USING (receipt_id))
SELECT count(*) AS n, sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae,
       CASE WHEN var_pop(actual) * count(*) > 0 THEN 1 - sum(err * err) / (var_pop(actual) * count(*)) END AS r2,
       max(abs(err)) AS max_abs_error, CAST(count(*) FILTER (WHERE round(abs(err), 6) > 0.01) AS BIGINT) AS mismatches
FROM e
