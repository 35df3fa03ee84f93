-- Products that share at least three companions (bought together more often than by chance) but avoid each other.
WITH bought AS (
    SELECT DISTINCT receipt_id, product_id AS p FROM receipt_lines WHERE product_id IS NOT NULL
), sold AS (
    SELECT p, count(*) AS n FROM bought GROUP BY p
), pairs AS (
    SELECT x.p AS a, y.p AS b, count(*) AS together
    FROM bought x JOIN bought y ON x.receipt_id = y.receipt_id AND x.p <> y.p GROUP BY x.p, y.p
), lifts AS (
    SELECT a, b, together, (SELECT count(DISTINCT receipt_id) FROM bought) * together / (x.n * y.n) AS lift
    FROM pairs JOIN sold x ON x.p = a JOIN sold y ON y.p = b
), companions AS (
    SELECT a AS p, b AS companion, ln(lift) AS w, sqrt(sum(ln(lift) ^ 2) OVER (PARTITION BY a)) AS norm
    FROM lifts WHERE together >= 5 AND lift > 1
), alike AS (
    SELECT x.p AS a, y.p AS b, round(sum(x.w * y.w) / (max(x.norm) * max(y.norm)), 9) AS similarity
    FROM companions x JOIN companions y ON x.companion = y.companion AND x.p <> y.p
    GROUP BY x.p, y.p HAVING count(*) >= 3
), ranked AS (
    SELECT a, b, similarity, coalesce(together, 0) AS together,
        row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS place
    FROM alike LEFT JOIN lifts USING (a, b) WHERE coalesce(lift, 0) < 1
)
SELECT a AS product_id, place::INT AS rank, b AS substitute_id, similarity, together FROM ranked WHERE place <= 5
