-- Ordinal and one-hot codes of region and segment with vocabularies of training rows (shopper_id mod 5 != 0).
WITH s AS (SELECT shopper_id, lower(trim(region)) AS region, lower(trim(segment)) AS segment FROM shoppers),
rv AS (
    SELECT region AS v, CAST(row_number() OVER (ORDER BY region) - 1 AS INT) AS i
    FROM (SELECT DISTINCT region FROM s WHERE shopper_id % 5 <> 0 AND region IS NOT NULL)
),
sv AS (
    SELECT segment AS v, CAST(row_number() OVER (ORDER BY segment) - 1 AS INT) AS i
    FROM (SELECT DISTINCT segment FROM s WHERE shopper_id % 5 <> 0 AND segment IS NOT NULL)
),
k AS (SELECT (SELECT count(*) FROM rv) AS kr, (SELECT count(*) FROM sv) AS ks),
coded AS (
    SELECT s.shopper_id, CAST(coalesce(rv.i, k.kr) AS INT) AS region_index, CAST(coalesce(sv.i, k.ks) AS INT) AS segment_index,
           k.kr, k.ks
    FROM s CROSS JOIN k LEFT JOIN rv ON rv.v = s.region LEFT JOIN sv ON sv.v = s.segment
)
SELECT shopper_id, region_index,
       list_transform(range(kr + 1), lambda j: CASE WHEN j = region_index THEN 1.0 ELSE 0.0 END::DOUBLE) AS region_onehot,
       segment_index,
       list_transform(range(ks + 1), lambda j: CASE WHEN j = segment_index THEN 1.0 ELSE 0.0 END::DOUBLE) AS segment_onehot
FROM coded
