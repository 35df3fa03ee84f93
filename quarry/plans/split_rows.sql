-- Seeded hash split: u from the first 8 hex digits of md5('42:<shopper_id>'), 70/15/15.
WITH h AS (
    SELECT shopper_id,
           CAST(CAST('0x' || substr(md5('42:' || CAST(shopper_id AS VARCHAR)), 1, 8) AS UBIGINT) AS DOUBLE)
               / 4294967296.0 AS u
    FROM shoppers
)
SELECT shopper_id, u, CASE WHEN u < 0.7 THEN 'train' WHEN u < 0.85 THEN 'validation' ELSE 'test' END AS split FROM h
