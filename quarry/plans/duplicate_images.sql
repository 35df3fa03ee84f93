-- Images whose exact bytes appear under more than one id.
SELECT image_id, keep_id, copies FROM (
    SELECT image_id, min(image_id) OVER (PARTITION BY content) AS keep_id,
           count(*) OVER (PARTITION BY content) AS copies
    FROM images WHERE content IS NOT NULL AND octet_length(content) > 0
) WHERE copies >= 2
