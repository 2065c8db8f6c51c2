SELECT
    id,
    (('0x' || md5(id)[:8])::BIGINT % 100)::INTEGER AS bucket,
    if(bucket < 60, 'train', 'test') AS split
FROM accidents
WHERE severity BETWEEN 1 AND 4
