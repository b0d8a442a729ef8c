SELECT source_id, (('0x' || md5(source_id::VARCHAR)[:8])::BIGINT % 100)::INTEGER AS bucket, * EXCLUDE (source_id)
FROM source_data
WHERE bucket < 50
