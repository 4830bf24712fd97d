-- The six reports in long form.
SELECT 'city_type' AS report, city, type, NULL::VARCHAR AS street, NULL::INTEGER AS hour_block, n, NULL::BIGINT AS total_length FROM (<<alerts_by_city_type>>)
UNION ALL SELECT 'hour_block', NULL, NULL, NULL, hour_block, n, NULL FROM (<<alerts_by_hour_block>>)
UNION ALL SELECT 'city', city, NULL, NULL, NULL, n, NULL FROM (<<alerts_by_city>>)
UNION ALL SELECT 'accidents', city, NULL, NULL, NULL, n, NULL FROM (<<accidents_by_city>>)
UNION ALL SELECT 'street', NULL, NULL, street, NULL, n, NULL FROM (<<alerts_by_street>>)
UNION ALL SELECT 'jams', city, NULL, NULL, NULL, n, total_length FROM (<<jams_by_city>>)
