-- Rows, distinct uuids and surplus rows of each landed table.
SELECT 'alerts' AS dataset, count(*) AS rows, count(DISTINCT uuid) AS unique_keys, count(*) - count(DISTINCT uuid) AS duplicates FROM alerts_landed
UNION ALL
SELECT 'jams', count(*), count(DISTINCT uuid), count(*) - count(DISTINCT uuid) FROM jams_landed
