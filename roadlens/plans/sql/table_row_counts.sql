-- Row count of each loaded table.
SELECT 'alerts_landed' AS name, count(*) AS n FROM alerts_landed
UNION ALL SELECT 'jams_landed', count(*) FROM jams_landed
UNION ALL SELECT 'feed_payloads', count(*) FROM feed_payloads
UNION ALL SELECT 'export_lines', count(*) FROM export_lines
UNION ALL SELECT 'lookup_requests', count(*) FROM lookup_requests
UNION ALL SELECT 'run_logs', count(*) FROM run_logs
UNION ALL SELECT 'zones', count(*) FROM zones
