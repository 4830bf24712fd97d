-- Objects of each feed array carrying each top-level key.
SELECT array_name, field, count(*) AS n FROM (
  SELECT 'alerts' AS array_name, unnest(json_keys(el)) AS field FROM (<<feed_alert_elements>>) WHERE json_type(el) = 'OBJECT'
  UNION ALL
  SELECT 'jams', unnest(json_keys(el)) FROM (<<feed_jam_elements>>) WHERE json_type(el) = 'OBJECT')
GROUP BY array_name, field
