-- Each request with the newest stored event of its kind and uuid.
WITH events AS (
  SELECT 'alert' AS kind, uuid, pub_millis, scraped_at, city, street, type FROM alerts_landed
  UNION ALL
  SELECT 'jam', uuid, pub_millis, scraped_at, city, street, type FROM jams_landed),
newest AS (
  SELECT * FROM events WHERE uuid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kind, uuid ORDER BY pub_millis DESC NULLS LAST,
          scraped_at DESC NULLS LAST, city ASC NULLS LAST, street ASC NULLS LAST, type ASC NULLS LAST) = 1)
SELECT r.request_id, r.kind, r.uuid, n.uuid IS NOT NULL AS found,
       n.pub_millis AS event_pub_millis, n.city AS event_city, n.street AS event_street, n.type AS event_type
FROM (<<requests>>) r LEFT JOIN newest n ON n.kind = r.kind AND n.uuid = r.uuid
