-- Reports of one type, block and date in touching cells, or linked by a chain of them, as one incident.
WITH RECURSIVE c AS (<<clean_alerts_per_day>>),
near AS (
  SELECT a.uuid AS a, b.uuid AS b
  FROM c a JOIN c b ON a.type = b.type AND a.hour_block = b.hour_block AND a.scrape_date = b.scrape_date
    AND abs(a.lat_grid - b.lat_grid) <= 1 AND abs(a.lon_grid - b.lon_grid) <= 1),
reach AS (SELECT a, b FROM near UNION SELECT r.a, n.b FROM reach r JOIN near n ON r.b = n.a),
incident AS (SELECT a AS uuid, min(b) AS incident FROM reach GROUP BY a)
SELECT uuid, city, street, type, subtype, longitude, latitude, pub_millis, hour_block, scrape_date,
       count(*) OVER (PARTITION BY incident) AS reports
FROM c JOIN incident USING (uuid)
QUALIFY row_number() OVER (PARTITION BY incident ORDER BY pub_millis DESC, scraped_at DESC, uuid) = 1
