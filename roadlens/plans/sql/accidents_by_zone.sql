-- Clean accident incidents per box containing them.
SELECT z.zone, count(*) AS n
FROM (<<clean_alerts>>) c JOIN zones z
  ON c.latitude BETWEEN z.south AND z.north AND c.longitude BETWEEN z.west AND z.east
WHERE c.type = 'accident'
GROUP BY z.zone
