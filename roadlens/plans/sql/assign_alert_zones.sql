-- Each landed alert in every box containing its position (edges inclusive).
SELECT a.uuid, a.pub_millis, a.scraped_at, a.zone, a.location.x AS longitude, a.location.y AS latitude, z.zone AS box
FROM alerts_landed a JOIN zones z
  ON a.location.y BETWEEN z.south AND z.north AND a.location.x BETWEEN z.west AND z.east
