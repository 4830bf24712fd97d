-- Each landed jam, by its first vertex, in every box containing it.
WITH j AS (
  SELECT uuid, pub_millis, scraped_at, zone,
         CASE WHEN len(line) > 0 THEN line[1].x END AS longitude,
         CASE WHEN len(line) > 0 THEN line[1].y END AS latitude
  FROM jams_landed)
SELECT j.uuid, j.pub_millis, j.scraped_at, j.zone, j.longitude, j.latitude, z.zone AS box
FROM j JOIN zones z ON j.latitude BETWEEN z.south AND z.north AND j.longitude BETWEEN z.west AND z.east
