-- Landed jams that pass validation, located at their first vertex; repeats kept.
WITH flat AS (
  SELECT uuid, severity, country, length, speed, city, street, type,
         CASE WHEN len(line) > 0 THEN line[1].x END AS longitude,
         CASE WHEN len(line) > 0 THEN line[1].y END AS latitude,
         pub_millis, scraped_at
  FROM jams_landed)
SELECT * FROM flat
WHERE uuid IS NOT NULL AND uuid <> '' AND country IS NOT NULL AND country <> ''
  AND city IS NOT NULL AND city <> '' AND street IS NOT NULL AND street <> ''
  AND type IS NOT NULL AND type <> ''
  AND longitude IS NOT NULL AND NOT isnan(longitude) AND longitude BETWEEN -180 AND 180
  AND latitude IS NOT NULL AND NOT isnan(latitude) AND latitude BETWEEN -90 AND 90
  AND pub_millis IS NOT NULL AND scraped_at IS NOT NULL
  AND severity IS NOT NULL AND severity <> 0 AND length IS NOT NULL AND length <> 0
  AND speed IS NOT NULL AND NOT isnan(speed) AND speed > 0
