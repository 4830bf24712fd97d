-- Clean jam table: validate, newest per uuid, normalise, merge per type, street, cell and block.
WITH flat AS (
  SELECT uuid, severity, country, length, speed, city, street, type,
         CASE WHEN len(line) > 0 THEN line[1].x END AS longitude,
         CASE WHEN len(line) > 0 THEN line[1].y END AS latitude,
         pub_millis, scraped_at
  FROM jams_landed),
valid AS (
  SELECT * FROM flat
  WHERE uuid IS NOT NULL AND uuid <> '' AND country IS NOT NULL AND country <> ''
    AND city IS NOT NULL AND city <> '' AND street IS NOT NULL AND street <> ''
    AND type IS NOT NULL AND type <> ''
    AND longitude IS NOT NULL AND NOT isnan(longitude) AND longitude BETWEEN -180 AND 180
    AND latitude IS NOT NULL AND NOT isnan(latitude) AND latitude BETWEEN -90 AND 90
    AND pub_millis IS NOT NULL AND scraped_at IS NOT NULL
    AND severity IS NOT NULL AND severity <> 0 AND length IS NOT NULL AND length <> 0
    AND speed IS NOT NULL AND NOT isnan(speed) AND speed > 0),
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY pub_millis DESC, scraped_at DESC,
          severity, country, length, speed, city, street, type, longitude, latitude) = 1),
norm AS (
  SELECT uuid, severity, lower(country) AS country, length, speed, lower(city) AS city,
         lower(street) AS street, lower(type) AS type, longitude, latitude,
         (latitude + 90) / 180.0 AS lat_norm, (longitude + 180) / 360.0 AS lon_norm,
         pub_millis, scraped_at, CAST(scraped_at AS TIMESTAMP) AS scraped_ts,
         CAST(hour(CAST(scraped_at AS TIMESTAMP)) // 6 AS INTEGER) AS hour_block,
         CAST(trunc(latitude * 100) AS INTEGER) AS lat_grid,
         CAST(trunc(longitude * 100) AS INTEGER) AS lon_grid
  FROM latest
  WHERE regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?'))
SELECT * FROM norm
QUALIFY row_number() OVER (PARTITION BY type, street, lat_grid, lon_grid, hour_block
        ORDER BY pub_millis DESC, scraped_at DESC, uuid) = 1
