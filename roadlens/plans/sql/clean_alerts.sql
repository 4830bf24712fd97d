-- Clean alert table: validate, newest per uuid, normalise, merge per type, cell and block.
WITH valid AS (
  SELECT uuid, country, city, street, type, subtype,
         location.x AS longitude, location.y AS latitude, pub_millis, scraped_at
  FROM alerts_landed
  WHERE uuid IS NOT NULL AND uuid <> '' AND country IS NOT NULL AND country <> ''
    AND city IS NOT NULL AND city <> '' AND street IS NOT NULL AND street <> ''
    AND type IS NOT NULL AND type <> '' AND subtype IS NOT NULL AND subtype <> ''
    AND location.x IS NOT NULL AND NOT isnan(location.x) AND location.x BETWEEN -180 AND 180
    AND location.y IS NOT NULL AND NOT isnan(location.y) AND location.y BETWEEN -90 AND 90
    AND pub_millis IS NOT NULL AND scraped_at IS NOT NULL),
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY pub_millis DESC, scraped_at DESC,
          country, city, street, type, subtype, longitude, latitude) = 1),
norm AS (
  SELECT uuid, lower(country) AS country, lower(city) AS city, lower(street) AS street,
         lower(type) AS type, lower(subtype) AS subtype, longitude, latitude,
         (latitude + 90) / 180.0 AS lat_norm, (longitude + 180) / 360.0 AS lon_norm,
         pub_millis, scraped_at, CAST(scraped_at AS TIMESTAMP) AS scraped_ts,
         CAST(hour(CAST(scraped_at AS TIMESTAMP)) // 3 AS INTEGER) AS hour_block,
         CAST(trunc(latitude * 1000) AS INTEGER) AS lat_grid,
         CAST(trunc(longitude * 1000) AS INTEGER) AS lon_grid
  FROM latest
  WHERE regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?'))
SELECT * FROM norm
QUALIFY row_number() OVER (PARTITION BY type, lat_grid, lon_grid, hour_block
        ORDER BY pub_millis DESC, scraped_at DESC, uuid) = 1
