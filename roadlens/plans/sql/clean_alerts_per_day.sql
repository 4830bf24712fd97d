-- Clean alerts merged only within one scrape date.
WITH valid AS (<<valid_alerts>>),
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
         CAST(trunc(longitude * 1000) AS INTEGER) AS lon_grid,
         CAST(CAST(scraped_at AS TIMESTAMP) AS DATE) AS scrape_date
  FROM latest
  WHERE regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?'))
SELECT * FROM norm
QUALIFY row_number() OVER (PARTITION BY type, lat_grid, lon_grid, hour_block, scrape_date
        ORDER BY pub_millis DESC, scraped_at DESC, uuid) = 1
