-- Jams on the map per city and clock hour, each as last seen in that hour.
WITH seen AS (
  SELECT *, date_trunc('hour', CAST(scraped_at AS TIMESTAMP)) AS hour
  FROM (<<valid_jams>>)
  WHERE regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')),
last AS (
  SELECT * FROM seen
  QUALIFY row_number() OVER (PARTITION BY uuid, hour ORDER BY CAST(scraped_at AS TIMESTAMP) DESC, pub_millis DESC, scraped_at DESC,
          severity, country, length, speed, city, street, type, longitude, latitude) = 1)
SELECT lower(city) AS city, hour, count(*) AS jams, CAST(sum(length) AS BIGINT) AS total_length, avg(speed) AS mean_speed
FROM last GROUP BY lower(city), hour
