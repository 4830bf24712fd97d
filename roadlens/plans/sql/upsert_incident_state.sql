-- Current state after merging the feed's alerts into the landed ones.
WITH u AS (
  SELECT * FROM (<<flat_alerts>>)
  UNION ALL
  SELECT uuid, country, city, street, type, subtype, location.x, location.y, pub_millis, scraped_at FROM (<<land_feed_payloads>>)),
valid AS (
  SELECT * FROM u
  WHERE uuid IS NOT NULL AND uuid <> '' AND country IS NOT NULL AND country <> ''
    AND city IS NOT NULL AND city <> '' AND street IS NOT NULL AND street <> ''
    AND type IS NOT NULL AND type <> '' AND subtype IS NOT NULL AND subtype <> ''
    AND longitude IS NOT NULL AND NOT isnan(longitude) AND longitude BETWEEN -180 AND 180
    AND latitude IS NOT NULL AND NOT isnan(latitude) AND latitude BETWEEN -90 AND 90
    AND pub_millis IS NOT NULL AND scraped_at IS NOT NULL)
SELECT * FROM valid
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY pub_millis DESC, scraped_at DESC,
        country, city, street, type, subtype, longitude, latitude) = 1
