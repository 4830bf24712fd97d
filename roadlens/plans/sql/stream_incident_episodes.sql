-- Sightings of each alert, split where it was not seen for more than 5,000 seconds.
WITH seen AS (
  SELECT uuid, CAST(scraped_at AS TIMESTAMP) AS seen, zone
  FROM (SELECT *, location.x AS longitude, location.y AS latitude FROM alerts_landed)
  WHERE uuid <> '' AND country <> '' AND city <> '' AND street <> '' AND type <> '' AND subtype <> ''
    AND NOT isnan(longitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude) AND latitude BETWEEN -90 AND 90
    AND pub_millis IS NOT NULL
    AND regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')),
apart AS (SELECT *, seen - lag(seen) OVER (PARTITION BY uuid ORDER BY seen) > INTERVAL 5000 SECOND AS back FROM seen),
numbered AS (SELECT *, 1 + count(*) FILTER (back) OVER (PARTITION BY uuid ORDER BY seen) AS episode FROM apart)
SELECT uuid, CAST(episode AS INTEGER) AS episode, min(seen) AS first_seen, max(seen) AS last_seen,
       count(DISTINCT seen) AS sightings, count(DISTINCT zone) AS zones
FROM numbered GROUP BY uuid, episode
