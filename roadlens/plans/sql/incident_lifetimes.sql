-- Per alert uuid among validated sightings: first and last well-formed scrape time, seconds between, sightings, boxes, versions.
WITH v AS (
  SELECT a.uuid, a.zone, a.pub_millis,
         CASE WHEN regexp_full_match(a.scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN try_cast(a.scraped_at AS TIMESTAMP) END AS ts
  FROM alerts_landed a
  WHERE uuid IS NOT NULL AND uuid <> '' AND country IS NOT NULL AND country <> ''
    AND city IS NOT NULL AND city <> '' AND street IS NOT NULL AND street <> ''
    AND type IS NOT NULL AND type <> '' AND subtype IS NOT NULL AND subtype <> ''
    AND location.x IS NOT NULL AND NOT isnan(location.x) AND location.x BETWEEN -180 AND 180
    AND location.y IS NOT NULL AND NOT isnan(location.y) AND location.y BETWEEN -90 AND 90
    AND pub_millis IS NOT NULL AND scraped_at IS NOT NULL)
SELECT uuid, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS sightings,
       count(DISTINCT zone) AS boxes, count(DISTINCT pub_millis) AS versions,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS lifetime_s
FROM v GROUP BY uuid
