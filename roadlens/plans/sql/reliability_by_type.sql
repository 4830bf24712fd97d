-- Per lowercased alert type among validated sightings: sightings, rated sightings, mean, lowest and highest reliability.
SELECT lower(a.type) AS type_key, count(*) AS sightings, count(a.reliability) AS rated,
       avg(a.reliability) AS mean_reliability, min(a.reliability) AS min_reliability, max(a.reliability) AS max_reliability
FROM alerts_landed a
WHERE uuid IS NOT NULL AND uuid <> '' AND country IS NOT NULL AND country <> ''
  AND city IS NOT NULL AND city <> '' AND street IS NOT NULL AND street <> ''
  AND type IS NOT NULL AND type <> '' AND subtype IS NOT NULL AND subtype <> ''
  AND location.x IS NOT NULL AND NOT isnan(location.x) AND location.x BETWEEN -180 AND 180
  AND location.y IS NOT NULL AND NOT isnan(location.y) AND location.y BETWEEN -90 AND 90
  AND pub_millis IS NOT NULL AND scraped_at IS NOT NULL
GROUP BY lower(a.type)
