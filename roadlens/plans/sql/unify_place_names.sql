-- Spellings of cities and streets with one name per place.
WITH given AS (
  SELECT 'city' AS field, city AS spelling FROM alerts_landed UNION ALL SELECT 'city', city FROM jams_landed
  UNION ALL SELECT 'street', street FROM alerts_landed UNION ALL SELECT 'street', street FROM jams_landed),
s AS (
  SELECT field, spelling, count(*) AS n, regexp_replace(nfc_normalize(spelling), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS tidy
  FROM given WHERE spelling IS NOT NULL GROUP BY field, spelling),
usual AS (
  SELECT field, lower(tidy) AS place, tidy FROM s GROUP BY field, lower(tidy), tidy
  QUALIFY row_number() OVER (PARTITION BY field, lower(tidy) ORDER BY sum(n) DESC, tidy) = 1),
box AS (
  SELECT lower(regexp_replace(nfc_normalize(zone), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS place, min(zone) AS zone FROM zones GROUP BY 1)
SELECT s.field, s.spelling, coalesce(box.zone, usual.tidy) AS name, s.n
FROM s JOIN usual ON usual.field = s.field AND usual.place = lower(s.tidy)
LEFT JOIN box ON s.field = 'city' AND box.place = lower(s.tidy)
WHERE s.tidy <> ''
