-- Dates on which the newest valid version of an alert first appears or differs from that of its date before.
WITH v AS (
  SELECT *, CAST(CAST(scraped_at AS TIMESTAMP) AS DATE) AS d FROM (<<valid_alerts>>)
  WHERE regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')),
state AS (
  SELECT days.d AS change_date, v.* EXCLUDE (d) FROM (SELECT DISTINCT uuid, d FROM v) days JOIN v ON v.uuid = days.uuid AND v.d <= days.d
  QUALIFY row_number() OVER (PARTITION BY v.uuid, days.d ORDER BY pub_millis DESC, scraped_at DESC,
          country, city, street, type, subtype, longitude, latitude) = 1),
compared AS (
  SELECT *, row(country, city, street, type, subtype, longitude, latitude, pub_millis) AS now,
         lag(row(country, city, street, type, subtype, longitude, latitude, pub_millis)) OVER (PARTITION BY uuid ORDER BY change_date) AS before,
         row_number() OVER (PARTITION BY uuid ORDER BY change_date) AS k
  FROM state)
SELECT uuid, change_date, CASE WHEN k = 1 THEN 'new' ELSE 'updated' END AS change, country, city, street, type, subtype, longitude, latitude, pub_millis
FROM compared WHERE k = 1 OR now <> before
