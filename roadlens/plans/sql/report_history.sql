-- The six reports over the rows scraped up to the end of each date.
WITH a AS (SELECT *, CAST(TRY_CAST(scraped_at AS TIMESTAMP) AS DATE) AS d FROM (<<flat_alerts>>)
  WHERE regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')),
j AS (SELECT *, CAST(TRY_CAST(scraped_at AS TIMESTAMP) AS DATE) AS d FROM (<<flat_jams>>)
  WHERE regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')),
days AS (SELECT d AS as_of FROM a WHERE d IS NOT NULL UNION SELECT d FROM j WHERE d IS NOT NULL),
latest_a AS (
  SELECT as_of, v.* FROM days JOIN (SELECT DISTINCT a.* FROM a SEMI JOIN (<<valid_alerts>>) v USING (uuid, country, city, street, type, subtype,
    longitude, latitude, pub_millis, scraped_at)) v ON v.d <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, uuid ORDER BY pub_millis DESC, scraped_at DESC,
          country, city, street, type, subtype, longitude, latitude) = 1),
latest_j AS (
  SELECT as_of, v.* FROM days JOIN (SELECT DISTINCT j.* FROM j SEMI JOIN (<<valid_jams>>) v USING (uuid, severity, country, length, speed, city, street, type,
    longitude, latitude, pub_millis, scraped_at)) v ON v.d <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, uuid ORDER BY pub_millis DESC, scraped_at DESC,
          severity, country, length, speed, city, street, type, longitude, latitude) = 1),
ca AS (
  SELECT as_of, lower(city) AS city, lower(street) AS street, lower(type) AS type,
         CAST(hour(CAST(scraped_at AS TIMESTAMP)) // 3 AS INTEGER) AS hour_block
  FROM latest_a
  QUALIFY row_number() OVER (PARTITION BY as_of, lower(type), trunc(latitude * 1000), trunc(longitude * 1000), hour(CAST(scraped_at AS TIMESTAMP)) // 3
          ORDER BY pub_millis DESC, scraped_at DESC, uuid) = 1),
cj AS (
  SELECT as_of, lower(city) AS city, length FROM latest_j
  QUALIFY row_number() OVER (PARTITION BY as_of, lower(type), lower(street), trunc(latitude * 100), trunc(longitude * 100),
          hour(CAST(scraped_at AS TIMESTAMP)) // 6 ORDER BY pub_millis DESC, scraped_at DESC, uuid) = 1)
SELECT as_of, 'city_type' AS report, city, type, NULL::VARCHAR AS street, NULL::INTEGER AS hour_block, count(*) AS n, NULL::BIGINT AS total_length
FROM ca GROUP BY as_of, city, type
UNION ALL SELECT as_of, 'hour_block', NULL, NULL, NULL, hour_block, count(*), NULL FROM ca GROUP BY as_of, hour_block
UNION ALL SELECT as_of, 'city', city, NULL, NULL, NULL, count(*), NULL FROM ca GROUP BY as_of, city
UNION ALL SELECT as_of, 'accidents', city, NULL, NULL, NULL, count(*), NULL FROM ca WHERE type = 'accident' GROUP BY as_of, city
UNION ALL SELECT as_of, 'street', NULL, NULL, street, NULL, count(*), NULL FROM ca GROUP BY as_of, street
UNION ALL SELECT as_of, 'jams', city, NULL, NULL, NULL, count(*), CAST(sum(length) AS BIGINT) FROM cj GROUP BY as_of, city
