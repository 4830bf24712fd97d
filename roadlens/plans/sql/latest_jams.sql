-- Newest valid version of each jam uuid.
SELECT * FROM (<<valid_jams>>)
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY pub_millis DESC, scraped_at DESC,
        severity, country, length, speed, city, street, type, longitude, latitude) = 1
