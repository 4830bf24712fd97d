-- Newest valid version of each alert uuid.
SELECT * FROM (<<valid_alerts>>)
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY pub_millis DESC, scraped_at DESC,
        country, city, street, type, subtype, longitude, latitude) = 1
