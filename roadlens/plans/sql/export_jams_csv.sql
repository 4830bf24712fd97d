-- The flat jam export, as read back from its CSV files.
SELECT uuid, severity, country, length, speed, city, street, type,
       CASE WHEN len(line) > 0 THEN line[1].x END AS longitude,
       CASE WHEN len(line) > 0 THEN line[1].y END AS latitude,
       pub_millis, scraped_at
FROM jams_landed
