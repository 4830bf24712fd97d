-- The flat alert export, as read back from its CSV files.
SELECT uuid, country, city, street, type, subtype, location.x AS longitude, location.y AS latitude, pub_millis, scraped_at
FROM alerts_landed
