-- Landed alerts flattened: location.x is longitude, location.y latitude.
SELECT uuid, country, city, street, type, subtype, location.x AS longitude, location.y AS latitude, pub_millis, scraped_at
FROM alerts_landed
