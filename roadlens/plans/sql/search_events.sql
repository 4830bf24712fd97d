-- Alerts with the street word 'pasaje', type hazard or accident, published in the search week.
SELECT uuid, country, city, street, type, subtype, location.x AS longitude, location.y AS latitude, pub_millis, scraped_at
FROM alerts_landed
WHERE regexp_matches(lower(street), '(^|[^\p{L}\p{Nd}])pasaje($|[^\p{L}\p{Nd}])')
  AND lower(trim(type, E' \t\n\r\x0b\x0c')) IN ('hazard', 'accident')
  AND pub_millis >= 1772928000000 AND pub_millis < 1773532800000
