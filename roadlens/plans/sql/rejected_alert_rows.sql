-- Landed alerts breaking at least one cleaning rule, with every broken rule in order.
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN uuid IS NULL OR uuid = '' THEN 'uuid_missing' END,
      CASE WHEN country IS NULL OR country = '' THEN 'country_missing' END,
      CASE WHEN city IS NULL OR city = '' THEN 'city_missing' END,
      CASE WHEN street IS NULL OR street = '' THEN 'street_missing' END,
      CASE WHEN type IS NULL OR type = '' THEN 'type_missing' END,
      CASE WHEN subtype IS NULL OR subtype = '' THEN 'subtype_missing' END,
      CASE WHEN longitude IS NULL OR isnan(longitude) OR longitude < -180 OR longitude > 180 THEN 'longitude_invalid' END,
      CASE WHEN latitude IS NULL OR isnan(latitude) OR latitude < -90 OR latitude > 90 THEN 'latitude_invalid' END,
      CASE WHEN pub_millis IS NULL THEN 'pub_millis_missing' END,
      CASE WHEN scraped_at IS NULL THEN 'scraped_at_missing' END,
      CASE WHEN scraped_at IS NOT NULL AND NOT regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN 'scraped_at_unparsable' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM (<<flat_alerts>>))
WHERE len(reasons) > 0
