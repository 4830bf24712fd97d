-- Clean alerts with the scrape time as text: milliseconds (truncated) and the collector's offset.
SELECT uuid, country, city, street, type, subtype, longitude, latitude, lat_norm, lon_norm, pub_millis, scraped_at,
       strftime(scraped_ts, '%Y-%m-%dT%H:%M:%S.%g') || '-03:00' AS scraped_ts, hour_block, lat_grid, lon_grid
FROM (<<clean_alerts>>)
