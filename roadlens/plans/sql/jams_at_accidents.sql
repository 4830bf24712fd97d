-- Jams of the same date, six-hour block and 0.01-degree cell as each accident.
SELECT a.uuid, a.city, a.street, a.scrape_date, count(j.uuid) AS jams,
       CAST(coalesce(sum(j.length), 0) AS BIGINT) AS total_length, min(j.speed) AS slowest_speed
FROM (<<clean_alerts_per_day>>) a LEFT JOIN (<<clean_jams_per_day>>) j
  ON j.scrape_date = a.scrape_date AND j.hour_block = hour(a.scraped_ts) // 6
  AND j.lat_grid = trunc(a.latitude * 100) AND j.lon_grid = trunc(a.longitude * 100)
WHERE a.type = 'accident'
GROUP BY a.uuid, a.city, a.street, a.scrape_date
