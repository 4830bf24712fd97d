-- Per collection box and six-hour block: validated jam sightings with a known delay, total and mean delay.
WITH v AS (
  SELECT j.zone, j.delay_s, j.scraped_at
  FROM jams_landed j
  WHERE uuid IS NOT NULL AND uuid <> '' AND country IS NOT NULL AND country <> ''
    AND city IS NOT NULL AND city <> '' AND street IS NOT NULL AND street <> ''
    AND type IS NOT NULL AND type <> ''
    AND len(line) > 0 AND line[1].x IS NOT NULL AND NOT isnan(line[1].x) AND line[1].x BETWEEN -180 AND 180
    AND line[1].y IS NOT NULL AND NOT isnan(line[1].y) AND line[1].y BETWEEN -90 AND 90
    AND pub_millis IS NOT NULL AND scraped_at IS NOT NULL
    AND severity IS NOT NULL AND severity <> 0 AND length IS NOT NULL AND length <> 0
    AND speed IS NOT NULL AND NOT isnan(speed) AND speed > 0
    AND delay_s >= 0
    AND regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
    AND try_cast(scraped_at AS TIMESTAMP) IS NOT NULL)
SELECT zone, CAST(hour(CAST(scraped_at AS TIMESTAMP)) // 6 AS INTEGER) AS hour_block,
       count(*) AS sightings, CAST(sum(delay_s) AS BIGINT) AS total_delay_s, avg(delay_s) AS mean_delay_s
FROM v GROUP BY ALL
