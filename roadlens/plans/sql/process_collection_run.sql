-- The six reports when the feed's alerts and jams lie among the landed ones.
WITH more_alerts AS (SELECT * FROM alerts_landed UNION ALL BY NAME <<land_feed_payloads>>),
more_jams AS (SELECT * EXCLUDE (delay_s) FROM jams_landed UNION ALL BY NAME <<parse_feed_jams>>),
alerts_landed AS (SELECT * FROM more_alerts),
jams_landed AS (SELECT * FROM more_jams)
SELECT * FROM (<<traffic_reports>>)
