-- Clean accident incidents per city.
SELECT city, count(*) AS n FROM (<<clean_alerts>>) WHERE type = 'accident' GROUP BY city
