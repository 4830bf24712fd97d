-- Clean incidents per city.
SELECT city, count(*) AS n FROM (<<clean_alerts>>) GROUP BY city
