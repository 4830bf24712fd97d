-- Distinct clean incidents per city and type.
SELECT city, type, count(*) AS n FROM (<<clean_alerts>>) GROUP BY city, type
