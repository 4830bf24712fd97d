-- Clean incidents per street.
SELECT street, count(*) AS n FROM (<<clean_alerts>>) GROUP BY street
