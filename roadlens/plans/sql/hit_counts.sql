-- Requests per hit value, failed requests left out.
SELECT hit, count(*) AS n FROM (<<requests>>) WHERE hit IS NOT NULL GROUP BY hit
