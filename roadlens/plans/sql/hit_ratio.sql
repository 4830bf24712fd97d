-- Requests with an outcome and the unrounded hit percentage.
SELECT count(hit) AS total,
       CASE WHEN count(hit) > 0 THEN 100 * count(*) FILTER (WHERE hit) / count(hit) END AS hit_pct
FROM (<<requests>>)
