-- Hits, misses and rounded hit percentage per cache policy and size.
SELECT policy, size_mb, count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE NOT hit) AS misses,
       round(100 * count(*) FILTER (WHERE hit) / count(*), 2) AS hit_pct
FROM (<<requests>>) WHERE hit IS NOT NULL GROUP BY policy, size_mb
