-- Per run: configuration, counts and unrounded hit percentage.
SELECT run_id, max(workload) AS workload, max(policy) AS policy, max(size_mb) AS size_mb,
       count(*) AS requests, count(*) FILTER (WHERE hit IS NULL) AS failed,
       count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE NOT hit) AS misses,
       CASE WHEN count(hit) > 0 THEN 100 * count(*) FILTER (WHERE hit) / count(hit) END AS hit_pct
FROM (<<requests>>) GROUP BY run_id
