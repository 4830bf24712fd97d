-- Each request replayed per run against an unbounded cache whose entries expire 5000 s after filling.
WITH RECURSIVE
reqs AS (SELECT DISTINCT * FROM lookup_requests),
act AS (SELECT run_id, uuid, sent_at, request_id FROM reqs WHERE hit IS NOT NULL AND uuid IS NOT NULL),
fills(run_id, uuid, sent_at, request_id) AS (
  SELECT run_id, uuid, arg_min(sent_at, (sent_at, request_id)), arg_min(request_id, (sent_at, request_id))
  FROM act GROUP BY run_id, uuid
  UNION ALL
  SELECT f.run_id, f.uuid, n.sent_at, n.request_id
  FROM fills f, LATERAL (
    SELECT a.sent_at, a.request_id FROM act a
    WHERE a.run_id = f.run_id AND a.uuid = f.uuid AND a.sent_at >= f.sent_at + INTERVAL 5000 SECOND
    ORDER BY a.sent_at, a.request_id LIMIT 1) n)
SELECT r.request_id, r.run_id, r.uuid,
       CASE WHEN r.hit IS NULL THEN NULL WHEN r.uuid IS NULL THEN false
            ELSE r.request_id NOT IN (SELECT request_id FROM fills) END AS expected_hit,
       r.hit AS observed_hit
FROM reqs r
