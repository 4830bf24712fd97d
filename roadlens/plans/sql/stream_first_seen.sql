-- Requests emitted per uuid: the first, then the first at least 5000 s after the last emitted one.
WITH RECURSIVE
reqs AS (SELECT DISTINCT request_id, uuid, sent_at FROM lookup_requests WHERE uuid IS NOT NULL),
emitted(uuid, sent_at, request_id) AS (
  SELECT uuid, arg_min(sent_at, (sent_at, request_id)), arg_min(request_id, (sent_at, request_id))
  FROM reqs GROUP BY uuid
  UNION ALL
  SELECT e.uuid, n.sent_at, n.request_id
  FROM emitted e, LATERAL (
    SELECT a.sent_at, a.request_id FROM reqs a
    WHERE a.uuid = e.uuid AND a.sent_at >= e.sent_at + INTERVAL 5000 SECOND
    ORDER BY a.sent_at, a.request_id LIMIT 1) n)
SELECT request_id, uuid, sent_at FROM emitted
