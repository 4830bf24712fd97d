-- Each request flagged when an earlier request of its run asked for the same uuid.
SELECT request_id, run_id, uuid,
       uuid IS NOT NULL AND row_number() OVER (PARTITION BY run_id, uuid ORDER BY sent_at, request_id) > 1 AS repeat
FROM (<<requests>>)
