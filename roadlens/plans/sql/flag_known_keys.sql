-- Each request flagged when its uuid is a stored alert or jam key.
SELECT r.request_id, r.uuid,
       r.uuid IN (SELECT uuid FROM alerts_landed WHERE uuid IS NOT NULL UNION SELECT uuid FROM jams_landed WHERE uuid IS NOT NULL) IS TRUE AS known
FROM (<<requests>>) r
