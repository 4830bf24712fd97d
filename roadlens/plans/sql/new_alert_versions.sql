-- Feed alerts whose (uuid, pub_millis) version is not landed yet.
SELECT l.* FROM (<<land_feed_payloads>>) l
WHERE NOT EXISTS (SELECT 1 FROM alerts_landed a WHERE a.uuid = l.uuid AND a.pub_millis = l.pub_millis)
