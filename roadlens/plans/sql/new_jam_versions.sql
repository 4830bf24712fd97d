-- Feed jams whose (uuid, pub_millis) version is not landed yet.
SELECT l.* FROM (<<parse_feed_jams>>) l
WHERE NOT EXISTS (SELECT 1 FROM jams_landed a WHERE a.uuid = l.uuid AND a.pub_millis = l.pub_millis)
