-- Total length and number of clean jams per box containing the jam's first vertex.
SELECT z.zone, CAST(sum(c.length) AS BIGINT) AS total_length, count(*) AS n
FROM (<<clean_jams>>) c JOIN zones z
  ON c.latitude BETWEEN z.south AND z.north AND c.longitude BETWEEN z.west AND z.east
GROUP BY z.zone
