-- Length of clean jams inside each box, by the part of their polylines there.
WITH lines AS (
  SELECT uuid, severity, country, length, speed, city, street, type,
         line[1].x AS longitude, line[1].y AS latitude, pub_millis, scraped_at, line
  FROM jams_landed WHERE len(line) > 0),
jams AS (
  SELECT c.uuid, c.length, cos(radians(c.latitude)) AS narrow,
         list_filter(l.line, lambda p: p.x IS NOT NULL AND p.y IS NOT NULL AND isfinite(p.x) AND isfinite(p.y)) AS points
  FROM (<<clean_jams>>) c JOIN (<<latest_jams>>) v USING (uuid) JOIN lines l
    ON l.uuid = v.uuid AND l.severity = v.severity AND l.country = v.country AND l.length = v.length AND l.speed = v.speed
    AND l.city = v.city AND l.street = v.street AND l.type = v.type AND l.longitude = v.longitude AND l.latitude = v.latitude
    AND l.pub_millis = v.pub_millis AND l.scraped_at = v.scraped_at
  QUALIFY row_number() OVER (PARTITION BY c.uuid ORDER BY l.line) = 1),
parts AS (
  SELECT uuid, length, narrow, points[k].x AS x, points[k].y AS y,
         coalesce(points[k + 1].x, points[k].x) - points[k].x AS dx, coalesce(points[k + 1].y, points[k].y) - points[k].y AS dy
  FROM jams, unnest(range(1, greatest(len(points), 2))) AS t(k)),
clipped AS (
  SELECT p.*, z.zone, sqrt((dx * narrow) ** 2 + dy ** 2) AS distance,
         greatest(0, CASE WHEN dx <> 0 THEN least((west - x) / dx, (east - x) / dx) WHEN x BETWEEN west AND east THEN 0 ELSE 2 END,
                  CASE WHEN dy <> 0 THEN least((south - y) / dy, (north - y) / dy) WHEN y BETWEEN south AND north THEN 0 ELSE 2 END) AS enters,
         least(1, CASE WHEN dx <> 0 THEN greatest((west - x) / dx, (east - x) / dx) WHEN x BETWEEN west AND east THEN 1 ELSE -1 END,
               CASE WHEN dy <> 0 THEN greatest((south - y) / dy, (north - y) / dy) WHEN y BETWEEN south AND north THEN 1 ELSE -1 END) AS leaves
  FROM parts p, zones z),
shares AS (
  SELECT uuid, zone, any_value(length) AS length,
         CASE WHEN sum(distance) > 0 THEN sum(distance * greatest(leaves - enters, 0)) / sum(distance) WHEN bool_or(leaves >= enters) THEN 1 ELSE 0 END AS share
  FROM clipped GROUP BY uuid, zone)
SELECT zone, count(*) AS jams, sum(length * share) AS length_inside FROM shares WHERE share > 0 GROUP BY zone
