-- Accidents in and around each map cell against their mean and deviation over the whole map.
WITH acc AS (
  SELECT CAST(trunc(latitude * 100) AS INTEGER) AS lat, CAST(trunc(longitude * 100) AS INTEGER) AS lon
  FROM (<<clean_alerts_per_day>>) c WHERE type = 'accident' AND EXISTS (
    SELECT 1 FROM zones z WHERE c.latitude BETWEEN z.south AND z.north AND c.longitude BETWEEN z.west AND z.east)),
edge AS (SELECT CAST(trunc(min(south) * 100) AS INTEGER) AS s, CAST(trunc(max(north) * 100) AS INTEGER) AS n,
                CAST(trunc(min(west) * 100) AS INTEGER) AS w, CAST(trunc(max(east) * 100) AS INTEGER) AS e FROM zones),
map AS (
  SELECT la.lat, lo.lon, count(acc.lat) AS x
  FROM (SELECT unnest(range(s, n + 1)) AS lat FROM edge) la CROSS JOIN (SELECT unnest(range(w, e + 1)) AS lon FROM edge) lo
  LEFT JOIN acc ON acc.lat = la.lat AND acc.lon = lo.lon GROUP BY la.lat, lo.lon),
whole AS (SELECT avg(x) AS m, stddev_pop(x) AS s, count(*) AS n FROM map),
near AS (
  SELECT a.lat, a.lon, any_value(a.x) AS x, sum(b.x) AS nearby, count(*) AS w
  FROM map a JOIN (SELECT lat + dy AS at_lat, lon + dx AS at_lon, x FROM map, (SELECT unnest([-1, 0, 1]) AS dy), (SELECT unnest([-1, 0, 1]) AS dx)) b
    ON b.at_lat = a.lat AND b.at_lon = a.lon
  GROUP BY a.lat, a.lon)
SELECT CAST(lat AS INTEGER) AS lat_grid, CAST(lon AS INTEGER) AS lon_grid, x AS accidents, CAST(nearby AS BIGINT) AS nearby,
       CASE WHEN s > 0 AND n > w THEN (nearby - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS z_score
FROM near, whole WHERE nearby > 0
