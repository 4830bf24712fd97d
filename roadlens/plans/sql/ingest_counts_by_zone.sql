-- Alert and jam elements received per box (all boxes) and overall (NULL zone).
WITH per_payload AS (
  SELECT zone,
         CASE WHEN ok THEN coalesce(json_array_length(j, '$.alerts'), 0) ELSE 0 END AS alerts,
         CASE WHEN ok THEN coalesce(json_array_length(j, '$.jams'), 0) ELSE 0 END AS jams
  FROM (SELECT zone, j, status = 200 AND json_type(j) = 'OBJECT' AS ok
        FROM (SELECT zone, status, try_cast(body AS JSON) AS j FROM feed_payloads))),
per_zone AS (
  SELECT z.zone, CAST(coalesce(sum(p.alerts), 0) AS BIGINT) AS alerts, CAST(coalesce(sum(p.jams), 0) AS BIGINT) AS jams
  FROM zones z LEFT JOIN per_payload p ON p.zone = z.zone GROUP BY z.zone
  UNION ALL
  SELECT NULL, CAST(coalesce(sum(alerts), 0) AS BIGINT), CAST(coalesce(sum(jams), 0) AS BIGINT) FROM per_payload)
SELECT zone, alerts, jams, alerts + jams AS total FROM per_zone
