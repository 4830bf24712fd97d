-- Per export file: kind, size, data rows, header width and header check.
WITH per_file AS (
  SELECT file_name, CAST(sum(strlen(line) + 1) AS BIGINT) AS size_bytes, CAST(count(*) - 1 AS BIGINT) AS data_rows,
         arg_min(line, line_no) AS header
  FROM export_lines GROUP BY file_name),
named AS (
  SELECT *, CASE WHEN starts_with(file_name, 'alerts_export_') THEN 'alerts'
                 WHEN starts_with(file_name, 'jams_export_') THEN 'jams' END AS kind,
         string_split(CASE WHEN starts_with(replace(header, '**', ''), chr(65279)) THEN substr(replace(header, '**', ''), 2)
                           ELSE replace(header, '**', '') END, ',') AS names
  FROM per_file)
SELECT file_name, kind, size_bytes, data_rows, CAST(len(string_split(header, ',')) AS INTEGER) AS header_columns,
       coalesce(CASE kind
         WHEN 'alerts' THEN names = ['uuid', 'country', 'city', 'street', 'type', 'subtype', 'location.x', 'location.y', 'pubMillis', 'scraped_at']
         WHEN 'jams' THEN names = ['uuid', 'severity', 'country', 'length', 'speed', 'city', 'street', 'type', 'line.0.x', 'line.0.y', 'pubMillis', 'scraped_at']
       END, false) AS header_ok
FROM named
