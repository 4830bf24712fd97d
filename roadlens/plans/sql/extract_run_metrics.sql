-- Hits, misses and hit ratio from the first line carrying each label in a run's log.
WITH firsts AS (
  SELECT run_id,
         arg_min(line, line_no) FILTER (WHERE contains(line, 'Hits: ')) AS h,
         arg_min(line, line_no) FILTER (WHERE contains(line, 'Misses: ')) AS m,
         arg_min(line, line_no) FILTER (WHERE contains(line, 'Hit ratio: ')) AS r
  FROM run_logs GROUP BY run_id),
vals AS (
  SELECT run_id,
         trim(replace(string_split(h, 'Hits: ')[-1], '%', '')) AS h,
         trim(replace(string_split(m, 'Misses: ')[-1], '%', '')) AS m,
         trim(replace(string_split(r, 'Hit ratio: ')[-1], '%', '')) AS r
  FROM firsts)
SELECT run_id,
       CASE WHEN regexp_full_match(h, '[+-]?[0-9]+') THEN try_cast(h AS BIGINT) END AS hits,
       CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN try_cast(m AS BIGINT) END AS misses,
       CASE WHEN regexp_full_match(r, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(r AS DOUBLE) END AS hit_pct
FROM vals
