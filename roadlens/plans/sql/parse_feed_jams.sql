-- Landed jam rows of the feed, with the polyline as an array of {x, y} doubles.
SELECT
  CASE WHEN json_type(el, '$.uuid') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN json_extract_string(el, '$.uuid') END AS uuid,
  CASE WHEN json_type(el, '$.severity') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(el, '$.severity') AS INTEGER) END AS severity,
  CASE WHEN json_type(el, '$.country') = 'VARCHAR' THEN json_extract_string(el, '$.country') END AS country,
  CASE WHEN json_type(el, '$.length') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(el, '$.length') AS INTEGER) END AS length,
  CASE WHEN json_type(el, '$.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(el, '$.speed') AS DOUBLE) END AS speed,
  CASE WHEN json_type(el, '$.city') = 'VARCHAR' THEN json_extract_string(el, '$.city') END AS city,
  CASE WHEN json_type(el, '$.street') = 'VARCHAR' THEN json_extract_string(el, '$.street') END AS street,
  CASE WHEN json_type(el, '$.type') = 'VARCHAR' THEN json_extract_string(el, '$.type') END AS type,
  CASE WHEN json_type(el, '$.line') = 'ARRAY' THEN list_transform(json_extract(el, '$.line[*]'), lambda p: CASE WHEN json_type(p) = 'OBJECT' THEN struct_pack(
    x := CASE WHEN json_type(p, '$.x') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(p, '$.x') AS DOUBLE) END,
    y := CASE WHEN json_type(p, '$.y') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(p, '$.y') AS DOUBLE) END) END) END AS line,
  CASE WHEN json_type(el, '$.pubMillis') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(el, '$.pubMillis') AS BIGINT) END AS pub_millis,
  zone, scraped_at
FROM (<<feed_jam_elements>>)
