-- Landed alert rows of the feed: typed fields, NULL for a missing key or a wrong JSON type.
SELECT
  CASE WHEN json_type(el, '$.uuid') = 'VARCHAR' THEN json_extract_string(el, '$.uuid') END AS uuid,
  CASE WHEN json_type(el, '$.country') = 'VARCHAR' THEN json_extract_string(el, '$.country') END AS country,
  CASE WHEN json_type(el, '$.city') = 'VARCHAR' THEN json_extract_string(el, '$.city') END AS city,
  CASE WHEN json_type(el, '$.street') = 'VARCHAR' THEN json_extract_string(el, '$.street') END AS street,
  CASE WHEN json_type(el, '$.type') = 'VARCHAR' THEN json_extract_string(el, '$.type') END AS type,
  CASE WHEN json_type(el, '$.subtype') = 'VARCHAR' THEN json_extract_string(el, '$.subtype') END AS subtype,
  CASE WHEN json_type(el, '$.location') = 'OBJECT' THEN struct_pack(
    x := CASE WHEN json_type(el, '$.location.x') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(el, '$.location.x') AS DOUBLE) END,
    y := CASE WHEN json_type(el, '$.location.y') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(el, '$.location.y') AS DOUBLE) END) END AS location,
  CASE WHEN json_type(el, '$.pubMillis') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(el, '$.pubMillis') AS BIGINT) END AS pub_millis,
  CASE WHEN json_type(el, '$.reliability') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(el, '$.reliability') AS INTEGER) END AS reliability,
  zone, scraped_at
FROM (<<feed_alert_elements>>)
