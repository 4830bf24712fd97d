-- Alert elements of every status-200 reply whose body is a JSON object.
SELECT zone, scraped_at, unnest(json_extract(j, '$.alerts[*]')) AS el
FROM (SELECT zone, scraped_at, try_cast(body AS JSON) AS j FROM feed_payloads WHERE status = 200)
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.alerts') = 'ARRAY'
