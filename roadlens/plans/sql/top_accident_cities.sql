-- Cities ranked by clean accident incidents, most first, ties by city.
SELECT CAST(row_number() OVER (ORDER BY n DESC, city) AS INTEGER) AS rank, city, n FROM (<<accidents_by_city>>)
