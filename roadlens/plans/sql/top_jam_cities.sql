-- Cities ranked by total clean jam length, longest first, ties by city.
SELECT CAST(row_number() OVER (ORDER BY total_length DESC, city) AS INTEGER) AS rank, city, total_length, n FROM (<<jams_by_city>>)
