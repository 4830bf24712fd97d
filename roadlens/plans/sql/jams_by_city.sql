-- Total length and number of clean jams per city.
SELECT city, CAST(sum(length) AS BIGINT) AS total_length, count(*) AS n FROM (<<clean_jams>>) GROUP BY city
