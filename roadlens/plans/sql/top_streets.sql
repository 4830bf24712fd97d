-- Streets ranked by clean incidents, most first, ties by street.
SELECT CAST(row_number() OVER (ORDER BY n DESC, street) AS INTEGER) AS rank, street, n FROM (<<alerts_by_street>>)
