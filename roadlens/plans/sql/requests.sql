-- The request log with each request once.
SELECT DISTINCT * FROM lookup_requests
