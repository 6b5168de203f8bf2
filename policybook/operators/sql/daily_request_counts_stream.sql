SELECT CAST(timezone('UTC', issued_at) AS DATE) AS day, kind, count(DISTINCT request_id) AS requests
FROM requests
GROUP BY 1, 2
