WITH asked AS (
  SELECT DISTINCT request_id, upper(rtrim(type)) AS type FROM requests WHERE kind IN ('onboard', 'purchase')),
rq AS (SELECT type, count(DISTINCT request_id) AS requests FROM asked WHERE type IS NOT NULL AND type <> '' GROUP BY type),
lk AS (SELECT upper(rtrim(type)) AS type, count(*) AS lookups FROM lookups
       WHERE type IS NOT NULL AND upper(rtrim(type)) <> '' GROUP BY 1)
SELECT coalesce(rq.type, lk.type) AS type, coalesce(requests, 0) AS requests, coalesce(lookups, 0) AS lookups
FROM rq FULL OUTER JOIN lk ON rq.type = lk.type
WHERE coalesce(rq.type, lk.type) NOT IN (SELECT upper(rtrim(type)) FROM policy_catalog)
