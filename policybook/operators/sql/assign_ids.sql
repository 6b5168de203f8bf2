WITH r AS (SELECT DISTINCT * FROM requests WHERE kind = 'add_client'),
s AS (SELECT request_id, CASE WHEN name IS NULL OR rtrim(name) = '' OR city IS NULL OR rtrim(city) = '' OR nullif(trim(zip), '') IS NULL THEN 'NOT_NULL'
       WHEN length(rtrim(name)) > 50 OR length(rtrim(city)) > 50
         OR NOT regexp_full_match(trim(zip), '[0-9]+') OR TRY_CAST(trim(zip) AS INTEGER) IS NULL THEN 'DOMAIN'
       ELSE 'OK' END AS status FROM r)
SELECT request_id,
  (SELECT greatest(150, coalesce(max(c_id) + 1, 150)) FROM policyholders)
  + (SELECT count(*) FROM s AS e WHERE e.status = 'OK' AND e.request_id < s.request_id) AS c_id
FROM s WHERE status = 'OK'
