WITH r AS (SELECT DISTINCT * FROM requests WHERE kind = 'add_agent'),
s AS (SELECT request_id, name, city, zip, CASE WHEN name IS NULL OR rtrim(name) = '' OR city IS NULL OR rtrim(city) = '' OR nullif(trim(zip), '') IS NULL THEN 'NOT_NULL'
       WHEN length(rtrim(name)) > 50 OR length(rtrim(city)) > 50
         OR NOT regexp_full_match(trim(zip), '[0-9]+') OR TRY_CAST(trim(zip) AS INTEGER) IS NULL THEN 'DOMAIN'
       ELSE 'OK' END AS status FROM r),
n AS (SELECT request_id, row_number() OVER (ORDER BY request_id) - 1 AS k FROM s WHERE status = 'OK')
SELECT s.request_id, s.status,
  CASE WHEN s.status = 'OK' THEN (SELECT greatest(250, coalesce(max(a_id) + 1, 250)) FROM agents) + n.k END AS a_id,
  CASE WHEN s.status = 'OK' THEN upper(rtrim(name)) END AS a_name,
  CASE WHEN s.status = 'OK' THEN upper(rtrim(city)) END AS a_city,
  CASE WHEN s.status = 'OK' THEN CAST(trim(zip) AS INTEGER) END AS a_zip
FROM s LEFT JOIN n USING (request_id)
