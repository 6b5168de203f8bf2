WITH r0 AS (SELECT DISTINCT * FROM requests WHERE kind = 'onboard'),
c AS (SELECT r0.*, CASE WHEN name IS NULL OR rtrim(name) = '' OR city IS NULL OR rtrim(city) = '' OR nullif(trim(zip), '') IS NULL THEN 'NOT_NULL'
       WHEN length(rtrim(name)) > 50 OR length(rtrim(city)) > 50
         OR NOT regexp_full_match(trim(zip), '[0-9]+') OR TRY_CAST(trim(zip) AS INTEGER) IS NULL THEN 'DOMAIN'
       ELSE 'OK' END AS client_status FROM r0),
cn AS (SELECT request_id, row_number() OVER (ORDER BY request_id) - 1 AS k FROM c WHERE client_status = 'OK'),
s AS (
  SELECT r.request_id, r.client_status,
    CASE WHEN r.client_status = 'OK' THEN (SELECT greatest(150, coalesce(max(c_id) + 1, 150)) FROM policyholders) + cn.k END AS c_id,
    CASE WHEN r.client_status <> 'OK' THEN 'NO_CLIENT' ELSE
    CASE
      WHEN NOT (true) THEN 'UNKNOWN_CLIENT'
      WHEN NOT coalesce(upper(rtrim(r.type)) IN (SELECT upper(rtrim(type)) FROM policy_catalog), false) THEN 'TYPE_NOT_OFFERED'
      WHEN NOT coalesce(upper(rtrim(r.city)) IN (SELECT upper(rtrim(a_city)) FROM agents), false) THEN 'NO_AGENT_IN_CITY'
      WHEN a.a_id IS NULL OR upper(rtrim(a.a_city)) <> upper(rtrim(r.city)) THEN 'AGENT_NOT_IN_CITY'
      WHEN p.policy_id IS NULL OR upper(rtrim(p.type)) <> upper(rtrim(r.type)) THEN 'POLICY_NOT_OF_TYPE'
      WHEN CASE WHEN regexp_full_match(nullif(trim(r.amount), ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(nullif(trim(r.amount), '') AS DECIMAL(12,2)) END IS NULL OR abs(CASE WHEN regexp_full_match(nullif(trim(r.amount), ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(nullif(trim(r.amount), '') AS DECIMAL(12,2)) END) > 9999.99 THEN 'BAD_AMOUNT'
      ELSE 'OK' END END AS purchase_status
  FROM c r
  LEFT JOIN cn USING (request_id)
  LEFT JOIN agents a ON a.a_id = r.agent_id
  LEFT JOIN policy_catalog p ON p.policy_id = r.policy_id),
pn AS (SELECT request_id, row_number() OVER (ORDER BY request_id) - 1 AS k FROM s WHERE purchase_status = 'OK')
SELECT s.request_id, s.client_status, s.c_id, s.purchase_status,
  CASE WHEN s.purchase_status = 'OK' THEN (SELECT greatest(450, coalesce(max(purchase_id) + 1, 450)) FROM policies_sold) + pn.k END AS purchase_id
FROM s LEFT JOIN pn USING (request_id)
