WITH r0 AS (SELECT DISTINCT * FROM requests WHERE kind = 'purchase'),
s AS (
  SELECT r.request_id, CASE WHEN regexp_full_match(nullif(trim(r.amount), ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(nullif(trim(r.amount), '') AS DECIMAL(12,2)) END AS amt,
    CASE
      WHEN NOT (c.c_id IS NOT NULL) THEN 'UNKNOWN_CLIENT'
      WHEN NOT coalesce(upper(rtrim(r.type)) IN (SELECT upper(rtrim(type)) FROM policy_catalog), false) THEN 'TYPE_NOT_OFFERED'
      WHEN NOT coalesce(upper(rtrim(c.c_city)) IN (SELECT upper(rtrim(a_city)) FROM agents), false) THEN 'NO_AGENT_IN_CITY'
      WHEN a.a_id IS NULL OR upper(rtrim(a.a_city)) <> upper(rtrim(c.c_city)) THEN 'AGENT_NOT_IN_CITY'
      WHEN p.policy_id IS NULL OR upper(rtrim(p.type)) <> upper(rtrim(r.type)) THEN 'POLICY_NOT_OF_TYPE'
      WHEN CASE WHEN regexp_full_match(nullif(trim(r.amount), ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(nullif(trim(r.amount), '') AS DECIMAL(12,2)) END IS NULL OR abs(CASE WHEN regexp_full_match(nullif(trim(r.amount), ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(nullif(trim(r.amount), '') AS DECIMAL(12,2)) END) > 9999.99 THEN 'BAD_AMOUNT'
      ELSE 'OK' END AS status
  FROM r0 r
  LEFT JOIN policyholders c ON c.c_id = r.client_id
  LEFT JOIN agents a ON a.a_id = r.agent_id
  LEFT JOIN policy_catalog p ON p.policy_id = r.policy_id),
n AS (SELECT request_id, row_number() OVER (ORDER BY request_id) - 1 AS k FROM s WHERE status = 'OK')
SELECT s.request_id, s.status,
  CASE WHEN s.status = 'OK' THEN (SELECT greatest(450, coalesce(max(purchase_id) + 1, 450)) FROM policies_sold) + n.k END AS purchase_id,
  CASE WHEN s.status = 'OK' THEN amt END AS amount
FROM s LEFT JOIN n USING (request_id)
