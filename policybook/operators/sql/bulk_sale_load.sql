WITH t AS (SELECT request_id,
  CASE WHEN regexp_full_match(nullif(trim(purchase_id), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(purchase_id), '') AS BIGINT) END AS purchase_id, CASE WHEN regexp_full_match(nullif(trim(agent_id), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(agent_id), '') AS BIGINT) END AS agent_id, CASE WHEN regexp_full_match(nullif(trim(client_id), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(client_id), '') AS BIGINT) END AS client_id,
  CASE WHEN regexp_full_match(nullif(trim(policy_id), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(policy_id), '') AS BIGINT) END AS policy_id, CASE WHEN regexp_full_match(nullif(trim(date_purchased), ''), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(nullif(trim(date_purchased), '') AS DATE) END AS date_purchased, CASE WHEN regexp_full_match(nullif(trim(amount), ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(nullif(trim(amount), '') AS DECIMAL(12,2)) END AS amount,
  source_file, received_at
FROM (SELECT DISTINCT * FROM sale_intake)),
v AS (
  SELECT t.request_id, t.purchase_id, t.source_file,
    CASE
      WHEN nullif(trim(r.purchase_id), '') IS NULL OR nullif(trim(r.date_purchased), '') IS NULL OR nullif(trim(r.amount), '') IS NULL THEN 'NOT_NULL'
      WHEN (nullif(trim(r.purchase_id), '') IS NOT NULL AND t.purchase_id IS NULL)
        OR (nullif(trim(r.agent_id), '') IS NOT NULL AND t.agent_id IS NULL)
        OR (nullif(trim(r.client_id), '') IS NOT NULL AND t.client_id IS NULL)
        OR (nullif(trim(r.policy_id), '') IS NOT NULL AND t.policy_id IS NULL)
        OR (nullif(trim(r.date_purchased), '') IS NOT NULL AND t.date_purchased IS NULL)
        OR t.amount IS NULL OR abs(t.amount) > 9999.99 THEN 'DOMAIN'
      WHEN (t.agent_id IS NOT NULL AND t.agent_id NOT IN (SELECT a_id FROM agents))
        OR (t.client_id IS NOT NULL AND t.client_id NOT IN (SELECT c_id FROM policyholders))
        OR (t.policy_id IS NOT NULL AND t.policy_id NOT IN (SELECT policy_id FROM policy_catalog)) THEN 'FOREIGN_KEY'
      WHEN t.purchase_id IN (SELECT purchase_id FROM policies_sold) THEN 'PRIMARY_KEY'
    END AS pre
  FROM t JOIN (SELECT DISTINCT * FROM sale_intake) r USING (request_id)),
w AS (SELECT purchase_id, min(request_id) AS first FROM v WHERE pre IS NULL GROUP BY purchase_id),
judged AS (
  SELECT v.request_id, v.purchase_id, v.source_file,
    CASE WHEN pre IS NOT NULL THEN pre WHEN v.request_id = w.first THEN 'ACCEPTED' ELSE 'PRIMARY_KEY' END AS status
  FROM v LEFT JOIN w USING (purchase_id))
SELECT request_id, purchase_id, status FROM judged
