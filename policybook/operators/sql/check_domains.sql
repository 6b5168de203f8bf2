WITH t AS (SELECT request_id,
  CASE WHEN regexp_full_match(nullif(trim(purchase_id), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(purchase_id), '') AS BIGINT) END AS purchase_id, CASE WHEN regexp_full_match(nullif(trim(agent_id), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(agent_id), '') AS BIGINT) END AS agent_id, CASE WHEN regexp_full_match(nullif(trim(client_id), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(client_id), '') AS BIGINT) END AS client_id,
  CASE WHEN regexp_full_match(nullif(trim(policy_id), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(policy_id), '') AS BIGINT) END AS policy_id, CASE WHEN regexp_full_match(nullif(trim(date_purchased), ''), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(nullif(trim(date_purchased), '') AS DATE) END AS date_purchased, CASE WHEN regexp_full_match(nullif(trim(amount), ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(nullif(trim(amount), '') AS DECIMAL(12,2)) END AS amount,
  source_file, received_at
FROM (SELECT DISTINCT * FROM sale_intake))
SELECT 'sale_intake' AS table_name, request_id AS row_key, 'purchase_id' AS column_name, 'DOMAIN' AS rule FROM (SELECT DISTINCT * FROM sale_intake) r JOIN t USING (request_id) WHERE nullif(trim(r.purchase_id), '') IS NOT NULL AND t.purchase_id IS NULL
UNION ALL
SELECT 'sale_intake' AS table_name, request_id AS row_key, 'agent_id' AS column_name, 'DOMAIN' AS rule FROM (SELECT DISTINCT * FROM sale_intake) r JOIN t USING (request_id) WHERE nullif(trim(r.agent_id), '') IS NOT NULL AND t.agent_id IS NULL
UNION ALL
SELECT 'sale_intake' AS table_name, request_id AS row_key, 'client_id' AS column_name, 'DOMAIN' AS rule FROM (SELECT DISTINCT * FROM sale_intake) r JOIN t USING (request_id) WHERE nullif(trim(r.client_id), '') IS NOT NULL AND t.client_id IS NULL
UNION ALL
SELECT 'sale_intake' AS table_name, request_id AS row_key, 'policy_id' AS column_name, 'DOMAIN' AS rule FROM (SELECT DISTINCT * FROM sale_intake) r JOIN t USING (request_id) WHERE nullif(trim(r.policy_id), '') IS NOT NULL AND t.policy_id IS NULL
UNION ALL
SELECT 'sale_intake', request_id, 'date_purchased', 'DOMAIN' FROM (SELECT DISTINCT * FROM sale_intake) r JOIN t USING (request_id) WHERE nullif(trim(r.date_purchased), '') IS NOT NULL AND t.date_purchased IS NULL
UNION ALL
SELECT 'sale_intake', request_id, 'amount', 'DOMAIN' FROM (SELECT DISTINCT * FROM sale_intake) r JOIN t USING (request_id) WHERE nullif(trim(r.amount), '') IS NOT NULL AND (t.amount IS NULL OR abs(t.amount) > 9999.99)
