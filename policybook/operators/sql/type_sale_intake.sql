SELECT request_id,
  CASE WHEN regexp_full_match(nullif(trim(purchase_id), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(purchase_id), '') AS BIGINT) END AS purchase_id, CASE WHEN regexp_full_match(nullif(trim(agent_id), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(agent_id), '') AS BIGINT) END AS agent_id, CASE WHEN regexp_full_match(nullif(trim(client_id), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(client_id), '') AS BIGINT) END AS client_id,
  CASE WHEN regexp_full_match(nullif(trim(policy_id), ''), '[0-9]+') THEN TRY_CAST(nullif(trim(policy_id), '') AS BIGINT) END AS policy_id, CASE WHEN regexp_full_match(nullif(trim(date_purchased), ''), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(nullif(trim(date_purchased), '') AS DATE) END AS date_purchased, CASE WHEN regexp_full_match(nullif(trim(amount), ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(nullif(trim(amount), '') AS DECIMAL(12,2)) END AS amount,
  source_file, received_at
FROM (SELECT DISTINCT * FROM sale_intake)
