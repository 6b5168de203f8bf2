WITH held AS (
  SELECT DISTINCT client_id, policy_id FROM policies_sold
  WHERE client_id IN (SELECT c_id FROM policyholders) AND policy_id IN (SELECT policy_id FROM policy_catalog)
), sizes AS (SELECT policy_id, count(*) AS clients FROM held GROUP BY policy_id)
SELECT a.policy_id, b.policy_id AS other_policy_id, count(*) AS clients_both, any_value(x.clients) AS clients,
  any_value(y.clients) AS other_clients,
  count(*) * (SELECT count(DISTINCT client_id) FROM held) / (any_value(x.clients) * any_value(y.clients)) AS lift
FROM held a JOIN held b ON a.client_id = b.client_id AND a.policy_id < b.policy_id
JOIN sizes x ON x.policy_id = a.policy_id JOIN sizes y ON y.policy_id = b.policy_id
GROUP BY a.policy_id, b.policy_id
