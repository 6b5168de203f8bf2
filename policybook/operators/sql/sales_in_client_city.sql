SELECT purchase_id, agent_id, client_id, policy_id, date_purchased, amount FROM (SELECT DISTINCT * FROM policies_sold)
WHERE client_id IN (SELECT c_id FROM policyholders WHERE upper(rtrim(c_city)) = upper(rtrim((SELECT a_city FROM agents WHERE a_id IS NOT NULL ORDER BY a_id LIMIT 1))))
